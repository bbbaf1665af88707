"""Client engagement: scores, value segments, segment migration, targeting deciles and control groups."""

import hashlib
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    datediff,
    desc_nulls_last,
    expr,
    inline,
    lit,
    sha2,
    struct,
    when,
)

from touchtally.functions import scoring
from touchtally.functions.exact import (
    percent,
    ratio,
    rounded_money,
    rounded_percent,
    to_money,
    to_money_or_zero,
)
from touchtally.functions.measures import roll_up_measures, aggregate_measures
from touchtally.functions.scoring import (
    STANDARD_RULES,
    SegmentRules,
    client_segment,
    engagement_score,
)
from touchtally.operators.timeline import filter_known_clients
from touchtally.scale.ordering import with_global_position

NOT_CONTACTED = "Not Contacted"


def aggregate_by_client(deployments: DataFrame) -> DataFrame:
    """Aggregate measures per client, with first and last contact dates. Also supports streaming DataFrames."""
    return aggregate_measures(
        deployments,
        ["client_id"],
        F.min("deployment_date").alias("first_contact_date"),
        F.max("deployment_date").alias("last_contact_date"),
    )


def _recency_and_lifetime(as_of: date) -> list[Column]:
    return [
        datediff(lit(as_of), "last_contact_date").alias("days_since_last_contact"),
        datediff("last_contact_date", "first_contact_date").alias(
            "customer_lifetime_days"
        ),
    ]


def client_engagement(
    deployments: DataFrame,
    as_of: date,
    rules: SegmentRules = STANDARD_RULES,
    null_revenue_as_zero: bool = False,
) -> DataFrame:
    """Compute each client's totals, percentage rates, recency, engagement score and segment."""
    return aggregate_by_client(deployments).select(
        "client_id",
        col("contacts").alias("total_contacts"),
        col("response_sum").alias("total_responses"),
        col("conversion_sum").alias("total_conversions"),
        to_money("cents").alias("total_revenue"),
        "first_contact_date",
        "last_contact_date",
        rounded_percent("response_sum", "contacts").alias("response_rate"),
        rounded_percent("conversion_sum", "contacts").alias("conversion_rate"),
        rounded_money("cents", "contacts").alias("revenue_per_contact"),
        *_recency_and_lifetime(as_of),
        engagement_score(null_revenue_as_zero).alias("engagement_score"),
        client_segment(rules).alias("client_segment"),
    )


def client_engagement_raw(deployments: DataFrame, as_of: date) -> DataFrame:
    """Compute each client's totals, rates as fractions of the rows with a tactic id, and an uncapped score."""
    response_rate = ratio("response_sum", "identified_contacts")
    conversion_rate = ratio("conversion_sum", "identified_contacts")
    weighted_score = (
        response_rate * scoring.RESPONSE_WEIGHT
        + conversion_rate * scoring.CONVERSION_WEIGHT
        + ratio(to_money("cents"), "identified_contacts") * scoring.REVENUE_WEIGHT
    )
    return aggregate_by_client(deployments).select(
        "client_id",
        col("identified_contacts").alias("total_contacts"),
        col("response_sum").alias("total_responses"),
        col("conversion_sum").alias("total_conversions"),
        to_money("cents").alias("total_revenue"),
        "last_contact_date",
        "first_contact_date",
        response_rate.alias("response_rate"),
        conversion_rate.alias("conversion_rate"),
        *_recency_and_lifetime(as_of),
        (weighted_score / 100).alias("engagement_score"),
    )


def client_segment_summary(
    deployments: DataFrame, rules: SegmentRules = STANDARD_RULES
) -> DataFrame:
    """Compute each segment's size, revenue, and share of all clients and contacts."""
    clients = aggregate_by_client(filter_known_clients(deployments))
    segments = roll_up_measures(
        clients,
        [client_segment(rules).alias("client_segment")],
        count("*").alias("clients"),
    )
    with_totals = segments.agg(
        collect_list(struct("client_segment", "clients", "contacts", "cents")).alias(
            "five_segments"
        ),
        F.sum("clients").alias("all_clients"),
        F.sum("contacts").alias("all_contacts"),
    )
    return with_totals.select("*", inline("five_segments")).select(
        "client_segment",
        "clients",
        "contacts",
        to_money_or_zero("cents").alias("total_revenue"),
        percent("clients", "all_clients").alias("client_share_pct"),
        percent("contacts", "all_contacts").alias("contact_share_pct"),
    )


def client_segment_migration(
    deployments: DataFrame, split_date: date, rules: SegmentRules = STANDARD_RULES
) -> DataFrame:
    """Count clients by their segment before ``split_date`` and their segment from that date onward."""
    is_second_period = (col("deployment_date") >= split_date).alias("is_later")
    client_periods = aggregate_measures(
        filter_known_clients(deployments), ["client_id", is_second_period]
    )

    def get_period_segment(in_period: Column) -> Column:
        return coalesce(
            F.max(when(in_period, col("client_segment"))), lit(NOT_CONTACTED)
        )

    return (
        client_periods.withColumn("client_segment", client_segment(rules))
        .groupBy("client_id")
        .agg(
            get_period_segment(~col("is_later")).alias("from_segment"),
            get_period_segment(col("is_later")).alias("to_segment"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("clients"))
    )


def engagement_deciles(deployments: DataFrame) -> DataFrame:
    """Compute each client's exact rank and decile by engagement score."""
    scores = aggregate_by_client(filter_known_clients(deployments)).select(
        "client_id", engagement_score().alias("engagement_score")
    )
    ranked_df = with_global_position(
        scores, [desc_nulls_last("engagement_score"), asc("client_id")]
    )
    return ranked_df.select(
        "client_id",
        "engagement_score",
        col("position").alias("score_rank"),
        expr("10 * (position - 1) div positions + 1").cast("int").alias("decile"),
    )


def control_group(
    deployments: DataFrame, experiment: str, one_in: int = 20
) -> DataFrame:
    """Return all clients, with ``is_held_out`` flagging a no-contact control group for measuring incremental lift.

    Uses systematic sampling: clients are sorted by segment and contact count, with ties broken by a hash of the
    experiment name and client id, and every ``one_in``-th is held out. The sample is proportional on both
    attributes to within one client, and is deterministic for the same clients and experiment name.
    """
    clients = aggregate_by_client(filter_known_clients(deployments)).select(
        "client_id",
        client_segment().alias("client_segment"),
        col("contacts").alias("total_contacts"),
    )
    hashed_df = clients.withColumn(
        "lot", sha2(concat(lit(f"{experiment}:"), "client_id"), 256)
    )
    ranked_df = with_global_position(
        hashed_df, [asc(name) for name in ("client_segment", "total_contacts", "lot")]
    )
    sample_offset = (
        int.from_bytes(hashlib.sha256(experiment.encode()).digest()[:4]) % one_in
    )
    return ranked_df.select(
        *clients.columns,
        (col("position") % one_in == sample_offset).alias("is_held_out"),
    )
