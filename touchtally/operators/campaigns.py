"""Performance reports by campaign, channel, offer and creative."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    inline,
    least,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from touchtally.functions.exact import (
    percent,
    ratio,
    rounded_money,
    rounded_percent,
    rounded_ratio,
    to_money,
    to_money_or_zero,
)
from touchtally.functions.measures import (
    OUTCOMES,
    days_to,
    mean_cents,
    roll_up_measures,
    aggregate_measures,
    aggregate_with_distinct,
)
from touchtally.functions.scoring import confidence_level
from touchtally.operators.timeline import FREQUENCY, frequency_tallies
from touchtally.scale.percentiles import exact_percentiles
from touchtally.scale.sizing import sized_to_input, spread
from touchtally.scale.skew import HeavyKeys, combine_heavy

CAMPAIGN_GROUP = ["campaign_id", "campaign_name", "channel", "offer_type"]

# Number of campaign groups in the top campaigns report, and the minimum volume to qualify.
TOP_CAMPAIGNS = 10
MIN_TOP_DEPLOYMENTS = 1000


def _aggregate_campaigns(deployments: DataFrame, **distinct_cols: str) -> DataFrame:
    delay_totals = [
        F.sum(days_to(outcome)).alias(f"{outcome}_days") for outcome in OUTCOMES
    ]
    delay_counts = [
        F.count(days_to(outcome)).alias(f"dated_{outcome}s") for outcome in OUTCOMES
    ]
    return aggregate_with_distinct(
        deployments, CAMPAIGN_GROUP, distinct_cols, *delay_totals, *delay_counts
    )


def campaign_performance(deployments: DataFrame) -> DataFrame:
    """Compute volume, reach, rates, revenue and days to action per campaign, channel and offer type.

    Volume counts distinct tactic ids, while rates are computed over all rows.
    """
    return _aggregate_campaigns(
        deployments, total_deployments="tactic_id", unique_clients="client_id"
    ).select(
        *CAMPAIGN_GROUP,
        "total_deployments",
        "unique_clients",
        col("response_sum").alias("total_responses"),
        col("conversion_sum").alias("total_conversions"),
        to_money("cents").alias("total_revenue"),
        rounded_percent("response_sum", "contacts").alias("response_rate"),
        rounded_percent("conversion_sum", "contacts").alias("conversion_rate"),
        rounded_percent("conversion_sum", "response_sum").alias(
            "response_to_conversion_rate"
        ),
        rounded_money("cents", "revenue_values").alias("avg_revenue_per_deployment"),
        rounded_money("cents", "unique_clients").alias("revenue_per_client"),
        rounded_ratio("response_days", "dated_responses", digits=1).alias(
            "avg_days_to_response"
        ),
        rounded_ratio("conversion_days", "dated_conversions", digits=1).alias(
            "avg_days_to_conversion"
        ),
    )


def campaign_performance_raw(deployments: DataFrame) -> DataFrame:
    """Compute unrounded ``campaign_performance``, basing volume and rates on the count of non-null tactic ids."""
    return _aggregate_campaigns(deployments, unique_clients="client_id").select(
        *CAMPAIGN_GROUP,
        col("identified_contacts").alias("total_deployments"),
        "unique_clients",
        col("response_sum").alias("total_responses"),
        col("conversion_sum").alias("total_conversions"),
        to_money("cents").alias("total_revenue"),
        to_money(mean_cents()).alias("avg_revenue_per_deployment"),
        percent("response_sum", "identified_contacts").alias("response_rate"),
        percent("conversion_sum", "identified_contacts").alias("conversion_rate"),
        percent("conversion_sum", "response_sum").alias("response_to_conversion_rate"),
        ratio("response_days", "dated_responses").alias("avg_days_to_response"),
        ratio("conversion_days", "dated_conversions").alias("avg_days_to_conversion"),
    )


def _ranking_order() -> list[Column]:
    return [desc_nulls_last("conversion_rate"), *map(asc_nulls_last, CAMPAIGN_GROUP)]


def _top_by_conversion_rate(performance: DataFrame, count: int) -> DataFrame:
    return performance.orderBy(*_ranking_order()).limit(count)


def top_campaigns(
    performance: DataFrame,
    count: int = TOP_CAMPAIGNS,
    min_deployments: int = MIN_TOP_DEPLOYMENTS,
    numbered: bool = False,
) -> DataFrame:
    """Return the top ``campaign_performance`` groups with at least ``min_deployments``, by descending conversion rate.

    ``numbered`` adds each group's rank as ``row_no``.
    """
    eligible_df = performance.filter(col("total_deployments") >= min_deployments)
    rank_cols = (
        [row_number().over(Window.orderBy(*_ranking_order())).alias("row_no")]
        if numbered
        else []
    )
    return _top_by_conversion_rate(eligible_df, count).select(
        lit(f"Top {count} Campaigns by Conversion Rate").alias("report_section"),
        "campaign_name",
        "channel",
        "total_deployments",
        "unique_clients",
        "response_rate",
        "conversion_rate",
        "total_revenue",
        *rank_cols,
    )


def top_campaigns_raw(performance: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``campaign_performance_raw`` rows by conversion rate, with no minimum volume."""
    return _top_by_conversion_rate(performance, count)


@sized_to_input
def campaign_conversion_index(
    deployments: DataFrame, top_frequency: int = 5, prior_conversions: float = 10
) -> DataFrame:
    """Compute each campaign's ratio of actual to expected conversions, adjusted for channel, segment and frequency.

    Ranking by raw rate favours campaigns with high-converting audiences. Here a contact's expected rate is the
    rate of all contacts with the same channel, marketing segment and 30-day frequency (capped at ``top_frequency``).
    An index above 1 exceeds that baseline. ``prior_conversions`` is added to the numerator and denominator to
    shrink small campaigns toward 1, so that they do not rank first through noise.
    """
    stratum_cols = ["channel", "segment", FREQUENCY]
    daily_df = frequency_tallies(deployments, by=["campaign_id", "channel", "segment"])
    strata = roll_up_measures(
        daily_df.withColumn(FREQUENCY, least(FREQUENCY, lit(top_frequency))),
        ["campaign_id", *stratum_cols],
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    expected = col("contacts") * ratio(
        F.sum("conversions").over(stratum_window),
        F.sum("contacts").over(stratum_window),
    )
    totals = roll_up_measures(
        strata.withColumn("expected", expected),
        ["campaign_id"],
        F.sum("expected").alias("expected"),
    )
    index = ratio(
        col("conversions") + prior_conversions, col("expected") + prior_conversions
    )
    return totals.select(
        "campaign_id",
        col("contacts").alias("deployments"),
        "conversions",
        percent("conversions", "contacts").alias("conversion_rate"),
        col("expected").alias("expected_conversions"),
        index.alias("conversion_index"),
    )


@sized_to_input
def campaign_rollup(
    deployments: DataFrame,
    dimensions: Sequence[str] = ("campaign_id", "channel", "offer_type"),
) -> DataFrame:
    """Compute performance and exact reach for every grouping set of the dimensions.

    ``rollup_level`` has a bit set for each omitted dimension, with the first as the most significant bit.
    Rows are shuffled by client once and expanded to grouping sets within each partition, whereas ``cube``
    with a distinct count would shuffle them once per set. Sums need no client ids and are aggregated separately.
    """
    grouping_sets = [
        struct(
            lit(level).alias("rollup_level"),
            *[
                when(lit(is_included), col(name)).alias(name)
                for name, is_included in zip(dimensions, mask)
            ],
        )
        for level, mask in enumerate(product((True, False), repeat=len(dimensions)))
    ]

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        return df.select(*df.drop(*dimensions).columns, inline(array(*grouping_sets)))

    client_dimensions = deployments.select(
        "client_id", *dimensions, lit(1).alias("contacts")
    )
    heavy_keys = HeavyKeys.find(client_dimensions, ["client_id"])
    preaggregated_df = combine_heavy(
        client_dimensions, ["client_id"], ["contacts"], heavy_keys
    ).drop("contacts")
    partitioned_df = spread(preaggregated_df, ["client_id"], heavy_keys.total_rows)
    reach_df = expand_grouping_sets(partitioned_df.distinct()).distinct()
    union_df = expand_grouping_sets(
        aggregate_measures(deployments, dimensions)
    ).unionByName(reach_df, allowMissingColumns=True)
    return roll_up_measures(
        union_df,
        ["rollup_level", *dimensions],
        F.count("client_id").alias("unique_clients"),
    ).select(
        "rollup_level",
        *dimensions,
        col("contacts").alias("deployments"),
        "unique_clients",
        "responses",
        "conversions",
        to_money_or_zero("cents").alias("total_revenue"),
        percent("conversions", "contacts").alias("conversion_rate"),
    )


def creative_performance(deployments: DataFrame, min_sample: int = 30) -> DataFrame:
    """Rank each campaign's creatives by response rate and compare each with the rest of its campaign."""
    creatives = aggregate_measures(deployments, ["campaign_id", "creative_id"])
    # Tracking codes can make creative_id unique per row, so pool low-volume creatives before the window.
    is_reported = col("contacts") >= min_sample
    reported_id = when(is_reported, col("creative_id")).alias("creative_id")
    pooled_df = roll_up_measures(
        creatives, ["campaign_id", is_reported.alias("is_reported"), reported_id]
    )

    def sum_other_creatives(measure: str) -> Column:
        return F.sum(measure).over(Window.partitionBy("campaign_id")) - col(measure)

    response_rate = percent("responses", "contacts")
    rank_window = Window.partitionBy("campaign_id").orderBy(response_rate.desc())
    return (
        pooled_df.withColumn(
            "rest_response_rate",
            percent(sum_other_creatives("responses"), sum_other_creatives("contacts")),
        )
        .filter("is_reported")
        .select(
            "campaign_id",
            "creative_id",
            col("contacts").alias("deployments"),
            "responses",
            response_rate.alias("response_rate"),
            "rest_response_rate",
            rank().over(rank_window).alias("response_rank"),
            confidence_level("contacts").alias("confidence_level"),
        )
    )


def time_to_action_percentiles(
    deployments: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of days to response and conversion, to help choose an outcome window."""
    outcomes = [
        struct(lit(name).alias("outcome"), days_to(name).alias("days"))
        for name in OUTCOMES
    ]
    delays = deployments.select(
        "channel", "offer_type", inline(array(*outcomes))
    ).filter(col("days") >= 0)
    percentiles_df = exact_percentiles(
        delays, ["channel", "offer_type", "outcome"], "days", percentiles
    )
    return percentiles_df.withColumnRenamed("count", "outcomes")
