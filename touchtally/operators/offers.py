"""Offer status history, point-in-time status at contact, and treatment outcomes."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    exists,
    lead,
    lit,
    max_by,
    row_number,
    when,
    zeroifnull,
)

from touchtally.functions.dates import utc_date
from touchtally.functions.exact import percent
from touchtally.functions.measures import OUTCOMES
from touchtally.operators.partitions import OFFER_KEY
from touchtally.period import Period
from touchtally.scale.bounded import create_local_dataframe
from touchtally.scale.skew import HeavyKeys, salted_join

# Feed names. Eligibility and suppression are daily snapshots; treatments are appended as they start.
ELIGIBILITY = "eligibility"
SUPPRESSION = "suppression"
TREATMENTS = "treatments"


def filter_by_feed(offers: DataFrame, feed: str) -> DataFrame:
    """Return the rows of the given feed."""
    return offers.filter(col("feed") == feed)


def get_load_dates(snapshots: DataFrame) -> list[date]:
    """Return a feed's distinct load dates in ascending order."""
    return sorted(
        row.effect_date for row in snapshots.select("effect_date").distinct().collect()
    )


def in_treatment_window(day: Column) -> Column:
    """Check whether a date is in the treatment window. A null end is open-ended; a null start never matches."""
    end_date = col("treatment_end_date")
    return (col("treatment_start_date") <= day) & (
        end_date.isNull() | (day <= end_date)
    )


def offer_status_history(snapshots: DataFrame) -> DataFrame:
    """Collapse a feed's daily snapshots into SCD Type 2 history, with one row per key and contiguous status period.

    Periods are measured in load dates, so a day on which the whole feed is missing does not split them.
    ``valid_to`` is the first load date after the period, or null if the period is still open.
    """
    loads = [
        (*dates, load_number)
        for load_number, dates in enumerate(
            pairwise([*get_load_dates(snapshots), None])
        )
    ]
    calendar = create_local_dataframe(
        snapshots.sparkSession,
        loads,
        "effect_date date, next_load date, load_number int",
    )
    status_keys = [*OFFER_KEY, "offer_status"]
    # Gaps and islands: load number minus row number is constant within a contiguous period.
    period_id = col("load_number") - row_number().over(
        Window.partitionBy(*status_keys).orderBy("load_number")
    )
    return (
        snapshots.groupBy(*OFFER_KEY, "effect_date")
        .agg(F.max("offer_status").alias("offer_status"))
        .join(calendar, "effect_date")
        .withColumn("period", period_id)
        .groupBy(*status_keys, "period")
        .agg(
            F.min("effect_date").alias("valid_from"),
            max_by("next_load", "load_number").alias("valid_to"),
            count("*").cast("int").alias("load_days"),
        )
        .drop("period")
    )


def offer_status_transitions(history: DataFrame) -> DataFrame:
    """Build the offer funnel from ``offer_status_history``: transition counts and mean duration per status.

    Each period is 'changed' to a ``next_status``, 'dropped' from the feed, or still 'open'.
    """
    offer_window = Window.partitionBy(*OFFER_KEY).orderBy("valid_from")
    is_contiguous = lead("valid_from").over(offer_window) == col("valid_to")
    end_reason = (
        when(col("valid_to").isNull(), "open")
        .when(is_contiguous, "changed")
        .otherwise("dropped")
    )
    return (
        history.withColumns(
            {
                "ending": end_reason,
                "next_status": when(
                    is_contiguous, lead("offer_status").over(offer_window)
                ),
            }
        )
        .groupBy("offer_status", "ending", "next_status")
        .agg(count("*").alias("periods"), avg("load_days").alias("avg_load_days"))
        .withColumn(
            "share_pct",
            percent(
                "periods", F.sum("periods").over(Window.partitionBy("offer_status"))
            ),
        )
    )


def _map_days_to_snapshots(
    load_dates: list[date], period: Period
) -> list[tuple[date, date]]:
    """Map each day in the period to the latest load date on or before it, skipping days before the first load."""
    end_exclusive = period.end + timedelta(1)
    return [
        (date.fromordinal(ordinal), load_date)
        for load_date, next_load_date in pairwise([*load_dates, end_exclusive])
        for ordinal in range(
            max(load_date, period.start).toordinal(),
            min(next_load_date, end_exclusive).toordinal(),
        )
    ]


def _assign_snapshot_dates(
    contacts: DataFrame, snapshots: DataFrame, period: Period
) -> tuple[DataFrame, DataFrame]:
    """Return contacts with their effective ``snapshot_date`` and, separately, those before the first snapshot.

    The snapshot date depends only on the contact date, which turns an as-of join into an equi-join.
    """
    date_mapping = _map_days_to_snapshots(get_load_dates(snapshots), period)
    has_snapshot = (
        col("deployment_date") >= date_mapping[0][0] if date_mapping else lit(False)
    )
    calendar = create_local_dataframe(
        contacts.sparkSession, date_mapping, "deployment_date date, snapshot_date date"
    )
    return contacts.filter(has_snapshot).join(
        calendar, "deployment_date"
    ), contacts.filter(~has_snapshot)


def offer_status_at_contact(
    deployments: DataFrame, snapshots: DataFrame, period: Period
) -> DataFrame:
    """Enrich each contact in the period with its offer count and status from the latest snapshot as of that day.

    Contacts made before the first snapshot are passed through without a shuffle.
    """
    contacts = period.select(deployments).select(
        "tactic_id", "client_id", "campaign_id", "deployment_date"
    )
    with_snapshot, without_snapshot = _assign_snapshot_dates(
        contacts, snapshots, period
    )
    snapshot_offers = snapshots.groupBy(
        col("clnt_id").alias("client_id"),
        "campaign_id",
        col("effect_date").alias("snapshot_date"),
    ).agg(
        count_distinct("offr_id").alias("offers"),
        F.max("offer_status").alias("offer_status"),
    )
    return (
        salted_join(
            with_snapshot,
            snapshot_offers,
            ["client_id", "campaign_id", "snapshot_date"],
        )
        .unionByName(without_snapshot, allowMissingColumns=True)
        .select(
            *contacts.columns,
            "snapshot_date",
            zeroifnull("offers").alias("offers"),
            "offer_status"
        )
    )


def suppression_breaches(
    deployments: DataFrame, suppressions: DataFrame, period: Period
) -> DataFrame:
    """Count, per campaign, the contacts sent to clients on the suppression list for any offer.

    ``same_campaign_breaches`` is the subset where the client was suppressed for the contact's own campaign. Each
    contact is checked against the latest snapshot as of its date; contacts before the first snapshot are excluded.
    """
    contacts = period.select(deployments).select(
        "client_id", "campaign_id", "deployment_date"
    )
    with_snapshot, _ = _assign_snapshot_dates(contacts, suppressions, period)
    by_client = suppressions.groupBy(
        col("clnt_id").alias("client_id"), col("effect_date").alias("snapshot_date")
    )
    suppressed_clients = by_client.agg(collect_set("campaign_id").alias("listed_for"))
    is_breach = col("listed_for").isNotNull()
    return (
        salted_join(with_snapshot, suppressed_clients, ["client_id", "snapshot_date"])
        .groupBy("campaign_id")
        .agg(
            count("*").alias("checked_deployments"),
            count_if(is_breach).alias("breaches"),
            count_if(array_contains("listed_for", col("campaign_id"))).alias(
                "same_campaign_breaches"
            ),
            count_distinct(when(is_breach, col("client_id"))).alias("affected_clients"),
            F.max(when(is_breach, col("deployment_date"))).alias("last_breach_date"),
        )
    )


def treatment_window_outcomes(
    treatment_rows: DataFrame, outcome_events: DataFrame
) -> DataFrame:
    """Count, per offer, the treatments whose client responded or converted within the treatment window.

    Events are pre-aggregated per client into sets of outcome dates, bounded by the number of calendar days,
    so each treatment joins to a single row instead of fanning out to every event for its client.
    """
    treatments = treatment_rows.dropna(
        subset=["clnt_id", "treatment_start_date"]
    ).select(
        col("clnt_id").alias("client_id"),
        "offr_id",
        "treatment_start_date",
        "treatment_end_date",
    )
    date_set_exprs = [
        collect_set(when(col("outcome_type") == outcome, utc_date("event_time"))).alias(
            outcome
        )
        for outcome in OUTCOMES
    ]
    outcome_dates = (
        outcome_events.filter(col("outcome_type").isin(*OUTCOMES))
        .groupBy("client_id")
        .agg(*date_set_exprs)
    )
    heavy_keys = HeavyKeys.find(treatments, ["client_id"])
    return (
        salted_join(
            treatments.distinct(), outcome_dates, ["client_id"], heavy=heavy_keys
        )
        .groupBy("offr_id")
        .agg(
            count("*").alias("treatments"),
            count_if(exists("response", in_treatment_window)).alias("responded"),
            count_if(exists("conversion", in_treatment_window)).alias("converted"),
        )
        .withColumn("conversion_rate", percent("converted", "treatments"))
    )
