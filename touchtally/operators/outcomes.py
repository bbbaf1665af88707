"""Per-contact outcomes from the outcome feed, after deduplicating redelivered and restated events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from touchtally.functions.dates import utc_date
from touchtally.functions.measures import OUTCOMES
from touchtally.scale.skew import first_per_key

OPT_OUT = "opt_out"

# Deduplication order: for each contact and outcome type, keep the event that sorts highest on these columns.
EVENT_ORDER_COLUMNS = ("event_id", "received_time", "event_time", "revenue")


def get_latest_outcomes(events: DataFrame) -> DataFrame:
    """Return the latest recorded response and conversion for each tactic id."""
    valid_events = events.dropna(subset=["tactic_id", "event_time"]).filter(
        col("outcome_type").isin(*OUTCOMES)
    )
    return first_per_key(
        valid_events,
        ["tactic_id", "outcome_type"],
        [desc(name) for name in EVENT_ORDER_COLUMNS],
    )


def pivot_outcomes(latest_outcomes: DataFrame) -> DataFrame:
    """Pivot ``get_latest_outcomes`` to one row per tactic id with its response date, conversion date and revenue."""

    def pivot_value(outcome: str, value: Column) -> Column:
        return F.max(when(col("outcome_type") == outcome, value))

    return latest_outcomes.groupBy("tactic_id").agg(
        *[
            pivot_value(outcome, utc_date("event_time")).alias(f"reported_{outcome}")
            for outcome in OUTCOMES
        ],
        pivot_value("conversion", col("revenue")).alias("reported_revenue"),
    )


def get_opted_out_contacts(events: DataFrame) -> DataFrame:
    """Return the distinct (tactic id, client id) pairs that have an opt-out event."""
    return (
        events.filter(col("outcome_type") == OPT_OUT)
        .select("tactic_id", "client_id")
        .distinct()
    )
