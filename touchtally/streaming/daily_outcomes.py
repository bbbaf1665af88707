"""Aggregate outcomes and revenue by event date, excluding duplicates and events that arrive too late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from touchtally.functions.dates import hours_between, utc_date
from touchtally.functions.exact import to_cents, to_money_or_zero
from touchtally.schema import OUTCOME_EVENTS, extend_schema
from touchtally.storage.batch_log import BatchLog
from touchtally.storage.keyed_table import KeyedTable
from touchtally.storage.sinks import append_batch, read_folder
from touchtally.storage.workspace import materialize
from touchtally.streaming.runner import start_job

EVENT_COLUMNS = ["event_id", "outcome_type", "event_time", "revenue"]
KEYS = ["event_date", "outcome_type"]
DAILY_COUNTS_SCHEMA = (
    "event_date date, outcome_type string, events bigint, total_revenue double"
)
REJECTED_EVENTS_SCHEMA = extend_schema(
    OUTCOME_EVENTS, reason=StringType(), batch_id=LongType()
)


def _table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/daily_counts", DAILY_COUNTS_SCHEMA, KEYS)


def _merge_counts(existing_counts: DataFrame, new_events: DataFrame) -> DataFrame:
    """Add new events to the existing counts, returning only the affected dates and outcome types."""
    increments = new_events.select(
        utc_date("event_time").alias("event_date"),
        "outcome_type",
        lit(1).alias("events"),
        col("revenue").alias("total_revenue"),
        lit(True).alias("is_new"),
    )
    return (
        increments.unionByName(existing_counts, allowMissingColumns=True)
        .groupBy(*KEYS)
        .agg(
            F.sum("events").alias("events"),
            to_money_or_zero(F.sum(to_cents("total_revenue"))).alias("total_revenue"),
            bool_or("is_new").alias("has_changed"),
        )
        .filter("has_changed")
    )


def start(
    deliveries: DataFrame,
    folder: str,
    interval: str | None = None,
    max_delay_hours: int = 168,
) -> StreamingQuery:
    """Start aggregating the outcome feed, whose files may arrive out of order.

    Events with no event time, or received more than ``max_delay_hours`` after it, are rejected. The rest
    are deduplicated against a log of processed events, so no accepted event can be dropped by a watermark.
    """
    spark = deliveries.sparkSession
    delay_hours = hours_between("received_time", "event_time")
    rejection_reason = when(delay_hours.isNull(), "no_event_time").when(
        delay_hours > max_delay_hours, "too_late"
    )
    counts_table = _table(spark, folder)
    event_log = BatchLog(
        spark,
        f"{folder}/counted",
        deliveries.select(*EVENT_COLUMNS).schema.toDDL(),
        "event_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            batch_df.filter(col("reason").isNotNull()), f"{folder}/set_aside", batch_id
        )
        accepted_events = materialize(
            batch_df.filter(col("reason").isNull()).select(*EVENT_COLUMNS).distinct()
        )
        # Event IDs increase over time, so a range filter lets the lookup skip most older files.
        in_id_range = col("event_id").between(
            *accepted_events.agg(F.min("event_id"), F.max("event_id")).first()
        )
        processed_events = event_log.lookup(accepted_events, batch_id).filter(
            in_id_range | col("event_id").isNull()
        )
        new_events = materialize(accepted_events.subtract(processed_events))
        event_log.append(new_events, batch_id)
        counts_table.upsert(
            _merge_counts(counts_table.read(before=batch_id), new_events), batch_id
        )

    return start_job(
        deliveries.withColumn("reason", rejection_reason),
        folder,
        process_batch,
        interval,
    )


def read_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read event counts and revenue per UTC day and outcome type, including days that are still incomplete."""
    return _table(spark, folder).read()


def read_rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rejected events with their rejection reasons."""
    return read_folder(spark, f"{folder}/set_aside", REJECTED_EVENTS_SCHEMA)
