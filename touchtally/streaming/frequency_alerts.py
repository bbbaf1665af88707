"""Raise an alert for each day a client exceeds the contact cap, and update it when late data arrives.

The state store holds one count per client and day. This is a standard aggregation, so hot keys are partially
aggregated before the shuffle and each row, however late, updates one entry. Updated counts are appended to a
log keyed by client, which later micro-batches use to look up the surrounding days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from touchtally.operators.pressure import CONTACT_CAP
from touchtally.operators.timeline import (
    CLIENT_DAY,
    FREQUENCY_DAYS,
    client_timeline_window,
    rolling_contact_count,
    filter_known_clients,
)
from touchtally.period import Period
from touchtally.scale.sizing import small_tasks
from touchtally.storage.batch_log import BatchLog
from touchtally.storage.keyed_table import KeyedTable
from touchtally.storage.workspace import materialize
from touchtally.streaming.runner import start_job

ALERT_SCHEMA = "client_id string, deployment_date date, contacts_on_day bigint, contacts_in_window bigint"
DAILY_CONTACTS_SCHEMA = "client_id string, day int, contacts bigint"


def _table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/alerts", ALERT_SCHEMA, CLIENT_DAY)


def _compute_alerts(
    updated_counts: DataFrame, previous_counts: DataFrame, cap: int, window_days: int
) -> DataFrame:
    """Compute alerts for days whose window has an updated count. Counts only increase, so a day's max is its latest."""
    day = col("day")
    counts = updated_counts.withColumn("changed_on", day).unionByName(
        previous_counts, allowMissingColumns=True
    )
    return (
        counts.repartition("client_id")
        .groupBy("client_id", "day")
        .agg(
            F.max("contacts").alias("contacts"), F.max("changed_on").alias("changed_on")
        )
        .select(
            "client_id",
            date_from_unix_date(day).alias("deployment_date"),
            col("contacts").alias("contacts_on_day"),
            rolling_contact_count(window_days).alias("contacts_in_window"),
            (day - F.max("changed_on").over(client_timeline_window())).alias(
                "days_since_change"
            ),
        )
        .filter(
            (col("contacts_in_window") > cap)
            & (col("days_since_change") <= window_days)
        )
    )


def start(
    deployments: DataFrame,
    folder: str,
    period: Period,
    interval: str | None = None,
    cap: int = CONTACT_CAP,
    window_days: int = FREQUENCY_DAYS,
) -> StreamingQuery:
    """Start upserting new and updated alerts for each micro-batch. Deployments may arrive out of order."""
    spark = deployments.sparkSession
    alerts_table = _table(spark, folder)
    log = BatchLog(spark, f"{folder}/days", DAILY_CONTACTS_SCHEMA, "client_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution is disabled in the streaming session, so read the copy in the caller's session.
        updated_counts = materialize(batch_df, read_by=spark)
        min_day, max_day = updated_counts.agg(
            F.min("day") - window_days, F.max("day") + window_days
        ).first()
        with small_tasks(updated_counts, log.read()):
            previous_counts = log.lookup(updated_counts, batch_id).filter(
                col("day").between(lit(min_day), lit(max_day))
            )
            alerts_table.upsert(
                _compute_alerts(updated_counts, previous_counts, cap, window_days),
                batch_id,
            )
            log.append(updated_counts, batch_id)

    contacts = filter_known_clients(period.select(deployments))
    by_client_day = contacts.groupBy(
        "client_id", unix_date("deployment_date").alias("day")
    )
    return start_job(
        by_client_day.agg(count("*").alias("contacts")),
        folder,
        process_batch,
        interval,
        "update",
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current alerts per client and day, with daily and trailing-window contact counts."""
    return _table(spark, folder).read()
