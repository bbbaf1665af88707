"""Maintain running totals and the engagement segment for each client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from touchtally.functions.exact import to_money
from touchtally.functions.scoring import STANDARD_RULES, SegmentRules, client_segment
from touchtally.operators.engagement import aggregate_by_client
from touchtally.operators.timeline import filter_known_clients
from touchtally.period import Period
from touchtally.storage.keyed_table import KeyedTable
from touchtally.streaming.runner import start_job

CLIENT_SCHEMA = (
    "client_id string, total_contacts bigint, total_responses bigint, total_conversions bigint, "
    "total_revenue double, last_contact_date date, client_segment string"
)


def _table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/clients", CLIENT_SCHEMA, ["client_id"])


def start(
    deployments: DataFrame,
    folder: str,
    period: Period,
    interval: str | None = None,
    rules: SegmentRules = STANDARD_RULES,
) -> StreamingQuery:
    """Start aggregating a deployment stream, upserting the clients changed by each micro-batch."""
    clients = aggregate_by_client(
        filter_known_clients(period.select(deployments))
    ).select(
        "client_id",
        col("contacts").alias("total_contacts"),
        col("response_sum").alias("total_responses"),
        col("conversion_sum").alias("total_conversions"),
        to_money("cents").alias("total_revenue"),
        "last_contact_date",
        client_segment(rules).alias("client_segment"),
    )
    return start_job(
        clients,
        folder,
        _table(deployments.sparkSession, folder).upsert,
        interval,
        "update",
    )


def read_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current totals and segment for each client."""
    return _table(spark, folder).read()
