"""Maintain running volume, exact reach, outcomes and revenue per campaign and channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from touchtally.functions.exact import percent, to_money_or_zero
from touchtally.functions.measures import aggregate_measures
from touchtally.operators.timeline import filter_known_clients
from touchtally.period import Period
from touchtally.storage.keyed_table import KeyedTable
from touchtally.streaming.runner import deduplicate_stream, start_job

KEYS = ["campaign_id", "channel"]
PERFORMANCE_SCHEMA = (
    "campaign_id string, channel string, deployments bigint, unique_clients bigint, responses bigint, "
    "conversions bigint, total_revenue double, conversion_rate double"
)


def _table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/performance", PERFORMANCE_SCHEMA, KEYS)


def start(
    deployments: DataFrame, folder: str, period: Period, interval: str | None = None
) -> StreamingQuery:
    """Start aggregating a deployment stream, counting rows in ``period`` however late they arrive.

    Reach is counted from a deduplicated client stream, so the state store has one small entry per
    campaign, channel and client, rather than one large set per campaign.
    """
    contacts = period.select(deployments)
    dedup_keys = [*KEYS, "client_id"]
    distinct_clients = deduplicate_stream(
        filter_known_clients(contacts).select(*dedup_keys), dedup_keys
    )
    # Count contacts and distinct clients in one aggregation; only distinct_clients rows have a client_id.
    combined = contacts.drop("client_id").unionByName(
        distinct_clients, allowMissingColumns=True
    )
    deployment_count = col("contacts") - col("unique_clients")
    totals = aggregate_measures(
        combined, KEYS, count("client_id").alias("unique_clients")
    ).select(
        *KEYS,
        deployment_count.alias("deployments"),
        "unique_clients",
        "responses",
        "conversions",
        to_money_or_zero("cents").alias("total_revenue"),
        percent("conversions", deployment_count).alias("conversion_rate"),
    )
    return start_job(
        totals,
        folder,
        _table(deployments.sparkSession, folder).upsert,
        interval,
        "update",
    )


def read_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current metrics per campaign and channel."""
    return _table(spark, folder).read()
