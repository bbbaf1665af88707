"""Incrementally refresh the stored monthly trends with new and late-arriving rows.

Distinct client counts are not additive across deliveries, so a ledger stores each delivery's aggregates by
month, channel and client. A refresh reads and rewrites only the month partitions its delivery affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from touchtally.functions.dates import year_month
from touchtally.functions.exact import to_money_or_zero
from touchtally.functions.measures import aggregate_measures, unique_clients
from touchtally.scale.sharing import cached
from touchtally.storage.sinks import (
    rebalance_by_month,
    collect_distinct_months,
    read_folder,
    read_month_partitions,
    replace_partitions,
)

TRENDS_SCHEMA = (
    "channel string, deployments bigint, unique_clients bigint, responses bigint, conversions bigint, "
    "total_revenue double, last_delivery string, year_month string"
)


def refresh_trends(base_dir: str, deployments: DataFrame, delivery_id: str) -> None:
    """Add one delivery's deployments to the trends stored under ``base_dir``.

    ``delivery_id`` identifies the delivery in the ledger, so rerunning a refresh does not double-count.
    """
    spark = deployments.sparkSession
    ledger_path = f"{base_dir}/ledger"
    aggregates = aggregate_measures(
        deployments, [year_month().alias("year_month"), "channel", "client_id"]
    ).select(
        "channel",
        "client_id",
        "contacts",
        "responses",
        "conversions",
        "cents",
        "year_month",
        lit(delivery_id).alias("delivery"),
    )
    with cached(aggregates):
        months = collect_distinct_months(aggregates)
        replace_partitions(
            rebalance_by_month(aggregates), ledger_path, ["year_month", "delivery"]
        )
    trends = (
        read_month_partitions(spark, ledger_path, aggregates.schema, months)
        .groupBy("year_month", "channel")
        .agg(
            F.sum("contacts").alias("deployments"),
            unique_clients(),
            F.sum("responses").alias("responses"),
            F.sum("conversions").alias("conversions"),
            to_money_or_zero(F.sum("cents")).alias("total_revenue"),
            lit(delivery_id).alias("last_delivery"),
        )
    )
    replace_partitions(rebalance_by_month(trends), f"{base_dir}/trends", ["year_month"])


def read_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the trends by month and channel, including the delivery that last rewrote each month."""
    trends = read_folder(spark, f"{base_dir}/trends", TRENDS_SCHEMA)
    return trends.select("year_month", *trends.drop("year_month").columns)
