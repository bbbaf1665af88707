"""Ingest each incoming CSV file exactly once into a typed table partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from touchtally.functions.dates import year_month
from touchtally.functions.exact import to_money_or_zero
from touchtally.functions.measures import aggregate_measures
from touchtally.scale.sharing import cached
from touchtally.schema import DEPLOYMENTS, extend_schema
from touchtally.storage.sinks import append_batch, rebalance_by_month, read_folder
from touchtally.streaming.runner import start_job

INGESTED_SCHEMA = extend_schema(
    DEPLOYMENTS, file_name=StringType(), year_month=StringType(), batch_id=LongType()
)


def start(
    delivered: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start appending rows from ``csv_export.stream_deployments`` to the table, quarantining undated rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_valid_date = col("deployment_date").isNotNull()
        with cached(batch_df):
            append_batch(
                rebalance_by_month(batch_df.filter(has_valid_date)),
                f"{folder}/table",
                batch_id,
                ["year_month"],
            )
            append_batch(
                batch_df.filter(~has_valid_date).hint("rebalance"),
                f"{folder}/quarantine",
                batch_id,
            )

    return start_job(
        delivered.withColumn("year_month", year_month()),
        folder,
        process_batch,
        interval,
    )


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deployments with a valid date, including their source file and batch ID."""
    return read_folder(spark, f"{folder}/table", INGESTED_SCHEMA)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows quarantined for a missing or malformed deployment date."""
    return read_folder(spark, f"{folder}/quarantine", INGESTED_SCHEMA)


def read_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts, outcomes and revenue per file and month; quarantined rows have a null month."""
    all_deployments = read_ingested(spark, folder).unionByName(
        read_quarantine(spark, folder)
    )
    return aggregate_measures(all_deployments, ["file_name", "year_month"]).select(
        "file_name",
        "year_month",
        col("contacts").alias("row_count"),
        "responses",
        "conversions",
        to_money_or_zero("cents").alias("total_revenue"),
    )
