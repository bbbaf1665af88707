"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchtally import schema
from touchtally.period import Period

SCHEMAS = {
    "deployments": schema.DEPLOYMENTS,
    "deployment_lines": schema.DEPLOYMENT_LINES,
    "offer_partitions": schema.OFFER_PARTITIONS,
    "outcome_events": schema.OUTCOME_EVENTS,
    "campaigns": schema.CAMPAIGNS,
    "contact_trials": schema.CONTACT_EXPERIMENTS,
    "channel_capacity": schema.CHANNEL_CAPACITY,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def recent_deployments(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Read the deployments from the 18 months up to ``as_of``."""
    return Period.months_to(as_of).select(read_table(spark, data_dir, "deployments"))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files as they arrive in ``folder``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**file_stream_options(files_per_batch))
        .parquet(folder)
    )


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that ingest every file, regardless of its age."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options
