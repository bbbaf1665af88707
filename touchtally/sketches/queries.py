"""Named approximate queries over a data directory. Sketches are written under ``output_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchtally.period import ANALYSIS_DATE
from touchtally.sketches import clients, reach, turnover
from touchtally.sources.tables import read_table, recent_deployments
from touchtally.storage.sinks import overwrite_folder
from touchtally.storage.workspace import resolve_output_path


def approx_reach_rollup(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct clients for every subtotal of month, campaign and channel."""
    sketches = reach.build_reach_sketches(recent_deployments(spark, data_dir, as_of))
    return reach.rollup_reach_sketches(
        overwrite_folder(
            sketches, resolve_output_path(spark, output_dir, "reach_sketches")
        )
    )


def approx_partition_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the key overlap between every pair of days in each offer feed."""
    sketches = turnover.build_daily_sketches(
        read_table(spark, data_dir, "offer_partitions")
    )
    return turnover.estimate_daily_overlaps(
        overwrite_folder(
            sketches, resolve_output_path(spark, output_dir, "day_sketches")
        )
    )


def approx_client_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Estimate percentiles of per-client contacts, revenue and lifetime."""
    return clients.estimate_client_quantiles(recent_deployments(spark, data_dir, as_of))


def approx_most_contacted(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Find client IDs, such as internal or test accounts, with at least 0.1% of all contacts."""
    return clients.find_most_contacted_clients(
        recent_deployments(spark, data_dir, as_of)
    )
