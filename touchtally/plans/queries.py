"""Batch jobs exposed as named queries over a data directory.

Each job writes under ``output_dir`` and returns the data it wrote. ``output_dir`` defaults to a new
directory in the cluster's shared storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchtally.period import ANALYSIS_DATE, Period, add_months
from touchtally.plans import client_totals, csv_report
from touchtally.plans.csv_audit import audit_files
from touchtally.plans.delivery_upsert import upsert_deliveries
from touchtally.plans.deployment_store import DeploymentStore
from touchtally.plans.feed_check import load_current_offers
from touchtally.plans.load_to_report import load_to_report
from touchtally.plans.outcome_merge import merge_outcomes
from touchtally.plans.sql_report import run_sql_report, union_reports
from touchtally.plans.trends_refresh import read_trends, refresh_trends
from touchtally.plans.validated_load import load_validated
from touchtally.schema import DEPLOYMENTS
from touchtally.sources.csv_export import parse_data_lines
from touchtally.sources.tables import read_table
from touchtally.storage.workspace import make_unique_path, temporary_copies


def sql_report_job(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Publish the six report views and return the union of the summary, top campaigns and recommendations."""
    read_table(spark, data_dir, "deployments").createOrReplaceTempView("deployments")
    return union_reports(run_sql_report(spark, "deployments", as_of))


def write_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the five reports and the summary from the deployments table, and return each report's totals."""
    deployments = read_table(spark, data_dir, "deployments")
    return csv_report.write_reports(
        deployments, output_dir or make_unique_path(spark, "reports"), as_of
    ).inventory()


def offers_by_verdict(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return the active offers, reading each feed according to its snapshot or append classification."""
    return load_current_offers(
        read_table(spark, data_dir, "offer_partitions"), as_of
    ).rows


def csv_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the valid and malformed lines in each delivered file, and quarantine the malformed ones."""
    output_dir = output_dir or make_unique_path(spark, "audit")
    return audit_files(
        read_table(spark, data_dir, "deployment_lines"), f"{output_dir}/quarantine"
    )


def validated_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the deployments into a clean table and a quarantine, and count both by status and month."""
    output_dir = output_dir or make_unique_path(spark, "load")
    store = DeploymentStore(spark, f"{output_dir}/deployments")
    return load_validated(
        read_table(spark, data_dir, "deployments"), store, f"{output_dir}/quarantine"
    )


def _copy_to_store(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DeploymentStore:
    store = DeploymentStore(spark, f"{output_dir}/deployments")
    store.replace(read_table(spark, data_dir, "deployments"))
    return store


def csv_delivery_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered files into a copy of the deployments table and return the result."""
    output_dir = output_dir or make_unique_path(spark, "upsert")
    store = _copy_to_store(spark, data_dir, output_dir)
    upsert_deliveries(
        store,
        read_table(spark, data_dir, "deployment_lines"),
        f"{output_dir}/rejected_lines",
    )
    return store.read().select(*DEPLOYMENTS.names, "change_type")


def late_outcome_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the outcome feed into a copy of the deployments table and return the result."""
    output_dir = output_dir or make_unique_path(spark, "merge")
    store = _copy_to_store(spark, data_dir, output_dir)
    merge_outcomes(
        store,
        read_table(spark, data_dir, "outcome_events"),
        f"{output_dir}/unmatched_events",
    )
    return store.read().select(*DEPLOYMENTS.names, "changed")


def load_to_report_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the files, merge the outcomes, validate and publish; return each stage's monthly totals."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("deployments", "deployment_lines", "outcome_events")
    ]
    return load_to_report(
        *tables, output_dir or make_unique_path(spark, "load-to-report"), as_of
    )


@temporary_copies()
def monthly_trends_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the trends from files before the ``as_of`` month, then refresh them with the remaining files."""
    output_dir = output_dir or make_unique_path(spark, "trends")
    deployments = Period.months_to(as_of).select(
        parse_data_lines(read_table(spark, data_dir, "deployment_lines"))
    )
    current_delivery = f"deployments_{as_of:%Y-%m}"
    refresh_trends(
        output_dir, deployments.filter(col("file_name") < current_delivery), "history"
    )
    refresh_trends(
        output_dir,
        deployments.filter(col("file_name") >= current_delivery),
        current_delivery,
    )
    trends = read_trends(spark, output_dir)
    return trends.withColumn(
        "refreshed", col("last_delivery") == current_delivery
    ).drop("last_delivery")


def client_totals_roll_forward(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Initialise the prior month's client totals if needed, roll them forward to ``as_of`` and return the changes."""
    output_dir = output_dir or make_unique_path(spark, "totals")
    table = client_totals.get_totals_table(spark, f"{output_dir}/client_totals")
    deployments = read_table(spark, data_dir, "deployments")
    if not table.exists():
        client_totals.initialise_totals(table, deployments, add_months(as_of, -1))
    return client_totals.roll_forward(table, deployments, as_of)
