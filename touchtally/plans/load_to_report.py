"""End-to-end pipeline: upsert deliveries, merge late-arriving outcomes, validate and publish reports."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchtally.functions.dates import year_month
from touchtally.functions.exact import to_money_or_zero
from touchtally.functions.measures import aggregate_measures
from touchtally.plans.delivery_upsert import upsert_deliveries
from touchtally.plans.deployment_store import DeploymentStore
from touchtally.plans.outcome_merge import merge_outcomes
from touchtally.plans.sql_report import run_sql_report
from touchtally.plans.validated_load import load_validated
from touchtally.scale.sizing import small_tasks
from touchtally.storage.sinks import overwrite_folder
from touchtally.storage.workspace import materialize, temporary_copies

CLEAN_VIEW = "clean_deployments"


def _compute_stage_totals(stage: str, deployments: DataFrame) -> DataFrame:
    """Compute a stage's monthly totals eagerly, since the next stage may rewrite the table."""
    return materialize(
        aggregate_measures(deployments, [year_month().alias("year_month")]).select(
            lit(stage).alias("stage"),
            "year_month",
            col("contacts").alias("row_count"),
            "responses",
            "conversions",
            to_money_or_zero("cents").alias("total_revenue"),
        )
    )


@temporary_copies()
def load_to_report(
    base: DataFrame,
    lines: DataFrame,
    events: DataFrame,
    output_dir: str,
    end_date: date,
) -> DataFrame:
    """Update, validate and report on a copy of the base table; return each stage's monthly totals.

    Writes the clean ``deployments`` table, the excluded records (``rejected_lines``, ``unmatched_events``,
    ``quarantine``), the final ``reports`` and ``stage_totals`` to ``output_dir``, and publishes the six
    temporary views. Every run starts from the unmodified inputs, so the job is safe to rerun.
    """
    spark = base.sparkSession
    staging_store, clean_store = (
        DeploymentStore(spark, f"{output_dir}/{name}")
        for name in ("merged", "deployments")
    )
    totals = [_compute_stage_totals("given", base)]
    staging_store.replace(base)
    upsert_deliveries(staging_store, lines, f"{output_dir}/rejected_lines")
    totals.append(_compute_stage_totals("upserted", staging_store.read()))
    merge_outcomes(staging_store, events, f"{output_dir}/unmatched_events")
    totals.append(_compute_stage_totals("merged", staging_store.read()))
    load_validated(staging_store.read(), clean_store, f"{output_dir}/quarantine")
    totals.append(_compute_stage_totals("clean", clean_store.read()))

    clean_store.read().createOrReplaceTempView(CLEAN_VIEW)
    with small_tasks(clean_store.read()):
        for name, report in run_sql_report(spark, CLEAN_VIEW, end_date).items():
            numbered = report.select("row_no", *report.drop("row_no").columns)
            overwrite_folder(numbered, f"{output_dir}/reports/{name}", single_file=True)
    return overwrite_folder(
        reduce(DataFrame.unionByName, totals),
        f"{output_dir}/stage_totals",
        single_file=True,
    )
