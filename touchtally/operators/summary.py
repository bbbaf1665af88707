"""Single-row summary metrics for a period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from touchtally.functions.exact import percent, rounded_percent, to_money
from touchtally.functions.measures import aggregate_measures, unique_clients
from touchtally.scale.sizing import small_tasks
from touchtally.storage.workspace import materialize

SUMMARY_TITLE = "Campaign Analysis Summary"


def executive_summary(deployments: DataFrame) -> DataFrame:
    """Return distinct non-null deployment, client and campaign counts, rounded percentage rates and revenue.

    Tactic ids are nearly unique, so partial aggregation retains almost all of a task's input.
    The result is therefore materialized eagerly using small tasks.
    """
    totals = aggregate_measures(
        deployments,
        [],
        count_distinct("tactic_id").alias("total_deployments"),
        unique_clients(),
        count_distinct("campaign_id").alias("total_campaigns"),
    )
    summary = totals.select(
        lit(SUMMARY_TITLE).alias("report_title"),
        "total_deployments",
        "unique_clients",
        "total_campaigns",
        rounded_percent("response_sum", "response_values").alias(
            "overall_response_rate"
        ),
        rounded_percent("conversion_sum", "conversion_values").alias(
            "overall_conversion_rate"
        ),
        to_money("cents").alias("total_revenue"),
    )
    with small_tasks(deployments):
        return materialize(summary)


def _count_distinct_with_null(column: str) -> Column:
    return count_distinct(column) + (count("*") > count(column)).cast("int")


def executive_summary_raw(deployments: DataFrame) -> DataFrame:
    """Return unrounded summary metrics.

    Every row counts as a deployment, and a null client or campaign counts as one distinct value.
    """
    totals = aggregate_measures(
        deployments,
        [],
        _count_distinct_with_null("client_id").alias("unique_clients"),
        _count_distinct_with_null("campaign_id").alias("total_campaigns"),
    )
    return totals.select(
        zeroifnull("contacts").alias("total_deployments"),
        "unique_clients",
        "total_campaigns",
        percent("response_sum", "response_values").alias("overall_response_rate"),
        percent("conversion_sum", "conversion_values").alias("overall_conversion_rate"),
        to_money("cents").alias("total_revenue"),
    )
