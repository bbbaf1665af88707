"""Data quality reports. These take unfiltered tables so that rows with null dates are also reported."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when, zeroifnull

from touchtally.functions.exact import rounded_percent
from touchtally.functions.keys import fingerprint
from touchtally.functions.measures import OUTCOMES
from touchtally.scale.skew import HeavyKeys, salted_join
from touchtally.schema import DEPLOYMENTS
from touchtally.storage.workspace import materialize


def _count_by_condition(
    df: DataFrame, conditions: dict[str, Column], label: str, count: str
) -> DataFrame:
    """Return one row per named condition with its matching row count and ``total_rows``, using a single scan."""
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    totals = df.agg(F.count("*").alias("total_rows"), *count_exprs)
    return totals.unpivot("total_rows", list(conditions), label, count)


def null_profile(df: DataFrame) -> DataFrame:
    """Compute the null count and percentage for every column."""
    null_conditions = {name.lower(): col(name).isNull() for name in df.columns}
    return _count_by_condition(df, null_conditions, "column_name", "null_rows").select(
        "column_name",
        "total_rows",
        "null_rows",
        rounded_percent("null_rows", "total_rows").alias("null_pct"),
    )


def duplicate_tactics(deployments: DataFrame) -> DataFrame:
    """Find duplicate tactic ids. One version means exact duplicates; more than one means conflicting records.

    Ids are counted first. Only rows with a duplicate id are then compared, using a 128-bit
    hash so that full rows are never shuffled.
    """
    with_id = deployments.filter(col("tactic_id").isNotNull())
    duplicate_ids = materialize(
        with_id.groupBy("tactic_id").count().filter("count > 1")
    )
    hashes = fingerprint(DEPLOYMENTS.names).alias("forwards"), fingerprint(
        DEPLOYMENTS.names[::-1]
    ).alias("backwards")
    hashed = with_id.select("tactic_id", "client_id", *hashes)
    heavy_keys = HeavyKeys.among(duplicate_ids, ["tactic_id"])
    versions = (
        salted_join(hashed, duplicate_ids, ["tactic_id"], "left_semi", heavy_keys)
        .groupBy(*hashed.columns)
        .count()
    )
    return versions.groupBy("tactic_id").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        count_distinct("client_id").alias("clients"),
    )


def _outcome_rules(outcome: str) -> dict[str, Column]:
    flag = col(f"{outcome}_flag")
    outcome_date = col(f"{outcome}_date")
    return {
        f"{outcome}_flag_invalid": ~flag.isin(0, 1),
        f"{outcome}_without_date": (flag == 1) & outcome_date.isNull(),
        f"{outcome}_date_without_flag": outcome_date.isNotNull() & ~flag.eqNullSafe(1),
        f"{outcome}_before_deployment": outcome_date < col("deployment_date"),
    }


def flag_date_rules(deployments: DataFrame) -> DataFrame:
    """Count the deployments that violate each consistency rule on outcome flags, dates and revenue."""
    rules = {
        name: is_violated
        for outcome in OUTCOMES
        for name, is_violated in _outcome_rules(outcome).items()
    }
    has_response = col("response_flag").eqNullSafe(1)
    rules["conversion_without_response"] = (col("conversion_flag") == 1) & ~has_response
    rules["negative_revenue"] = col("revenue") < 0
    counts = _count_by_condition(deployments, rules, "rule_name", "violations")
    return counts.select("rule_name", "violations", "total_rows")


def campaign_calendar(deployments: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Reconcile deployments with the calendar: unknown or unused campaigns, name mismatches, out-of-range dates."""
    daily_counts = deployments.groupBy(
        "campaign_id", "campaign_name", "deployment_date"
    ).count()
    calendar = campaigns.select(
        "campaign_id",
        col("campaign_name").alias("listed_name"),
        "start_date",
        "end_date",
        lit(True).alias("listed"),
    )

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    return (
        daily_counts.join(calendar, "campaign_id", "full")
        .groupBy("campaign_id")
        .agg(
            (F.count("listed") > 0).alias("is_listed"),
            zeroifnull(F.sum("count")).alias("deployments"),
            count_distinct("campaign_name").alias("distinct_names"),
            count_rows_where(col("campaign_name") != col("listed_name")).alias(
                "wrong_name_rows"
            ),
            count_rows_where(col("deployment_date") < col("start_date")).alias(
                "early_rows"
            ),
            count_rows_where(col("deployment_date") > col("end_date")).alias(
                "late_rows"
            ),
        )
    )
