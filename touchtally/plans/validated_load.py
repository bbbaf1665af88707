"""Load a clean deployments table with one valid row per tactic id, and quarantine the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, greatest, isnull, lit, when

from touchtally.functions.dates import year_month
from touchtally.functions.exact import to_money_or_zero
from touchtally.functions.measures import aggregate_measures
from touchtally.plans.deployment_store import DeploymentStore
from touchtally.scale.bloom import might_match
from touchtally.scale.sizing import small_tasks
from touchtally.scale.skew import flag_first
from touchtally.schema import DEPLOYMENTS
from touchtally.storage.sinks import rebalance_by_month, overwrite_folder
from touchtally.storage.workspace import materialize, temporary_copies

LOADED = "loaded"
REQUIRED_COLUMNS = ("tactic_id", "client_id", "campaign_id", "deployment_date")

# When deduplicating by tactic id, keep the row with the most complete outcome data.
DEDUP_ORDER_COLUMNS = ("conversion_flag", "response_flag", "deployment_date", "revenue")


def _has_invalid_flag(outcome: str) -> Column:
    flag = col(f"{outcome}_flag")
    return flag.isNull() | ~flag.isin(0, 1)


def _has_invalid_date(outcome: str) -> Column:
    outcome_date = col(f"{outcome}_date")
    is_missing_or_early = outcome_date.isNull() | (
        outcome_date < col("deployment_date")
    )
    return when(col(f"{outcome}_flag") == 1, is_missing_or_early).otherwise(
        outcome_date.isNotNull()
    )


def classify(deployments: DataFrame) -> DataFrame:
    """Add a ``status`` column: the row's first validation error, otherwise 'loaded' or 'duplicate'.

    Tactic ids are counted first, so full rows are shuffled only for ids that may have duplicates.
    """
    validation_error = (
        when(greatest(*map(isnull, REQUIRED_COLUMNS)), "missing_key")
        .when(
            _has_invalid_flag("response") | _has_invalid_flag("conversion"), "bad_flag"
        )
        .when(
            _has_invalid_date("response") | _has_invalid_date("conversion"),
            "bad_outcome_date",
        )
    )
    df = deployments.select(*DEPLOYMENTS.names)
    # Break ties on the remaining columns so deduplication is deterministic across runs and task retries.
    sort_keys = [
        *DEDUP_ORDER_COLUMNS,
        *[name for name in DEPLOYMENTS.names if name not in DEDUP_ORDER_COLUMNS],
    ]
    duplicate_keys = materialize(df.groupBy("tactic_id").count().filter("count > 1"))
    is_candidate = validation_error.isNull() & might_match(
        duplicate_keys, ["tactic_id"]
    )
    candidates = flag_first(
        df.filter(is_candidate),
        ["tactic_id"],
        [desc(name) for name in sort_keys],
        "wins",
    )
    ranked = candidates.withColumn(
        "status", when(col("wins"), LOADED).otherwise("duplicate")
    ).drop("wins")
    non_candidates = df.filter(~is_candidate).withColumn(
        "status", coalesce(validation_error, lit(LOADED))
    )
    rebalanced = materialize(
        rebalance_by_month(ranked.withColumn("year_month", year_month()))
    )
    return non_candidates.unionByName(rebalanced.drop("year_month"))


@temporary_copies()
def load_validated(
    deployments: DataFrame, store: DeploymentStore, quarantine_dir: str
) -> DataFrame:
    """Overwrite the clean table and the quarantine; return their row counts and revenue by status and month."""
    with small_tasks(deployments):
        classified = classify(deployments)
        store.replace(classified.filter(col("status") == LOADED))
        quarantine = overwrite_folder(
            classified.filter(col("status") != LOADED), quarantine_dir
        )
    written = (
        store.read()
        .select(*DEPLOYMENTS.names, lit(LOADED).alias("status"))
        .unionByName(quarantine)
    )
    return aggregate_measures(
        written, ["status", year_month().alias("year_month")]
    ).select(
        "status",
        "year_month",
        col("contacts").alias("row_count"),
        to_money_or_zero("cents").alias("total_revenue"),
    )
