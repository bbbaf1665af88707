"""Upsert delivered CSV lines into the deployments table, keeping the latest version of each row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    desc,
    every,
    explode,
    struct,
    when,
)

from touchtally.functions.dates import year_month
from touchtally.plans.deployment_store import DeploymentStore
from touchtally.scale.bloom import might_match
from touchtally.scale.sizing import small_tasks
from touchtally.scale.skew import HeavyKeys, first_per_key, salted_join
from touchtally.schema import DEPLOYMENTS
from touchtally.sources.csv_export import parse_lines
from touchtally.storage.sinks import (
    rebalance_by_month,
    collect_distinct_months,
    overwrite_folder,
)
from touchtally.storage.workspace import materialize, temporary_copies

MERGE_KEY = ["tactic_id"]


def _stage_incoming_rows(lines: DataFrame, rejects_dir: str) -> DataFrame:
    """Return the latest valid line per tactic id as a table row, and write rejected lines to ``rejects_dir``."""
    reason = coalesce("fault", when(col("tactic_id").isNull(), "missing_tactic_id"))
    is_rejected = col("reason").isNotNull()
    classified = parse_lines(lines).withColumn("reason", reason)
    parsed = materialize(
        classified.withColumn("line_text", when(is_rejected, col("line_text")))
    )
    overwrite_folder(
        parsed.filter(is_rejected).select(*lines.columns, "reason"), rejects_dir
    )

    latest = first_per_key(
        parsed.filter(~is_rejected), MERGE_KEY, [desc("file_name"), desc("line_no")]
    )
    delivered_in = struct("file_name", "line_no").alias("delivered_in")
    return materialize(
        latest.select(
            *DEPLOYMENTS.names, delivered_in, year_month().alias("year_month")
        )
    )


def _upsert_rows(store: DeploymentStore, incoming: DataFrame) -> None:
    """Upsert staged rows, using a Bloom filter to shuffle only the existing rows whose id may match."""
    is_candidate = might_match(incoming, MERGE_KEY)
    existing = store.read().select(
        *MERGE_KEY, "year_month", "change_type", "delivered_in"
    )
    skewed_keys = HeavyKeys.find(existing, MERGE_KEY)
    matches = salted_join(
        existing.filter(is_candidate),
        incoming.select(*MERGE_KEY),
        MERGE_KEY,
        "left_semi",
        skewed_keys,
    ).groupBy(*MERGE_KEY)
    matches = matches.agg(
        # collect_set skips nulls, so wrap the month in a struct to keep the null month of undated rows.
        collect_set(struct("year_month"))["year_month"].alias("old_months"),
        F.max("delivered_in").alias("old_delivery"),
        when(every(col("change_type") == "inserted"), "inserted")
        .otherwise("replaced")
        .alias("change_type"),
    )
    is_latest = col("old_delivery").isNull() | (
        col("delivered_in") >= col("old_delivery")
    )
    upserts = materialize(
        incoming.join(matches, MERGE_KEY, "left")
        .filter(is_latest)
        .fillna({"change_type": "inserted"})
    )

    months = collect_distinct_months(
        upserts,
        explode(array_append(coalesce("old_months", array()), col("year_month"))),
    )
    target = store.read(months)
    retained = salted_join(
        target.filter(is_candidate),
        upserts.select(*MERGE_KEY),
        MERGE_KEY,
        "left_anti",
        skewed_keys,
    )
    merged = retained.unionByName(upserts, allowMissingColumns=True).select(
        *store.schema.names
    )
    store.rewrite(
        months, target.filter(~is_candidate).unionByName(rebalance_by_month(merged))
    )


@temporary_copies()
def upsert_deliveries(
    store: DeploymentStore, lines: DataFrame, rejects_dir: str
) -> None:
    """Upsert the latest well-formed line per tactic id, replacing all existing rows with that id.

    Lines are ordered by file name, then line number, so a late-arriving file never overwrites newer data. Only
    month partitions that gain or lose a row are rewritten. ``rejects_dir`` is overwritten with the rejected
    lines, including headers. The upsert is idempotent: reapplying the same lines yields the same deployments.
    """
    store.recover()
    with small_tasks(store.read(), lines):
        _upsert_rows(store, _stage_incoming_rows(lines, rejects_dir))
