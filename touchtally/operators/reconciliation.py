"""Reconciliation of the outcome feed and the CSV export against the deployments table.

These reports preview what a merge or an upsert would change. Both sides are aggregated to one row
per key before they are compared, so duplicate ids cannot skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, inline, lit, struct, when

from touchtally.functions.dates import year_month
from touchtally.functions.exact import to_cents, to_money_or_zero
from touchtally.functions.keys import fingerprint
from touchtally.functions.measures import OUTCOMES
from touchtally.operators.outcomes import get_latest_outcomes, pivot_outcomes
from touchtally.scale.sizing import sized_to_input, spread
from touchtally.scale.skew import HeavyKeys, combine_heavy, salted_join
from touchtally.schema import DEPLOYMENTS
from touchtally.storage.workspace import materialize

OUTCOME_COLUMNS = (
    "response_flag",
    "response_date",
    "conversion_flag",
    "conversion_date",
    "revenue",
)

# Columns that must be equal at each match level; a match at one level implies all earlier levels.
MATCH_LEVEL_COLUMNS = {
    "id": ["tactic_id"],
    "contact": [name for name in DEPLOYMENTS.names if name not in OUTCOME_COLUMNS],
    "row": DEPLOYMENTS.names,
}


def _aggregate_stored_outcomes(deployments: DataFrame) -> DataFrame:
    """Return outcome flags, first contact date, latest outcome dates and maximum revenue per tactic id."""

    def max_if_flagged(outcome: str, column: str) -> Column:
        return F.max(when(col(f"{outcome}_flag") == 1, col(column)))

    deployments_with_id = deployments.filter(col("tactic_id").isNotNull())
    outcomes = deployments_with_id.select(
        "tactic_id", "deployment_date", *OUTCOME_COLUMNS, lit(1).alias("copies")
    )
    heavy_keys = HeavyKeys.find(outcomes, ["tactic_id"])
    pre_aggregated = combine_heavy(outcomes, ["tactic_id"], ["copies"], heavy_keys)
    by_tactic = spread(pre_aggregated, ["tactic_id"], heavy_keys.total_rows).groupBy(
        "tactic_id"
    )
    return by_tactic.agg(
        *[
            bool_or(col(f"{outcome}_flag").eqNullSafe(1)).alias(f"has_{outcome}")
            for outcome in OUTCOMES
        ],
        F.min("deployment_date").alias("deployment_date"),
        *[
            max_if_flagged(outcome, f"{outcome}_date").alias(f"stored_{outcome}")
            for outcome in OUTCOMES
        ],
        max_if_flagged("conversion", "revenue").alias("stored_revenue"),
    )


def _compare_outcome(outcome: str) -> Column:
    """Build a struct of an outcome's match status (null if neither side has it) and each side's revenue in cents."""
    in_table = col(f"has_{outcome}")
    in_feed = col(f"reported_{outcome}").isNotNull()
    has_amount = lit(outcome == "conversion")
    table_cents, feed_cents = [
        when(has_amount, to_cents(name))
        for name in ("stored_revenue", "reported_revenue")
    ]
    match_status = (
        when(~in_feed, when(in_table, "only_in_table"))
        .when(in_table.isNull(), "unknown_contact")
        .when(~in_table, "only_in_feed")
        .when(
            ~col(f"reported_{outcome}").eqNullSafe(col(f"stored_{outcome}")),
            "other_date",
        )
        .when(
            feed_cents.isNotNull() & ~feed_cents.eqNullSafe(table_cents), "other_amount"
        )
        .otherwise("agreed")
    )
    return struct(
        lit(outcome).alias("outcome"),
        match_status.alias("finding"),
        table_cents.alias("table_cents"),
        feed_cents.alias("feed_cents"),
    )


@sized_to_input
def outcome_reconciliation(
    deployments: DataFrame, outcome_events: DataFrame
) -> DataFrame:
    """Compare the table with the feed, counting tactic ids per contact month, outcome and match status."""
    feed_outcomes = pivot_outcomes(get_latest_outcomes(outcome_events))
    return (
        _aggregate_stored_outcomes(deployments)
        .join(feed_outcomes, "tactic_id", "full")
        .select("deployment_date", inline(array(*map(_compare_outcome, OUTCOMES))))
        .filter(col("finding").isNotNull())
        .groupBy(year_month().alias("year_month"), "outcome", "finding")
        .agg(
            count("*").alias("tactics"),
            to_money_or_zero(F.sum("table_cents")).alias("table_revenue"),
            to_money_or_zero(F.sum("feed_cents")).alias("feed_revenue"),
        )
    )


def _row_fingerprints() -> Column:
    """Build an array with one row fingerprint per match level."""
    fingerprints = [
        struct(lit(level).alias("depth"), fingerprint(columns).alias("content"))
        for level, columns in MATCH_LEVEL_COLUMNS.items()
    ]
    return array(*fingerprints)


def export_reconciliation(exported: DataFrame, deployments: DataFrame) -> DataFrame:
    """Count parsed export rows per ``file_name``, classified by their closest match in the table.

    A row is identical, differs only in outcome columns, has a stored id but different contact columns, or is
    not in the table. Rows are shuffled as an id and a fingerprint of the compared columns.
    """
    join_keys = ["tactic_id", "depth", "content"]
    export_counts = materialize(
        exported.select("*", inline(_row_fingerprints()))
        .groupBy("file_name", *join_keys)
        .count()
    )
    export_ids = materialize(export_counts.select("tactic_id").distinct())
    stored_fingerprints = deployments.select(
        "tactic_id", _row_fingerprints().alias("signatures")
    )
    stored_counts = (
        salted_join(stored_fingerprints, export_ids, ["tactic_id"], "left_semi")
        .select("tactic_id", inline("signatures"))
        .groupBy(*join_keys)
        .agg(count("*").alias("copies"))
    )

    def count_rows_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    total_rows = count_rows_if(col("depth") == "id")
    matched = {
        level: count_rows_if((col("depth") == level) & (col("copies") > 0))
        for level in MATCH_LEVEL_COLUMNS
    }
    return (
        export_counts.join(stored_counts, join_keys, "left")
        .groupBy("file_name")
        .agg(
            total_rows.alias("row_count"),
            matched["row"].alias("identical"),
            (matched["contact"] - matched["row"]).alias("other_outcome"),
            (matched["id"] - matched["contact"]).alias("other_contact"),
            (total_rows - matched["id"]).alias("not_in_table"),
        )
    )
