"""Merge late-arriving and restated outcomes from the outcome feed into the deployments table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from touchtally.functions.measures import OUTCOMES
from touchtally.operators.outcomes import get_latest_outcomes, pivot_outcomes
from touchtally.plans.deployment_store import OUTCOME_COLUMNS, DeploymentStore
from touchtally.scale.bloom import might_match
from touchtally.scale.sizing import small_tasks
from touchtally.scale.skew import HeavyKeys, salted_join
from touchtally.schema import OUTCOME_EVENTS
from touchtally.storage.batch_log import BatchLog
from touchtally.storage.sinks import (
    rebalance_by_month,
    collect_distinct_months,
    overwrite_folder,
)
from touchtally.storage.workspace import materialize, temporary_copies

MERGE_KEY = ["tactic_id"]


def _apply_reported_outcomes(joined: DataFrame) -> DataFrame:
    """Apply the reported outcomes to the deployments, setting ``differs`` on rows where a value changed."""
    current = struct(*OUTCOME_COLUMNS)
    original = coalesce("as_loaded", current)
    # A conversion with no amount falls back to the originally loaded revenue, not the superseded event's.
    fallback_revenue = when(
        col("reported_conversion").isNotNull(), original["revenue"]
    ).otherwise(col("revenue"))
    updates = {"revenue": coalesce("reported_revenue", fallback_revenue)}
    for outcome in OUTCOMES:
        reported_date = col(f"reported_{outcome}")
        updates[f"{outcome}_flag"] = when(reported_date.isNotNull(), 1).otherwise(
            col(f"{outcome}_flag")
        )
        updates[f"{outcome}_date"] = coalesce(reported_date, f"{outcome}_date")
    merged = struct(*[updates[name].alias(name) for name in OUTCOME_COLUMNS])
    audit_cols = {
        "differs": merged != current,
        "changed": merged != original,
        "as_loaded": when(merged != original, original),
    }
    return joined.withColumns(updates | audit_cols)


def _update_latest_event_log(store: DeploymentStore, events: DataFrame) -> DataFrame:
    """Return the latest events for the incoming tactic ids across this and earlier merges, logging any new ones."""
    event_log = BatchLog(
        store.spark,
        f"{store.path}/_winning_events",
        OUTCOME_EVENTS.toDDL(),
        "tactic_id",
    )
    incoming = materialize(get_latest_outcomes(events).select(*OUTCOME_EVENTS.names))
    batch_id = event_log.next_batch_id()
    if not batch_id:
        event_log.append(incoming, batch_id)
        return incoming
    logged_events = materialize(event_log.lookup(incoming, batch_id))
    latest_events = materialize(get_latest_outcomes(incoming.union(logged_events)))
    if not (new_events := materialize(latest_events.subtract(logged_events))).isEmpty():
        event_log.append(new_events, batch_id)
    return latest_events


def _merge_latest_outcomes(
    store: DeploymentStore, latest_events: DataFrame, unmatched_dir: str
) -> None:
    """Merge the latest events, comparing outcome columns first to shuffle full rows only for ids that may change."""
    reported = materialize(pivot_outcomes(latest_events))
    existing = store.read()
    skewed_keys = HeavyKeys.find(existing, MERGE_KEY)
    matched = _apply_reported_outcomes(
        salted_join(
            existing.filter(might_match(reported, MERGE_KEY)),
            reported,
            MERGE_KEY,
            "inner",
            skewed_keys,
        )
    )
    matched_keys = materialize(
        matched.select(*MERGE_KEY, "year_month", "differs").distinct()
    )
    unmatched_keys = materialize(
        reported.select(*MERGE_KEY).join(matched_keys, MERGE_KEY, "left_anti")
    )
    unmatched = latest_events.filter(might_match(unmatched_keys, MERGE_KEY)).join(
        unmatched_keys, MERGE_KEY, "left_semi"
    )
    overwrite_folder(unmatched.select(*OUTCOME_EVENTS.names), unmatched_dir)

    changed_keys = matched_keys.filter("differs")
    months = collect_distinct_months(changed_keys)
    is_candidate = might_match(changed_keys, MERGE_KEY)
    target = store.read(months)
    merged = _apply_reported_outcomes(
        salted_join(
            target.filter(is_candidate), reported, MERGE_KEY, "left", skewed_keys
        )
    )
    store.rewrite(
        months,
        target.filter(~is_candidate).unionByName(
            rebalance_by_month(merged.select(*store.schema.names))
        ),
    )


@temporary_copies()
def merge_outcomes(
    store: DeploymentStore, events: DataFrame, unmatched_dir: str
) -> None:
    """Update the flags, dates and revenue of each existing row from the latest events for its tactic id.

    The latest events are logged with the table, so batches may arrive out of order or be replayed. Only
    month partitions in which a value changes are rewritten. ``unmatched_dir`` is overwritten with the latest
    events for the tactic ids in this merge that have no matching deployment yet.
    """
    store.recover()
    with small_tasks(store.read(), events):
        _merge_latest_outcomes(
            store, _update_latest_event_log(store, events), unmatched_dir
        )
