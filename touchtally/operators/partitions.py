"""Detect whether a feed's daily partitions are full snapshots (all keys) or incremental appends (new keys only).

Inputs must have ``feed``, ``effect_date`` and the key columns. Keys are compared by grouping,
so the comparison is null-safe and hot keys are partially aggregated before the shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, max_by, when

OFFER_KEY = ("clnt_id", "offr_id")

SNAPSHOT = "SNAPSHOT"
APPEND = "APPEND"
INCONCLUSIVE = "INCONCLUSIVE"

_COUNT_COLUMNS = ["rows_new", "rows_old", "overlap", "only_in_new", "only_in_old"]


def _classify_load_type() -> Column:
    return (
        when(col("overlap") == 0, APPEND)
        .when(col("only_in_new") > 0, SNAPSHOT)
        .otherwise(INCONCLUSIVE)
        .alias("verdict")
    )


def partition_key_changes(
    offers: DataFrame, new_date: date, old_date: date, keys: Sequence[str] = OFFER_KEY
) -> DataFrame:
    """Return each key's row count in two daily partitions and whether it was retained, added or removed."""
    effect_date = col("effect_date")
    presence = (
        when(col("rows_old") == 0, "only_in_new")
        .when(col("rows_new") == 0, "only_in_old")
        .otherwise("both")
    )
    return (
        offers.filter(effect_date.isin(new_date, old_date))
        .groupBy("feed", *keys)
        .agg(
            count_if(effect_date == new_date).alias("rows_new"),
            count_if(effect_date == old_date).alias("rows_old"),
        )
        .select("feed", *keys, presence.alias("presence"), "rows_new", "rows_old")
    )


def partition_overlap(
    offers: DataFrame,
    new_date: date,
    old_date: date,
    keys: Sequence[str] = OFFER_KEY,
    feeds: DataFrame | None = None,
) -> DataFrame:
    """Count rows and shared, added and removed keys in two daily partitions, and classify each feed's load type.

    Feeds missing both partitions are still reported. Pass ``feeds`` to list the expected feeds if
    ``offers`` does not contain them all.
    """
    presence = col("presence")
    counts = (
        partition_key_changes(offers, new_date, old_date, keys)
        .groupBy("feed")
        .agg(
            F.sum("rows_new").alias("rows_new"),
            F.sum("rows_old").alias("rows_old"),
            count_if(presence == "both").alias("overlap"),
            count_if(presence == "only_in_new").alias("only_in_new"),
            count_if(presence == "only_in_old").alias("only_in_old"),
        )
    )
    if feeds is None:
        feeds = offers.select("feed").distinct()
    return (
        feeds.join(counts, "feed", "left")
        .fillna(0, _COUNT_COLUMNS)
        .select("feed", *_COUNT_COLUMNS, _classify_load_type())
    )


def partition_overlap_history(
    offers: DataFrame, keys: Sequence[str] = OFFER_KEY
) -> DataFrame:
    """Compute ``partition_overlap`` and the number of missing days for each pair of consecutive load dates.

    Each key is tagged with the date it was last seen. The overlap is the keys last seen on the previous
    load date, which avoids a self-join between partitions.
    """
    last_seen = lag("effect_date").over(
        Window.partitionBy("feed", *keys).orderBy("effect_date")
    )
    load_stats = (
        offers.groupBy("feed", *keys, "effect_date")
        .count()
        .withColumn("last_seen", last_seen)
        .groupBy("feed", "effect_date", "last_seen")
        .agg(count("*").alias("keys"), F.sum("count").alias("rows"))
        .groupBy("feed", "effect_date")
        .agg(
            F.sum("keys").alias("keys_new"),
            F.sum("rows").alias("rows_new"),
            F.max("last_seen").alias("latest_seen"),
            max_by("keys", "last_seen").alias("keys_seen_then"),
        )
    )
    feed_window = Window.partitionBy("feed").orderBy("effect_date")
    with_previous_load = load_stats.withColumns(
        {
            "previous_date": lag("effect_date").over(feed_window),
            "keys_old": lag("keys_new").over(feed_window),
            "rows_old": lag("rows_new").over(feed_window),
        }
    )
    overlap = when(
        col("latest_seen") == col("previous_date"), col("keys_seen_then")
    ).otherwise(0)
    return (
        with_previous_load.filter(col("previous_date").isNotNull())
        .withColumns(
            {
                "missing_days": datediff("effect_date", "previous_date") - 1,
                "overlap": overlap,
                "only_in_new": col("keys_new") - overlap,
                "only_in_old": col("keys_old") - overlap,
            }
        )
        .select(
            "feed",
            "effect_date",
            "previous_date",
            "missing_days",
            *_COUNT_COLUMNS,
            _classify_load_type()
        )
    )
