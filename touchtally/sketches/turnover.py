"""Key turnover estimates per feed, from stored theta sketches of each day's keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from touchtally.functions.dates import month_start, month_sequence
from touchtally.functions.keys import fingerprint
from touchtally.operators.partitions import OFFER_KEY

# 2**14 hashes: 128 KiB at most and a standard error of about 0.8%.
THETA_LG_NOM_ENTRIES = 14


def build_daily_sketches(
    offers: DataFrame, keys: Sequence[str] = OFFER_KEY
) -> DataFrame:
    """Build a theta sketch of the distinct keys for each feed and day."""
    sketch = theta_sketch_agg(fingerprint(keys), THETA_LG_NOM_ENTRIES)
    return offers.groupBy("feed", "effect_date").agg(sketch.alias("keys"))


def estimate_daily_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate key counts and overlap for every pair of days in a feed, using only ``build_daily_sketches`` output.

    The output has one row per pair of days, so its size depends on the date range, not on the number of keys.
    Each sketch is replicated to its own and every later month, which spreads a long feed's self-join over many tasks.
    """

    def build_join_side(side: str, month: Column) -> DataFrame:
        estimates = sketches.select(
            "feed", month, "effect_date", "keys", theta_sketch_estimate("keys")
        )
        return estimates.toDF(
            "feed", "month", f"{side}_date", f"{side}_keys", f"approx_keys_{side}"
        )

    latest_date = F.max("effect_date").over(Window.partitionBy("feed"))
    return (
        build_join_side("old", month_sequence("effect_date", latest_date))
        .withColumn("month", explode("month"))
        .join(build_join_side("new", month_start("effect_date")), ["feed", "month"])
        .filter(col("old_date") < col("new_date"))
        .select(
            "feed",
            "old_date",
            "new_date",
            "approx_keys_old",
            "approx_keys_new",
            theta_sketch_estimate(theta_intersection("old_keys", "new_keys")).alias(
                "approx_overlap"
            ),
        )
    )
