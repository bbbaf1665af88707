"""Classify each offer feed as snapshot or append, and load it accordingly."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from touchtally.operators.offers import in_treatment_window
from touchtally.operators.partitions import (
    APPEND,
    INCONCLUSIVE,
    SNAPSHOT,
    partition_overlap,
)
from touchtally.scale.bounded import create_local_dataframe
from touchtally.scale.skew import salted_join
from touchtally.sources.day_folders import list_feed_folders, read_day_partitions
from touchtally.storage.workspace import materialize

log = logging.getLogger(__name__)

OFFER_KEY_SCHEMA = "clnt_id string, offr_id string"

ADVICE = {
    SNAPSHOT: "read the latest partition only",
    APPEND: "read a date range, chosen by treatment window",
    INCONCLUSIVE: "investigate before loading",
}


def diagnose_feeds(
    spark: SparkSession,
    root: str,
    new_date: date,
    old_date: date,
    key_schema: str = OFFER_KEY_SCHEMA,
) -> DataFrame:
    """Compare two daily partitions of every feed under ``root``; log and return each verdict with its advice."""
    folders = list_feed_folders(spark, root)
    offers = read_day_partitions(spark, folders, [new_date, old_date], key_schema)
    feeds = create_local_dataframe(spark, [(feed,) for feed in folders], "feed string")
    overlap = partition_overlap(
        offers, new_date, old_date, StructType.fromDDL(key_schema).names, feeds
    )
    with_advice = overlap.withColumn("advice", col("verdict")).replace(
        ADVICE, subset="advice"
    )
    diagnostics = materialize(with_advice)
    for row in diagnostics.toLocalIterator():
        log.info("Feed %s is %s: %s", row.feed, row.verdict, row.advice)
    return diagnostics


@dataclass(frozen=True)
class CurrentOffers:
    """The offers active on a given date, and the feeds skipped because they could not be classified."""

    rows: DataFrame
    inconclusive_feeds: DataFrame


def load_current_offers(offers: DataFrame, as_of: date) -> CurrentOffers:
    """Load the ``as_of`` partition of each snapshot feed and the active treatments of each append feed."""
    verdicts = materialize(
        partition_overlap(offers, as_of, as_of - timedelta(1)).select("feed", "verdict")
    )
    verdict = col("verdict")
    partition_date = col("effect_date")
    inconclusive = verdicts.filter(verdict == INCONCLUSIVE).select("feed")
    for row in inconclusive.toLocalIterator():
        log.warning("Feed %s is inconclusive and was not loaded", row.feed)

    is_latest = partition_date == as_of
    is_active = (partition_date <= as_of) & in_treatment_window(lit(as_of))
    classified = salted_join(
        offers.filter(is_latest | is_active), verdicts, ["feed"], "inner"
    )
    current_offers = classified.filter(
        (verdict == SNAPSHOT) & is_latest | (verdict == APPEND) & is_active
    )
    return CurrentOffers(current_offers.distinct(), inconclusive)
