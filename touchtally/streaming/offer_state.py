"""Maintain the latest state of each client-offer key as daily partitions arrive, possibly out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from touchtally.operators.partitions import OFFER_KEY
from touchtally.scale.skew import salted_join
from touchtally.storage.keyed_table import KeyedTable
from touchtally.streaming.runner import start_job

KEYS = ["feed", *OFFER_KEY]
STATE_SCHEMA = "feed string, clnt_id string, offr_id string, first_seen date, last_seen date, offer_status string"


def _table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/offers", STATE_SCHEMA, KEYS)


def start(
    offers: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start aggregating an offer stream, upserting the keys in each micro-batch.

    State is a min and max over ``effect_date``, so late-arriving data cannot overwrite a newer status.
    """
    latest_record = F.max(struct("effect_date", "offer_status"))
    state = offers.groupBy(*KEYS).agg(
        F.min("effect_date").alias("first_seen"),
        latest_record["effect_date"].alias("last_seen"),
        latest_record["offer_status"].alias("offer_status"),
    )
    return start_job(
        state, folder, _table(offers.sparkSession, folder).upsert, interval, "update"
    )


def read_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the state of every key seen so far, flagging those present in their feed's latest partition.

    ``in_latest`` is computed at read time; storing it would mean rewriting all absent keys every day.
    """
    state = _table(spark, folder).read()
    latest_date_by_feed = state.groupBy("feed").agg(
        F.max("last_seen").alias("newest_day")
    )
    in_latest = col("last_seen") == col("newest_day")
    return salted_join(state, latest_date_by_feed, ["feed"], "inner").select(
        *state.columns, in_latest.alias("in_latest")
    )
