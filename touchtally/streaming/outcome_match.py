"""Match outcomes to their originating contacts, regardless of arrival order.

Either side may arrive arbitrarily late, so a stream-stream join would hold the whole history in its
state store. Instead, both sides are stored in one log keyed by tactic ID. Each micro-batch looks up
the history for its own IDs once and processes only that subset.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    every,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from touchtally.functions.dates import utc_date
from touchtally.functions.exact import Operand
from touchtally.functions.measures import OUTCOMES
from touchtally.scale.bloom import might_match
from touchtally.scale.sizing import small_tasks
from touchtally.scale.skew import HeavyKeys, salted_join
from touchtally.storage.batch_log import BatchLog
from touchtally.storage.sinks import append_batch, read_folder
from touchtally.storage.workspace import materialize
from touchtally.streaming.runner import start_job

OUTCOME_COLUMNS = ["event_id", "tactic_id", "outcome_type", "event_date"]
CONTACT_COLUMNS = ["tactic_id", "campaign_id", "channel", "deployment_date"]

_OUTCOME_CONTACT_SCHEMA = (
    "event_id bigint, tactic_id string, outcome_type string, event_date date, "
    "campaign_id string, channel string, deployment_date date"
)
MATCH_SCHEMA = f"{_OUTCOME_CONTACT_SCHEMA}, days_to_outcome int, batch_id bigint"


def _open_batch_log(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/seen", _OUTCOME_CONTACT_SCHEMA, "tactic_id")


def _outcomes(df: DataFrame) -> DataFrame:
    return df.filter(col("event_date").isNotNull()).select(*OUTCOME_COLUMNS)


def _select_contacts(df: DataFrame) -> DataFrame:
    return df.filter(col("deployment_date").isNotNull()).select(*CONTACT_COLUMNS)


def _deduplicate_against_history(
    incoming_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return the distinct incoming rows not already in the history, using a single shuffle."""
    flagged_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
        history_df.withColumn("is_new", lit(False))
    )
    return (
        flagged_df.groupBy(*incoming_df.columns)
        .agg(every("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _find_new_matches(
    new_df: DataFrame, history_df: DataFrame, max_days: int
) -> DataFrame:
    """Return the outcome-contact matches in which at least one side is new.

    Dates are bucketed by the attribution window length, and each outcome is joined only to the one or
    two buckets it can match. This avoids a Cartesian product for a tactic ID that is reused all year.
    Most contacts have no outcome and are dropped by a Bloom filter before the shuffle.
    """

    def date_bucket(date_col: Operand) -> Column:
        return floor(unix_date(date_col) / (max_days + 1))

    def join_candidates(outcome_rows: DataFrame, contact_rows: DataFrame) -> DataFrame:
        buckets = sequence(
            date_bucket(date_sub("event_date", max_days)), date_bucket("event_date")
        )
        outcomes = _outcomes(outcome_rows).withColumn("span", explode(buckets))
        contacts = (
            _select_contacts(contact_rows)
            .filter(may_match)
            .withColumn("span", date_bucket("deployment_date"))
        )
        return salted_join(
            outcomes, contacts, ["tactic_id", "span"], "inner", heavy_keys
        ).drop("span")

    combined_df = new_df.unionByName(history_df)
    heavy_keys = HeavyKeys.find(_outcomes(combined_df), ["tactic_id"])
    may_match = might_match(_outcomes(combined_df), ["tactic_id"])
    return (
        join_candidates(new_df, combined_df)
        .unionByName(join_candidates(history_df, new_df))
        .withColumn("days_to_outcome", datediff("event_date", "deployment_date"))
        .filter(col("days_to_outcome").between(0, max_days))
    )


def start(
    deployments: DataFrame,
    events: DataFrame,
    folder: str,
    interval: str | None = None,
    max_days: int = 30,
) -> StreamingQuery:
    """Start joining the streams on tactic ID, storing pairs whose outcome is 0 to ``max_days`` days after contact."""
    log = _open_batch_log(deployments.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch has no size statistics, so materialize it to get them.
        incoming_df = materialize(batch_df, read_by=log.spark)
        with small_tasks(incoming_df, log.read()):
            history_df = materialize(log.lookup(incoming_df, batch_id))
            new_df = materialize(_deduplicate_against_history(incoming_df, history_df))
            log.append(new_df, batch_id)
            append_batch(
                _find_new_matches(new_df, history_df, max_days),
                f"{folder}/matches",
                batch_id,
            )

    contacts = deployments.dropna(subset=["tactic_id", "deployment_date"]).select(
        *CONTACT_COLUMNS
    )
    outcomes = (
        events.filter(
            col("outcome_type").isin(*OUTCOMES) & col("event_time").isNotNull()
        )
        .withColumn("event_date", utc_date("event_time"))
        .select(*OUTCOME_COLUMNS)
    )
    return start_job(
        outcomes.unionByName(contacts, allowMissingColumns=True),
        folder,
        process_batch,
        interval,
    )


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all matches found so far, plus the outcomes not yet matched to a contact."""
    matches = read_folder(spark, f"{folder}/matches", MATCH_SCHEMA).drop("batch_id")
    unmatched_outcomes = _outcomes(_open_batch_log(spark, folder).read()).join(
        matches, OUTCOME_COLUMNS, "left_anti"
    )
    return matches.unionByName(unmatched_outcomes, allowMissingColumns=True)
