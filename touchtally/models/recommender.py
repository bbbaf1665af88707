"""Recommend running campaigns to past responders using item-to-item collaborative filtering.

A campaign's base score is its ``outlook``: the log of its recent responders per day times its remaining days.
Each campaign that the client responded to or was contacted for then adds its affinity with that campaign,
defined as the log lift of their observed co-occurrence over that expected by chance.
"""

from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_repeat,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    datediff,
    desc,
    explode,
    least,
    lit,
    log,
    row_number,
    sqrt,
    transform,
    when,
)

from touchtally.models.evaluation import report_metrics, safe_divide
from touchtally.models.features import HOLDOUT_DAYS
from touchtally.models.matrices import SparseBlock, blocks, sum_over_blocks
from touchtally.period import Period
from touchtally.scale.bounded import create_local_dataframe
from touchtally.scale.vocabulary import Vocabulary
from touchtally.storage.sinks import overwrite_folder
from touchtally.storage.workspace import materialize, temporary_copies

# The affinity matrix pairs all campaigns with the running ones. Above this size it is computed in multiple passes.
AFFINITIES_PER_PASS = 2_000_000

# Lookback window for measuring a campaign's responders per day.
RECENT_DAYS = 60

# Additive smoothing for observed and expected co-occurrence, to limit the influence of rare campaign pairs.
PAIR_PRIOR = 2


def is_running_during(period: Period) -> Column:
    """Check whether a campaign's dates overlap ``period``. A null end is open-ended; a null start never matches."""
    end_date = col("end_date")
    return (col("start_date") <= period.end) & (
        end_date.isNull() | (end_date >= period.start)
    )


def _build_client_histories(contacts: DataFrame, learn_until: date) -> DataFrame:
    """Collect each client's contact and response history as sets of campaign indices, bounded by the catalog size."""
    day = col("deployment_date")
    responded = col("response_flag") == 1
    conditions = {
        "contacted": day <= learn_until,
        "responded": responded & (day <= learn_until),
        "responded_recently": responded
        & Period.days_to(learn_until, RECENT_DAYS - 1).contains(),
        "responded_later": responded & (day > learn_until),
    }
    return contacts.groupBy("client_id").agg(
        *[
            collect_set(when(condition, col("number"))).alias(name)
            for name, condition in conditions.items()
        ]
    )


def _vectorise_histories(histories: DataFrame, size: int) -> DataFrame:
    """Encode each history as a sparse vector of contacts then responses, weighted so long histories do not dominate."""
    indices = concat("contacted", transform("responded", lambda index: index + size))
    return histories.filter(F.size("contacted") > 0).select(
        "client_id",
        indices.alias("indices"),
        array_repeat(lit(1), F.size("contacted") + F.size("responded")).alias("values"),
        (1 / sqrt(F.size("contacted"))).alias("weight"),
        col("responded").alias("excluded"),
    )


def _compute_affinities(
    vectors: DataFrame, size: int, targets: np.ndarray
) -> np.ndarray:
    """Compute the log lift of each target campaign (rows) with every campaign (contact, then response columns)."""

    def count_pairs(block: SparseBlock) -> np.ndarray:
        """Sum weighted co-occurrences with all other campaigns, then with each target, within each vector half."""
        weights = block["weight"][block.owners]
        group_ids = 2 * block.owners + block.indices // size
        counts = [
            np.bincount(group_ids) - 1,
            *(np.bincount(group_ids, block.indices % size == n) for n in targets),
        ]
        return np.concatenate(
            [
                np.bincount(block.indices, weights * count[group_ids], 2 * size)
                for count in counts
            ]
        )

    totals, observed = np.split(
        sum_over_blocks(vectors, (len(targets) + 1) * 2 * size, count_pairs).reshape(
            -1, 2, size
        ),
        [1],
    )
    expected = (
        totals[0].T[targets, :, None]
        * totals
        / np.maximum(totals.sum(axis=2, keepdims=True), 1)
    )
    log_lift = np.log((observed + PAIR_PRIOR) / (expected + PAIR_PRIOR))
    # Set each campaign's self-affinity to its affinity with its nearest neighbour, floored at zero.
    self_pairs = np.arange(len(targets)), slice(None), targets
    log_lift[self_pairs] = 0
    log_lift[self_pairs] = log_lift.max(axis=2)
    return log_lift.reshape(len(targets), -1).round(6)


def _select_top_targets(
    batches: Iterable[pa.RecordBatch],
    targets: np.ndarray,
    affinities: np.ndarray,
    outlooks: np.ndarray,
    count: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each client's top ``count`` target campaigns and their scores, skipping those in ``excluded``."""
    for block in blocks(batches):
        # Round so that near ties are broken by campaign index, regardless of summation order.
        scores = np.round(
            np.column_stack([block.dot(row) for row in affinities]) + outlooks, 9
        )
        excluded = block.rows["excluded"].flatten().to_numpy()
        row_ids = np.repeat(
            np.arange(len(scores)), block.rows["excluded"].value_lengths()
        )
        is_target = np.isin(excluded, targets)
        scores[row_ids[is_target], np.searchsorted(targets, excluded[is_target])] = (
            -np.inf
        )
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        row, rank = np.nonzero(
            np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
        )
        selected = top_indices[row, rank]
        yield pa.record_batch(
            {
                "client_id": block.rows["client_id"].take(row),
                "number": targets[selected],
                "score": scores[row, selected],
            }
        )


def _get_running_campaigns(
    calendar: DataFrame, histories: DataFrame, learn_until: date
) -> pa.Table:
    """Return running campaigns sorted by index, with ``responders`` and the log of expected future responders."""
    responses = histories.select(
        explode("responded").alias("number"), "responded_recently"
    )
    recent_count = count_if(array_contains("responded_recently", col("number")))
    counts = responses.groupBy("number").agg(
        F.count("*").alias("responders"), recent_count.alias("recent")
    )
    days_observed = least(
        lit(RECENT_DAYS), datediff(lit(learn_until), "start_date") + 1
    )
    days_remaining = least(lit(HOLDOUT_DAYS), datediff("end_date", lit(learn_until)))
    outlook = log((col("recent") + 1) / (days_observed + 14) * days_remaining).alias(
        "outlook"
    )
    campaign_stats = (
        calendar.join(counts, "number", "left")
        .fillna(0)
        .select("number", "responders", outlook)
    )
    return campaign_stats.toArrow().sort_by("number")


def _rank_recommendations(
    vectors: DataFrame, size: int, candidates: pa.Table, count: int
) -> DataFrame:
    """Return each responder's top recommendations as ``client_id``, ``choice_rank`` and campaign ``number``."""
    schema = "client_id string, number int, score double"
    batch_results = [create_local_dataframe(vectors.sparkSession, [], schema)]
    for batch in candidates.to_batches(max(1, AFFINITIES_PER_PASS // (2 * size + 1))):
        targets = batch["number"].to_numpy()
        outlooks = batch["outlook"].to_numpy()
        affinities = _compute_affinities(vectors, size, targets)
        select_top = partial(
            _select_top_targets,
            targets=targets,
            affinities=affinities,
            outlooks=outlooks,
            count=count,
        )
        batch_results.append(
            materialize(
                vectors.filter(F.size("excluded") > 0).mapInArrow(select_top, schema)
            )
        )
    rank = row_number().over(
        Window.partitionBy("client_id").orderBy(desc("score"), "number")
    )
    ranked_df = reduce(DataFrame.union, batch_results).select(
        "client_id", rank.alias("choice_rank"), "number"
    )
    return ranked_df.filter(col("choice_rank") <= count)


def _compute_hit_rates(
    histories: DataFrame, choices: DataFrame, popularity_ranking: np.ndarray, count: int
) -> dict:
    """Compute the holdout hit rates of the recommendations and of a popularity baseline."""
    candidates = array_except(lit(popularity_ranking).cast("array<int>"), "responded")
    eval_histories = histories.filter(
        (F.size("responded") > 0) & arrays_overlap(candidates, "responded_later")
    )
    recommendations = choices.groupBy("client_id").agg(
        collect_list("number").alias("chosen")
    )
    n_clients, hits, baseline_hits = (
        eval_histories.join(recommendations, "client_id")
        .agg(
            F.count("*"),
            count_if(arrays_overlap("chosen", "responded_later")),
            count_if(arrays_overlap(F.slice(candidates, 1, count), "responded_later")),
        )
        .first()
    )
    return {
        "judged_clients": n_clients,
        "hit_rate": safe_divide(hits, n_clients),
        "most_popular_hit_rate": safe_divide(baseline_hits, n_clients),
    }


@temporary_copies()
def next_best_campaign(
    deployments: DataFrame,
    campaigns: DataFrame,
    learn_until: date,
    model_dir: str,
    count: int = 3,
) -> DataFrame:
    """Recommend campaigns running the day after ``learn_until`` that each past responder has not yet responded to.

    Later rows are used only to measure the hit rate, which is saved with the recommendations in ``model_dir``.
    """
    spark = deployments.sparkSession
    next_day = learn_until + timedelta(1)
    contacts = deployments.dropna(subset=["client_id", "campaign_id"])
    calendar = campaigns.filter(is_running_during(Period(next_day, next_day)))
    vocab = Vocabulary(
        contacts.select("campaign_id").union(calendar.select("campaign_id")),
        "campaign_id",
    )

    histories = materialize(
        _build_client_histories(vocab.encode(contacts), learn_until)
    )
    candidates = _get_running_campaigns(vocab.encode(calendar), histories, learn_until)
    ranked_df = materialize(
        _rank_recommendations(
            _vectorise_histories(histories, len(vocab)), len(vocab), candidates, count
        )
    )
    recommendations = overwrite_folder(
        vocab.decode(ranked_df).drop("number"), f"{model_dir}/recommendations"
    )

    popularity_ranking = candidates.sort_by([("responders", "descending")])[
        "number"
    ].to_numpy()
    report_metrics(
        spark,
        model_dir,
        _compute_hit_rates(histories, ranked_df, popularity_ranking, count),
    )
    return recommendations
