"""Attribute conversions to channels by their removal effect in a Markov chain of client journeys."""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from touchtally.functions.exact import ratio
from touchtally.operators.timeline import build_timeline_aggregates
from touchtally.scale.shipping import ship_package
from touchtally.scale.sizing import sized_to_input
from touchtally.storage.workspace import materialize, temporary_copies

# Prefix for channel states, so that channel names cannot collide with the three reserved states.
CHANNEL_MARKER = "="
START, WON, LOST = "start", "won", "lost"

CHANNELS_PER_TASK = 256
# Number of most frequent states solved directly in each iteration. Affects the iteration count, not the result.
MAX_DIRECT_SOLVE_STATES = 384
TOLERANCE = 1e-11


def _count_transitions(contacts: DataFrame) -> DataFrame:
    """Count the transitions from each ``source`` state to each ``target`` state, as ``times``.

    A client's contacts with the same day, outcome and channel are consecutive, so each such group is
    processed as a single run, regardless of its length.
    """
    runs = build_timeline_aggregates(
        contacts.withColumn("wins", col("conversion_flag").eqNullSafe(1)),
        ["wins", "channel"],
    )
    client_window = Window.partitionBy("client_id").orderBy("day", "wins", "channel")
    channel = concat(lit(CHANNEL_MARKER), "channel")
    is_conversion = col("wins")
    run_length = col("contacts")
    state_after = when(is_conversion, START).otherwise(channel)
    sequenced_runs = runs.withColumns(
        {
            "state_before": lag(state_after, 1, START).over(client_window),
            "is_last": lead("day").over(client_window).isNull(),
        }
    )

    def make_transition(source: Column, target: Column, count: Column) -> Column:
        return struct(
            source.alias("source"), target.alias("target"), count.alias("times")
        )

    transitions = array(
        make_transition(col("state_before"), channel, lit(1)),
        make_transition(state_after, channel, run_length - 1),
        make_transition(channel, lit(WON), when(is_conversion, run_length)),
        make_transition(channel, lit(LOST), when(~is_conversion & col("is_last"), 1)),
    )
    observed_transitions = sequenced_runs.select(inline(transitions)).filter(
        col("times") > 0
    )
    return observed_transitions.groupBy("source", "target").agg(
        F.sum("times").alias("times")
    )


def _compute_removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Compute P(journey visits the channel and converts) / P(journey converts) for each channel in one ``part``."""
    out_counts = (
        steps.groupby("source").times.sum().sort_values(ascending=False, kind="stable")
    )
    states = out_counts.index
    n_states = len(out_counts)
    n_direct = min(len(out_counts), MAX_DIRECT_SOLVE_STATES)
    source, target = states.get_indexer(steps.source), states.get_indexer(steps.target)
    probs = steps.times.to_numpy() / out_counts.to_numpy()[source]
    p_convert_next = np.bincount(source, probs * (steps.target == WON), n_states)
    source, target, probs = source[target >= 0], target[target >= 0], probs[target >= 0]
    in_block = (source < n_direct) & (target < n_direct)
    leading_block = np.bincount(
        source[in_block] * n_direct + target[in_block], probs[in_block], n_direct**2
    ).reshape(n_direct, n_direct)
    fundamental_matrix = np.linalg.inv(np.eye(n_direct) - leading_block)
    p_exit = 1 - np.bincount(source, probs * (source == target), n_states)

    def solve_expected_reward(reward: np.ndarray) -> np.ndarray:
        """Solve iteratively for the expected cumulative reward from each starting state."""
        total, residual = np.zeros(n_states), reward
        while np.abs(residual).max() > TOLERANCE * total.max():
            total += np.concatenate(
                [
                    fundamental_matrix @ residual[:n_direct],
                    (residual / p_exit)[n_direct:],
                ]
            )
            residual = (
                reward + np.bincount(source, probs * total[target], n_states) - total
            )
        return total

    p_convert = solve_expected_reward(p_convert_next)
    start = states.get_loc(START)

    def compute_effect(state: int) -> float | None:
        visits = solve_expected_reward(np.eye(1, n_states, state)[0])
        return (
            visits[start] / visits[state] * p_convert[state] / p_convert[start]
            if p_convert[start]
            else None
        )

    task_states = np.delete(np.arange(n_states), start)[
        steps.part[0] * CHANNELS_PER_TASK :
    ][:CHANNELS_PER_TASK]
    return pd.DataFrame(
        {
            "channel": states[task_states].str[1:],
            "removal_effect": [compute_effect(state) for state in task_states],
        }
    )


@sized_to_input
def channel_removal_attribution(deployments: DataFrame) -> DataFrame:
    """Compute each channel's removal effect and attribute conversions in proportion to it.

    A journey is a client's contacts up to a conversion (won) or the final contact (lost). The transition matrix
    is stored sparsely, and each task iterates over the observed transitions for its batch of channels.
    """
    ship_package(deployments.sparkSession)
    with temporary_copies() as persist_result:
        transitions = materialize(
            _count_transitions(deployments.dropna(subset=["client_id", "channel"]))
        )
        n_states, conversions = transitions.agg(
            count_distinct("source"),
            F.sum(when(transitions.target == WON, transitions.times)),
        ).first()
        replicated_df = transitions.withColumn(
            "part", explode(lit(np.arange(ceil((n_states - 1) / CHANNELS_PER_TASK))))
        )
        effects = persist_result(
            replicated_df.groupBy("part").applyInPandas(
                _compute_removal_effects, "channel string, removal_effect double"
            )
        )
    share = ratio("removal_effect", effects.agg(F.sum("removal_effect")).scalar())
    return effects.withColumn("attributed_conversions", share * (conversions or 0))
