"""Fit a smooth curve of response rate against contact frequency for each channel."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from touchtally.functions.measures import roll_up_measures
from touchtally.operators.frequency import MIN_CHANNEL_SAMPLE
from touchtally.operators.timeline import (
    FREQUENCY,
    frequency_tallies,
    filter_known_clients,
)
from touchtally.scale.sizing import sized_to_input

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_NEWTON_STEPS = 100


def fit_curve(contacts: np.ndarray, responses: np.ndarray) -> np.ndarray:
    """Fit a quadratic logistic regression with a unit ridge penalty and return the rates at frequencies 0, 1, ..."""
    design = np.vander(np.arange(len(contacts)), 3, increasing=True).astype(float)

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        return (
            contacts @ np.logaddexp(0, log_odds)
            - responses @ log_odds
            + coefficients @ coefficients / 2
        )

    coefficients = np.zeros(3)
    for _ in range(MAX_NEWTON_STEPS):
        rates = np.exp(-np.logaddexp(0, -design @ coefficients))
        gradient = design.T @ (contacts * rates - responses) + coefficients
        hessian = design.T @ (
            design * (contacts * rates * (1 - rates))[:, None]
        ) + np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-13:
            break
        while loss(coefficients - step) > loss(coefficients) * (1 + 1e-9):
            step /= 2
        coefficients -= step
    return rates


@sized_to_input
def frequency_response_curve(
    deployments: DataFrame,
    top_frequency: int = 10,
    min_sample: int = MIN_CHANNEL_SAMPLE,
) -> DataFrame:
    """Return each channel's contact count and fitted response rate at every frequency up to ``top_frequency``.

    Higher frequencies are capped at ``top_frequency``. The fit uses only aggregated counts, so each
    channel's task receives at most one row per frequency, regardless of the channel's size.
    """

    def fit_channel(counts: pd.DataFrame) -> pd.DataFrame:
        totals = counts.set_index(FREQUENCY)[["contacts", "responses"]]
        grid = totals.reindex(range(top_frequency + 1), fill_value=0)
        return pd.DataFrame(
            {
                "channel": counts["channel"].iloc[0],
                FREQUENCY: grid.index,
                "deployments": grid["contacts"],
                "fitted_response_rate": fit_curve(
                    grid["contacts"].to_numpy(), grid["responses"].to_numpy()
                ),
            }
        )

    frequency_counts = frequency_tallies(
        filter_known_clients(deployments), by=["channel"]
    )
    return (
        roll_up_measures(
            frequency_counts,
            ["channel", least(FREQUENCY, lit(top_frequency)).alias(FREQUENCY)],
        )
        .withColumn(
            "channel_contacts", F.sum("contacts").over(Window.partitionBy("channel"))
        )
        .filter(col("channel_contacts") >= min_sample)
        .select("channel", FREQUENCY, "contacts", "responses")
        .groupBy("channel")
        .applyInPandas(
            fit_channel,
            f"channel string, {FREQUENCY} bigint, deployments bigint, fitted_response_rate double",
        )
    )
