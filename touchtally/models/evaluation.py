"""Compute and report model evaluation metrics on held-out data."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from touchtally.storage.files import write_json

log = logging.getLogger(__name__)

METRICS_FILE = "quality.json"
PROBABILITY_BINS = 10_000


def evaluate_probabilities(
    predictions: DataFrame, successes: Column, trials: Column
) -> dict[str, float | None]:
    """Compute the ROC AUC and mean of the ``probability`` column, along with the observed success rate."""
    bins = (
        predictions.groupBy(floor(col("probability") * PROBABILITY_BINS))
        .agg(
            F.sum(successes),
            F.sum(trials - successes),
            F.sum(col("probability") * trials),
        )
        .collect()
    )
    positives = negatives = expected = concordant_pairs = 0
    for _, bin_positives, bin_negatives, bin_expected in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        expected = expected + bin_expected
    return {
        "held_out_rows": positives + negatives,
        "area_under_roc": safe_divide(concordant_pairs, positives * negatives),
        "mean_probability": safe_divide(expected, positives + negatives),
        "actual_rate": safe_divide(positives, positives + negatives),
    }


def safe_divide(numerator: float | None, denominator: float | None) -> float | None:
    """Return the quotient, or None if the denominator is zero or None. A None numerator counts as zero."""
    return (numerator or 0) / denominator if denominator else None


def report_metrics(spark: SparkSession, model_dir: str, metrics: dict) -> None:
    """Log a model's evaluation metrics and save them in ``model_dir``."""
    log.info("Quality of %s: %s", model_dir, metrics)
    write_json(spark, f"{model_dir}/{METRICS_FILE}", metrics)
