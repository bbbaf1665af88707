"""Generalised linear models as scorecards: fitted by Newton's method, saved as JSON, scored as column expressions."""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    exp,
    from_json,
    get,
    lit,
    try_element_at,
    zeroifnull,
)

from touchtally.models.matrices import SparseBlock, solve_normal_equations
from touchtally.storage.files import read_json, write_json
from touchtally.storage.workspace import materialize, temporary_copies

BINOMIAL = "binomial"
POISSON = "poisson"

# Round weights so that predictions do not depend on task completion order.
WEIGHT_DIGITS = 6

# Maximum change to any weight in one Newton step, and the convergence threshold on the largest change.
LONGEST_STEP, SETTLED_STEP = 2.0, 1e-3
MAX_STEPS = 50

NULL_LEVEL = "(null)"
LEVELS_PER_MAP = 8


def _look_up(feature: str, values_by_level: dict[str, float]) -> Column:
    """Look up the value for a row's level. Spark scans maps linearly, so levels are hashed into small buckets."""
    buckets = [{} for _ in range(len(values_by_level) // LEVELS_PER_MAP + 1)]
    for name, value in values_by_level.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    level = coalesce(feature, lit(NULL_LEVEL))
    lookup_table = from_json(lit(json.dumps(buckets)), "array<map<string, double>>")
    return try_element_at(
        get(lookup_table, (crc32(level) % len(buckets)).cast("int")), level
    )


def _fit_newton(
    vectors: DataFrame, family: str, intercept: float, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the L2-penalised deviance with Newton's method and return the weights, intercept first."""
    weights = np.append(intercept, np.zeros(len(penalties) - 1))

    def compute_newton_terms(block: SparseBlock) -> tuple[np.ndarray, np.ndarray]:
        rate = np.exp(block.dot(weights))
        expected = block["exposure"] * (
            rate / (1 + rate) if family == BINOMIAL else rate
        )
        return expected / (1 + rate) if family == BINOMIAL else expected, block[
            "outcome"
        ] - expected

    for _ in range(MAX_STEPS):
        step = solve_normal_equations(
            vectors,
            len(weights),
            compute_newton_terms,
            1e-2,
            penalties,
            -penalties * weights,
        )
        step_norm = np.abs(step).max()
        weights = weights + step * LONGEST_STEP / max(step_norm, LONGEST_STEP)
        if step_norm < SETTLED_STEP:
            break
    return weights


@dataclass(frozen=True)
class Scorecard:
    """A GLM with points for each categorical feature level and a slope for each numeric feature.

    The linear predictor is the log-odds (binomial) or the log rate (Poisson). Levels not seen in
    training contribute zero points.
    """

    family: str
    intercept: float
    points: dict[str, dict[str, float]] = field(default_factory=dict)
    slopes: dict[str, float] = field(default_factory=dict)

    @classmethod
    @temporary_copies()
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        outcome_col: str,
        exposure_col: str,
        family: str = BINOMIAL,
        shrinkage: float = 10,
    ) -> Scorecard:
        """Fit a model of ``outcome_col`` per unit of ``exposure_col``, such as responses per contact.

        Rows with identical features are pre-aggregated, which gives the same fit from far fewer rows.
        Every level gets its own coefficient, regardless of cardinality. ``shrinkage`` is the L2 penalty:
        a level with about that many outcomes is shrunk to half its unpenalised coefficient.
        """
        sum_exprs = [
            F.sum(outcome_col).alias("outcome"),
            F.sum(exposure_col).alias("exposure"),
        ]
        agg_df = materialize(
            df.groupBy(*features).agg(*sum_exprs).filter(col("exposure") > 0)
        )
        outcomes, exposures = agg_df.agg(
            *[zeroifnull(F.sum(name)) for name in ("outcome", "exposure")]
        ).first()
        denominator = exposures - outcomes if family == BINOMIAL else exposures
        intercept = math.log((outcomes + 0.5) / (denominator + 0.5))
        if outcomes <= 0 or denominator <= 0:
            return cls(family, intercept)

        numeric_cols = [
            name for name in features if dict(agg_df.dtypes)[name] != "string"
        ]
        index_maps: dict[str, dict[str, int]] = {
            name: {} for name in features if name not in numeric_cols
        }
        levels = _collect_feature_levels(agg_df, list(index_maps))
        for index, (name, level, _) in enumerate(levels, 1 + len(numeric_cols)):
            index_maps[name][level] = index

        indices = [
            *map(lit, range(1 + len(numeric_cols))),
            *[_look_up(*item).cast("int") for item in index_maps.items()],
        ]
        values = array(lit(1.0), *numeric_cols, *[lit(1.0)] * len(index_maps))
        vectors = agg_df.select(
            array(*indices).alias("indices"),
            values.alias("values"),
            "outcome",
            "exposure",
        )
        penalties = np.array([0.0] + [shrinkage] * (len(numeric_cols) + len(levels)))
        weights = (
            _fit_newton(materialize(vectors), family, intercept, penalties)
            .round(WEIGHT_DIGITS)
            .tolist()
        )
        points = {
            name: {level: weights[index] for level, index in index_maps[name].items()}
            for name in index_maps
        }
        return cls(
            family,
            weights[0],
            points,
            dict(zip(numeric_cols, weights[1:], strict=False)),
        )

    def predict(self) -> Column:
        """Return an expression that computes the predicted probability or rate from the feature columns."""
        score = lit(self.intercept)
        for name, points in self.points.items():
            score += zeroifnull(_look_up(name, points))
        for name, slope in self.slopes.items():
            score += col(name) * slope
        return 1 / (1 + exp(-score)) if self.family == BINOMIAL else exp(score)

    def without(self, *features: str) -> Scorecard:
        """Return a copy without the given categorical features, which holds them at their average effect."""
        return replace(
            self,
            points={name: p for name, p in self.points.items() if name not in features},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scorecard as a JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        """Read a saved scorecard."""
        return cls(**read_json(spark, path))


def _collect_feature_levels(
    df: DataFrame, features: Sequence[str]
) -> list[tuple[str, str, float]]:
    """Collect each categorical feature level with its total exposure, sorted by descending exposure."""
    if not features:
        return []
    levels = df.fillna(NULL_LEVEL, list(features)).unpivot(
        "exposure", list(features), "feature", "level"
    )
    return sorted(
        levels.groupBy("feature", "level").sum("exposure").collect(),
        key=lambda row: (-row[2], row),
    )
