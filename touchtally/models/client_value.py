"""Forecast each client's revenue as expected conversions times expected revenue per conversion."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    percentile_approx,
)

from touchtally.functions.exact import to_money_or_zero
from touchtally.functions.measures import aggregate_measures
from touchtally.models.evaluation import report_metrics, safe_divide
from touchtally.models.features import (
    HOLDOUT_DAYS,
    build_client_profiles,
    engagement,
    count_bucket,
)
from touchtally.models.scorecard import POISSON, Scorecard
from touchtally.period import Period
from touchtally.scale.sharing import run_concurrently
from touchtally.scale.sizing import small_tasks
from touchtally.storage.sinks import overwrite_folder
from touchtally.storage.workspace import materialize, temporary_copies

# Lookback window for a client's contact rate (``pace``), and the pseudo-count added to smooth it.
PACE_DAYS = 270
PRIOR_PACE = 2

# Weight of the segment prior, in conversions, when smoothing a client's mean conversion value.
PRIOR_CONVERSIONS = 2


def _non_negative_revenue() -> Column:
    return greatest(to_money_or_zero("cents"), lit(0.0))


def fit_conversion_value(clients: DataFrame) -> Scorecard:
    """Fit revenue per conversion by segment on the output of ``build_client_profiles``."""
    converters = clients.filter(col("conversions") > 0).withColumn(
        "earned", _non_negative_revenue()
    )
    return Scorecard.fit(
        converters, ["segment"], "earned", "conversions", POISSON, shrinkage=1000
    )


def expected_conversion_value(segment_model: Scorecard) -> Column:
    """Estimate the revenue of a client's next conversion: the client mean, shrunk toward the segment mean."""
    return (_non_negative_revenue() + segment_model.predict() * PRIOR_CONVERSIONS) / (
        col("conversions") + PRIOR_CONVERSIONS
    )


def get_client_features_as_of(deployments: DataFrame, as_of: date) -> DataFrame:
    """Return point-in-time features for each client contacted on or before ``as_of``."""
    age_days = datediff(lit(as_of), "deployment_date")
    contact_rate = (count_if(age_days < PACE_DAYS) + PRIOR_PACE).alias("pace")
    return build_client_profiles(
        deployments.filter(col("deployment_date") <= as_of),
        contact_rate,
        count_bucket(F.min(age_days) / 30).alias("months_idle"),
        count_bucket(least(F.max(age_days), lit(PACE_DAYS)) / 30).alias("months_known"),
    ).withColumns(
        {
            "engagement": engagement("past_responses", "past_contacts"),
            "pace_band": count_bucket("pace"),
        }
    )


def _with_future_outcomes(
    clients: DataFrame, deployments: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Add each client's conversions and revenue from contacts in the ``days`` after ``as_of``."""
    future_deployments = Period(as_of + timedelta(1), as_of + timedelta(days)).select(
        deployments
    )
    outcomes = aggregate_measures(future_deployments, ["client_id"]).select(
        "client_id",
        col("conversions").alias("actual_conversions"),
        to_money_or_zero("cents").alias("actual_revenue"),
    )
    return clients.join(outcomes, "client_id", "left").fillna(
        0, ["actual_conversions", "actual_revenue"]
    )


@dataclass(frozen=True)
class ValueModel:
    """A revenue model with two scorecards: conversions per unit of contact rate, and revenue per conversion."""

    conversions: Scorecard
    worth: Scorecard

    @classmethod
    def train(
        cls, deployments: DataFrame, learn_until: date, days: int = HOLDOUT_DAYS
    ) -> ValueModel:
        """Train on outcomes in the last ``days`` up to ``learn_until``, with features from the preceding history."""
        cutoff = learn_until - timedelta(days)
        clients = materialize(
            _with_future_outcomes(
                get_client_features_as_of(deployments, cutoff),
                deployments,
                cutoff,
                days,
            )
        )
        features = ["segment", "months_idle", "months_known", "pace_band", "engagement"]
        return cls(
            *run_concurrently(
                deployments.sparkSession,
                lambda: Scorecard.fit(
                    clients, features, "actual_conversions", "pace", POISSON
                ),
                lambda: fit_conversion_value(clients),
            )
        )

    def predict(self) -> Column:
        """Predict revenue for each row of ``get_client_features_as_of``."""
        return (
            col("pace")
            * self.conversions.predict()
            * expected_conversion_value(self.worth)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save both scorecards to ``model_dir``."""
        self.conversions.save(spark, f"{model_dir}/conversions.json")
        self.worth.save(spark, f"{model_dir}/worth.json")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ValueModel:
        """Load a saved model from ``model_dir``."""
        return cls(
            *[
                Scorecard.load(spark, f"{model_dir}/{name}.json")
                for name in ("conversions", "worth")
            ]
        )


def _evaluate_forecasts(forecasts: DataFrame) -> dict:
    client_count, predicted, actual, threshold = forecasts.agg(
        count("*"),
        F.sum("predicted_revenue"),
        F.sum("actual_revenue"),
        percentile_approx("predicted_revenue", 0.8),
    ).first()
    (top_quintile_revenue,) = (
        forecasts.filter(col("predicted_revenue") > threshold)
        .agg(F.sum("actual_revenue"))
        .first()
    )
    return {
        "clients": client_count,
        "predicted_over_actual": safe_divide(predicted, actual),
        "revenue_share_of_top_fifth": safe_divide(top_quintile_revenue, actual),
    }


@temporary_copies()
def client_value_forecast(
    deployments: DataFrame, learn_until: date, model_dir: str, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each client's revenue up to ``learn_until``, and actual and predicted revenue in the next ``days``.

    The model, forecasts and evaluation metrics are saved in ``model_dir``.
    """
    spark = deployments.sparkSession
    with small_tasks(deployments):
        model = ValueModel.train(deployments, learn_until, days)
        model.save(spark, model_dir)
        forecasts = _with_future_outcomes(
            get_client_features_as_of(deployments, learn_until),
            deployments,
            learn_until,
            days,
        ).select(
            "client_id",
            to_money_or_zero("cents").alias("past_revenue"),
            "actual_revenue",
            model.predict().alias("predicted_revenue"),
        )
        saved_forecasts = overwrite_folder(forecasts, f"{model_dir}/forecasts")
    report_metrics(spark, model_dir, _evaluate_forecasts(saved_forecasts))
    return saved_forecasts
