"""Predict the probability that a contact gets a response."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit

from touchtally.models.evaluation import evaluate_probabilities, report_metrics
from touchtally.models.features import (
    CATEGORICAL_FEATURES,
    history_features,
    with_history,
)
from touchtally.models.scorecard import Scorecard
from touchtally.operators.timeline import (
    aggregate_client_days,
    build_timeline_aggregates,
)
from touchtally.scale.sizing import small_tasks_if_large
from touchtally.scale.skew import salted_join
from touchtally.storage.sinks import overwrite_folder

MODEL_FILE = "scorecard.json"
PASSTHROUGH_COLUMNS = [
    "tactic_id",
    "client_id",
    "campaign_id",
    "channel",
    "deployment_date",
    "response_flag",
]


def train(deployments: DataFrame, learn_until: date) -> Scorecard:
    """Fit a logistic regression on contacts up to ``learn_until`` whose response flag is 0 or 1."""
    train_df = deployments.filter(col("deployment_date") <= learn_until)
    features = history_features()
    features_df = with_history(
        build_timeline_aggregates(
            train_df, by=[*CATEGORICAL_FEATURES, "response_flag"]
        ),
        learn_until,
    ).withColumns(features)
    labelled_df = features_df.filter(col("response_flag").isin(0, 1))
    with small_tasks_if_large(deployments):
        return Scorecard.fit(
            labelled_df, [*CATEGORICAL_FEATURES, *features], "responses", "contacts"
        )


def score(model: Scorecard, deployments: DataFrame, outcome_cutoff: date) -> DataFrame:
    """Predict a response ``probability`` for contacts after ``outcome_cutoff``, without using their outcomes."""
    history = with_history(aggregate_client_days(deployments), outcome_cutoff).select(
        "client_id",
        date_from_unix_date("day").alias("deployment_date"),
        "frequency",
        "past_contacts",
        "past_responses",
    )
    is_after_cutoff = col("deployment_date") > outcome_cutoff
    contacts = deployments.filter(is_after_cutoff).select(
        *dict.fromkeys(PASSTHROUGH_COLUMNS + CATEGORICAL_FEATURES)
    )
    joined_df = salted_join(
        contacts, history.filter(is_after_cutoff), ["client_id", "deployment_date"]
    )
    return joined_df.withColumns(history_features()).select(
        *PASSTHROUGH_COLUMNS, model.predict().alias("probability")
    )


def response_propensity(
    deployments: DataFrame, learn_until: date, model_dir: str
) -> DataFrame:
    """Train a model and score the holdout contacts, saving the model, scores and metrics to ``model_dir``."""
    spark = deployments.sparkSession
    model = train(deployments, learn_until)
    model.save(spark, f"{model_dir}/{MODEL_FILE}")
    scores = overwrite_folder(
        score(model, deployments, learn_until), f"{model_dir}/scores"
    )
    label = col("response_flag")
    report_metrics(
        spark,
        model_dir,
        evaluate_probabilities(scores.filter(label.isin(0, 1)), label, lit(1)),
    )
    return scores
