"""Estimate how one additional contact within 30 days changes a client's conversion probability.

An extra contact adds a conversion opportunity, but it also raises the frequency at which the
client's other contacts arrive. Where contact fatigue outweighs that gain, the extra contact should be
suppressed. The estimate is observational: it controls for each client's earlier responses, segment and
campaigns, but contacts were not assigned at random.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, unix_date

from touchtally.models.evaluation import evaluate_probabilities, report_metrics
from touchtally.models.features import (
    HOLDOUT_DAYS,
    CATEGORICAL_FEATURES,
    build_client_profiles,
    history_features,
    latest_non_null,
    with_history,
)
from touchtally.models.scorecard import Scorecard
from touchtally.operators.timeline import (
    FREQUENCY_DAYS,
    filter_known_clients,
    build_timeline_aggregates,
)
from touchtally.scale.sizing import small_tasks_if_large
from touchtally.storage.workspace import materialize, temporary_copies

MODEL_FILE = "scorecard.json"

# Contacts more recent than this may still convert, so they are excluded from training.
CONVERSION_WINDOW_DAYS = 30


def get_mature_contacts(deployments: DataFrame, as_of: date) -> DataFrame:
    """Return aggregated contacts whose conversion window has closed, with their day and features."""
    cutoff = as_of - timedelta(CONVERSION_WINDOW_DAYS)
    mature_df = filter_known_clients(deployments).filter(
        col("deployment_date") <= cutoff
    )
    features = history_features()
    daily_df = with_history(
        build_timeline_aggregates(mature_df, by=CATEGORICAL_FEATURES), cutoff
    ).withColumns(features)
    return daily_df.select(
        "day", *CATEGORICAL_FEATURES, *features, "contacts", "conversions"
    )


def fit_conversion_model(contacts: DataFrame) -> Scorecard:
    """Fit a logistic model of per-contact conversion on the output of ``get_mature_contacts``."""
    with small_tasks_if_large(contacts):
        return Scorecard.fit(
            contacts,
            [*CATEGORICAL_FEATURES, *history_features()],
            "conversions",
            "contacts",
            shrinkage=30,
        )


def _with_conversion_probability(
    clients: DataFrame, model: Scorecard, contact_count: Column, name: str
) -> DataFrame:
    """Add the probability of at least one conversion, counting all other contacts in each contact's frequency."""
    with_frequency = clients.withColumn(
        "frequency", greatest(contact_count - 1, lit(0))
    )
    return with_frequency.withColumns(history_features()).withColumn(
        name, 1 - F.pow(1 - model.predict(), contact_count)
    )


def estimate_uplift(
    model: Scorecard, deployments: DataFrame, as_of: date, min_uplift: float = 0
) -> DataFrame:
    """Estimate each client's 30-day conversion probability at its recent contact count and with one extra contact.

    Assumes the contacts belong to an average campaign on the client's latest channel.
    ``leave_alone`` flags clients with uplift at or below ``min_uplift``.
    """
    is_recent = col("deployment_date") > as_of - timedelta(FREQUENCY_DAYS)
    clients = build_client_profiles(
        deployments,
        latest_non_null("channel"),
        count_if(is_recent).alias("recent_contacts"),
    )
    avg_campaign_model = model.without("campaign_id", "offer_type")
    recent_contacts = col("recent_contacts")
    clients = _with_conversion_probability(
        clients, avg_campaign_model, recent_contacts, "conversion_chance"
    )
    clients = _with_conversion_probability(
        clients, avg_campaign_model, recent_contacts + 1, "chance_with_extra_contact"
    )
    uplift = col("chance_with_extra_contact") - col("conversion_chance")
    return clients.select(
        "client_id",
        "channel",
        "recent_contacts",
        "conversion_chance",
        "chance_with_extra_contact",
        uplift.alias("uplift"),
        (uplift <= min_uplift).alias("leave_alone"),
    )


@temporary_copies()
def extra_contact_uplift(
    deployments: DataFrame, as_of: date, model_dir: str
) -> DataFrame:
    """Fit the conversion model, evaluate it on the latest mature contacts, and estimate every client's uplift.

    The model and its evaluation metrics are saved in ``model_dir``.
    """
    spark = deployments.sparkSession
    is_held_out = col("day") > unix_date(lit(as_of - timedelta(HOLDOUT_DAYS)))
    with small_tasks_if_large(deployments):
        contacts = materialize(
            get_mature_contacts(deployments, as_of)
            .groupBy(
                is_held_out.alias("is_held_out"),
                *CATEGORICAL_FEATURES,
                *history_features(),
            )
            .agg(
                F.sum("contacts").alias("contacts"),
                F.sum("conversions").alias("conversions"),
            )
        )
    model = fit_conversion_model(contacts.filter(~col("is_held_out")))
    model.save(spark, f"{model_dir}/{MODEL_FILE}")
    holdout_df = contacts.filter("is_held_out").withColumn(
        "probability", model.predict()
    )
    report_metrics(
        spark,
        model_dir,
        evaluate_probabilities(holdout_df, col("conversions"), col("contacts")),
    )
    return estimate_uplift(model, deployments, as_of)
