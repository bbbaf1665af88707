"""Named queries that run the statistical analyses and models against a data directory.

Predictive models use the 18 months up to ``as_of``, with the last 90 days held out from training for
evaluation. Models and metrics are saved under ``output_dir``.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from touchtally.models import (
    bootstrap,
    client_value,
    clusters,
    fixed_effects,
    portfolio,
    propensity,
    recommender,
    removal_effect,
    response_curve,
    trial_uplift,
    uplift,
)
from touchtally.models.contact_plan import booked_plan, contact_plan
from touchtally.models.features import HOLDOUT_DAYS
from touchtally.period import ANALYSIS_DATE
from touchtally.sources.tables import read_table, recent_deployments
from touchtally.storage.sinks import overwrite_folder
from touchtally.storage.workspace import resolve_output_path, temporary_copies

_HOLDOUT_PERIOD = timedelta(HOLDOUT_DAYS)


def frequency_rate_bootstrap(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Bootstrap the uncertainty of the conversion rate at each contact frequency."""
    return bootstrap.frequency_rate_bootstrap(
        recent_deployments(spark, data_dir, as_of)
    )


def channel_removal_attribution(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Estimate the share of conversions that would be lost by removing each channel."""
    return removal_effect.channel_removal_attribution(
        recent_deployments(spark, data_dir, as_of)
    )


def frequency_effect_adjusted(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Estimate the effect of frequency on response, controlling for client and campaign."""
    return fixed_effects.frequency_effect_adjusted(
        recent_deployments(spark, data_dir, as_of)
    )


def frequency_response_curve(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Fit a smooth curve of response rate against frequency for each channel."""
    return response_curve.frequency_response_curve(
        recent_deployments(spark, data_dir, as_of)
    )


def campaign_portfolio(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Greedily select up to ten campaigns that together cover the most responders."""
    return portfolio.campaign_portfolio(recent_deployments(spark, data_dir, as_of))


def response_propensity(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the response probability of each contact in the last 90 days."""
    deployments = recent_deployments(spark, data_dir, as_of)
    model_dir = resolve_output_path(spark, output_dir, "response_propensity")
    return propensity.response_propensity(
        deployments, as_of - _HOLDOUT_PERIOD, model_dir
    )


def client_value_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each client's forecast and actual revenue over 90 days."""
    deployments = recent_deployments(spark, data_dir, as_of)
    model_dir = resolve_output_path(spark, output_dir, "client_value")
    return client_value.client_value_forecast(
        deployments, as_of - _HOLDOUT_PERIOD, model_dir
    )


def client_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each client to one of five behavioural clusters."""
    deployments = recent_deployments(spark, data_dir, as_of)
    return clusters.client_clusters(
        deployments, as_of, resolve_output_path(spark, output_dir, "client_clusters")
    )


def next_best_campaign(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend up to three running campaigns to each past responder."""
    deployments = recent_deployments(spark, data_dir, as_of)
    campaigns = read_table(spark, data_dir, "campaigns")
    model_dir = resolve_output_path(spark, output_dir, "next_best_campaign")
    return recommender.next_best_campaign(
        deployments, campaigns, as_of - _HOLDOUT_PERIOD, model_dir
    )


def extra_contact_uplift(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the uplift in each client's conversion probability from one additional contact."""
    deployments = recent_deployments(spark, data_dir, as_of)
    return uplift.extra_contact_uplift(
        deployments, as_of, resolve_output_path(spark, output_dir, "uplift")
    )


def trial_contact_uplift(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the causal effect of one additional contact on each client from the randomised trials."""
    assignments = read_table(spark, data_dir, "contact_trials")
    deployments = recent_deployments(spark, data_dir, as_of)
    model_dir = resolve_output_path(spark, output_dir, "trial_uplift")
    return trial_uplift.trial_contact_uplift(assignments, deployments, as_of, model_dir)


@temporary_copies()
def contact_plan_allocation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write next month's contact plan, optimised for expected revenue under the contact cap and channel capacity."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("deployments", "campaigns", "offer_partitions")
    ]
    return overwrite_folder(
        contact_plan(*tables, as_of),
        resolve_output_path(spark, output_dir, "contact_plan"),
    )


@temporary_copies()
def booked_contact_plan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write next month's contact plan, optimised for revenue net of contact cost within the booked capacity."""
    table_names = "deployments", "campaigns", "offer_partitions", "channel_capacity"
    plan = booked_plan(
        *[read_table(spark, data_dir, name) for name in table_names], as_of
    )
    return overwrite_folder(
        plan, resolve_output_path(spark, output_dir, "booked_contact_plan")
    )
