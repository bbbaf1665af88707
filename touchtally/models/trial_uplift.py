"""Estimate the per-client uplift of one additional contact from randomised trials.

Uses a two-model approach (T-learner): one scorecard predicts conversion probability when the contact is sent,
another when it is withheld. Arms are assigned at random, so the difference is the contact's causal effect.
Contact history alone cannot identify this effect, because it has no conversions for uncontacted clients.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date, when, zeroifnull

from touchtally.functions.exact import ratio
from touchtally.models.evaluation import report_metrics
from touchtally.models.features import history_features, latest_non_null, count_bucket
from touchtally.models.scorecard import Scorecard
from touchtally.models.uplift import CONVERSION_WINDOW_DAYS
from touchtally.operators.timeline import (
    FREQUENCY_DAYS,
    client_timeline_window,
    aggregate_contacts,
    rolling_contact_count,
    filter_known_clients,
)
from touchtally.operators.trials import ARMS, aggregate_trials
from touchtally.scale.sharing import run_concurrently
from touchtally.scale.sizing import sized_to_input, spread
from touchtally.scale.skew import HeavyKeys
from touchtally.storage.workspace import materialize, temporary_copies

# pressure_band puts house accounts, which have thousands of contacts a month, in a separate category.
CLIENT_FEATURES = ["segment", "engagement", "pressure", "log_pressure", "pressure_band"]
# The withheld arm omits channel, which has no effect when the contact is not sent.
FEATURES = {"sent": [*CLIENT_FEATURES, "channel"], "withheld": CLIENT_FEATURES}


def with_client_features(client_days: DataFrame, deployments: DataFrame) -> DataFrame:
    """Add point-in-time ``CLIENT_FEATURES`` for each ``client_id`` and ``day``, using contacts before that day.

    Engagement uses only contacts whose conversion window has closed. The input rows are unioned into the client
    timelines to avoid joining each row to its client's contacts.
    """
    window_up_to = partial(
        client_timeline_window().rangeBetween, Window.unboundedPreceding
    )
    dated_segment = when(col("segment").isNotNull(), struct("day", "segment"))
    history_cols = {
        "segment": F.max(dated_segment).over(window_up_to(-1))["segment"],
        "frequency": zeroifnull(
            rolling_contact_count(FREQUENCY_DAYS) - rolling_contact_count(0)
        ),
        "past_contacts": F.sum("contacts").over(
            window_up_to(-CONVERSION_WINDOW_DAYS - 1)
        ),
        "past_responses": F.sum("responses").over(
            window_up_to(-CONVERSION_WINDOW_DAYS - 1)
        ),
    }
    known_deployments = filter_known_clients(deployments)
    heavy_keys = HeavyKeys.find(known_deployments, ["client_id"])
    contacts = aggregate_contacts(known_deployments, ["segment"], heavy_keys)
    return (
        spread(
            client_days.unionByName(contacts, allowMissingColumns=True),
            ["client_id"],
            heavy_keys.total_rows,
        )
        .withColumns(history_cols)
        .filter(col("contacts").isNull())
        .withColumns(history_features() | {"pressure_band": count_bucket("frequency")})
        .select(*client_days.columns, *CLIENT_FEATURES)
    )


def fit_arms(trials: DataFrame) -> dict[str, Scorecard]:
    """Fit a logistic conversion model per arm on ``aggregate_trials`` output with client features."""
    fit_tasks = [
        partial(Scorecard.fit, trials, FEATURES[arm], f"{arm}_conversions", arm)
        for arm in ARMS
    ]
    return dict(
        zip(ARMS, run_concurrently(trials.sparkSession, *fit_tasks), strict=True)
    )


def with_uplift(
    df: DataFrame, models: dict[str, Scorecard], min_uplift: float
) -> DataFrame:
    """Add each arm's conversion probability, the uplift, and a flag for uplift at or below ``min_uplift``."""
    return (
        df.withColumns(
            {f"chance_if_{arm}": model.predict() for arm, model in models.items()}
        )
        .withColumn("uplift", col("chance_if_sent") - col("chance_if_withheld"))
        .withColumn("leave_alone", col("uplift") <= min_uplift)
    )


def _compute_observed_lifts(scored_trials: DataFrame) -> dict[str, dict]:
    """Return the trial count and predicted and observed lift per recommendation (contact or leave_alone)."""
    sent_rate, withheld_rate = (
        ratio(F.sum(f"{arm}_conversions"), F.sum(arm)) for arm in ARMS
    )
    sample_size = zeroifnull("sent") + zeroifnull("withheld")
    metrics = struct(
        F.sum(sample_size).alias("trials"),
        ratio(F.sum(sample_size * col("uplift")), F.sum(sample_size)).alias(
            "predicted_lift"
        ),
        (sent_rate - withheld_rate).alias("observed_lift"),
    )
    recommendation = when(col("leave_alone"), "leave_alone").otherwise("contact")
    return {
        name: row.asDict()
        for name, row in scored_trials.groupBy(recommendation).agg(metrics).collect()
    }


@sized_to_input
@temporary_copies()
def trial_contact_uplift(
    assignments: DataFrame,
    deployments: DataFrame,
    as_of: date,
    model_dir: str,
    min_uplift: float = 0,
) -> DataFrame:
    """Estimate each known client's uplift from one extra contact on its latest channel the day after ``as_of``.

    The final models are trained on all trials whose conversion window has closed. The saved metrics come from
    models trained without the last wave and evaluated on it. ``leave_alone`` flags uplift at or below ``min_uplift``.
    """
    spark = deployments.sparkSession
    mature_assignments = assignments.filter(
        col("assigned_date") <= as_of - timedelta(CONVERSION_WINDOW_DAYS)
    )
    agg_exprs = [
        F.sum(name).alias(name) for arm in ARMS for name in (arm, f"{arm}_conversions")
    ]
    trial_features = with_client_features(
        aggregate_trials(mature_assignments), deployments
    )
    trials = materialize(
        trial_features.groupBy("day", *FEATURES["sent"]).agg(*agg_exprs)
    )

    is_held_out = col("day") == trials.agg(F.max("day")).first()[0]
    scored_trials = with_uplift(
        trials.filter(is_held_out), fit_arms(trials.filter(~is_held_out)), min_uplift
    )
    report_metrics(spark, model_dir, _compute_observed_lifts(scored_trials))
    models = fit_arms(trials)
    for arm, model in models.items():
        model.save(spark, f"{model_dir}/{arm}.json")

    clients = (
        filter_known_clients(deployments)
        .groupBy("client_id")
        .agg(latest_non_null("channel"))
    )
    scoring_df = clients.withColumn("day", unix_date(lit(as_of)) + 1)
    return with_uplift(
        with_client_features(scoring_df, deployments), models, min_uplift
    ).drop("day", *CLIENT_FEATURES)
