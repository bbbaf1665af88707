"""Predictive model tests: holdout accuracy, data leakage, model persistence, and edge cases."""

import json
import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import messy_data
from tests.builders import contact, day, make_dataframe, sale, write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from touchtally.catalog import discover_queries
from touchtally.definitions import expand_sql
from touchtally.models import client_value, clusters, propensity, queries, recommender
from touchtally.models.scorecard import BINOMIAL, POISSON, Scorecard
from touchtally.period import ANALYSIS_DATE
from touchtally.scale.bounded import create_local_dataframe
from touchtally.sources.tables import recent_deployments

TRAINING_END_DATE = ANALYSIS_DATE - timedelta(90)


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory):
    """Write the messy tables with altered outcomes for every holdout contact."""
    tables = messy_data.generate_tables()
    outcome = {"response_flag": 1, "conversion_flag": 1, "revenue": 5000.0}
    tables["deployments"] = [
        (
            row | outcome
            if (row["deployment_date"] or TRAINING_END_DATE) > TRAINING_END_DATE
            else row
        )
        for row in reversed(tables["deployments"])
    ]
    return write_tables(tmp_path_factory.mktemp("other_future"), **tables)


def _read_saved_json(output_dir, file_name):
    return json.loads(next(output_dir.rglob(file_name)).read_text())


@pytest.mark.parametrize("family", [BINOMIAL, POISSON])
def test_scorecard_recovers_true_weights(spark, family):
    def inverse_link(score):
        return math.exp(score) / (1 + math.exp(score) if family == BINOMIAL else 1)

    true_weights = {"a=b": 0.5, "": -0.25, None: 0.0}
    rows = [
        (level, x, 1e6 * inverse_link(-2 + weight + x / 4), 1e6)
        for level, weight in true_weights.items()
        for x in (0, 1, 2)
    ]
    df = create_local_dataframe(
        spark, rows, "kind string, x int, hits double, trials double"
    )
    model = Scorecard.fit(df, ["kind", "x"], "hits", "trials", family)
    assert model.slopes["x"] == pytest.approx(0.25, abs=1e-3)
    max_error_df = df.agg(F.max(F.abs(model.predict() - col("hits") / col("trials"))))
    assert max_error_df.first()[0] < 1e-4


@pytest.mark.parametrize("family", [BINOMIAL, POISSON])
def test_scorecard_fits_rare_level_of_high_cardinality_feature(spark, family):
    rows = [(f"common{i}", 1000.0, 10_000.0) for i in range(5000)] + [
        ("rare", 2000.0, 5000.0)
    ]
    df = create_local_dataframe(spark, rows, "kind string, hits double, trials double")
    model = Scorecard.fit(df, ["kind"], "hits", "trials", family)
    assert len(model.points["kind"]) == 5001
    assert (
        df.agg(F.max(F.abs(model.predict() - col("hits") / col("trials")))).first()[0]
        < 0.01
    )


def test_propensity_ranks_holdout_contacts_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    scores_df = queries.response_propensity(spark, sample_dir, output_dir=str(tmp_path))
    labeled_pdf = scores_df.filter("response_flag IN (0, 1)").toPandas()
    positives = labeled_pdf.response_flag.sum()
    positive_rank_sum = labeled_pdf.probability.rank()[
        labeled_pdf.response_flag == 1
    ].sum()
    auc = (
        (positive_rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labeled_pdf) - positives)
    )
    assert auc > 0.65 and 0.8 < labeled_pdf.probability.sum() / positives < 1.25
    assert _read_saved_json(tmp_path, "quality.json")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)

    model = Scorecard.load(spark, str(next(tmp_path.rglob(propensity.MODEL_FILE))))
    deployments_df = recent_deployments(spark, sample_dir, ANALYSIS_DATE)
    assert_same_rows(
        propensity.score(model, deployments_df, TRAINING_END_DATE),
        scores_df,
        tolerance=0,
    )


def test_value_forecast_identifies_high_value_clients_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    forecasts_df = queries.client_value_forecast(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    forecasts_pdf = forecasts_df.toPandas()
    top_quintile_pdf = forecasts_pdf.nlargest(
        len(forecasts_pdf) // 5, "predicted_revenue"
    )
    revenue_share = (
        top_quintile_pdf.actual_revenue.sum() / forecasts_pdf.actual_revenue.sum()
    )
    assert (
        revenue_share > 0.4
        and 0.5
        < forecasts_pdf.predicted_revenue.sum() / forecasts_pdf.actual_revenue.sum()
        < 2
    )
    assert _read_saved_json(tmp_path, "quality.json")[
        "revenue_share_of_top_fifth"
    ] == pytest.approx(revenue_share, abs=0.02)

    model = client_value.ValueModel.load(spark, f"{tmp_path}/client_value")
    features_df = client_value.get_client_features_as_of(
        recent_deployments(spark, sample_dir, ANALYSIS_DATE), TRAINING_END_DATE
    )
    assert_same_rows(
        features_df.select("client_id", model.predict()),
        forecasts_df.select("client_id", "predicted_revenue"),
    )


def _get_responses_by_client(data_dir, date_condition):
    sql = "SELECT client_id, list(DISTINCT campaign_id) FROM {{known_client_deployments}} "
    sql += f"WHERE response_flag = 1 AND campaign_id IS NOT NULL AND deployment_date {date_condition} GROUP BY client_id"
    return {
        client: set(campaigns)
        for client, campaigns in collect_sorted_rows(run_sql(expand_sql(sql), data_dir))
    }


def _get_validated_choices(recommendations_df, data_dir):
    """Validate and return each responder's recommendations, along with their candidates sorted by popularity."""
    training_responses = _get_responses_by_client(data_dir, f"<= '{TRAINING_END_DATE}'")
    is_active = f"DATE '{TRAINING_END_DATE}' + 1 BETWEEN start_date AND coalesce(end_date, DATE 'infinity')"
    active_campaigns = sorted(
        run_sql(f"FROM campaigns WHERE {is_active}", data_dir)[
            "campaign_id"
        ].to_pylist()
    )
    active_campaigns.sort(
        key=lambda campaign: -sum(
            campaign in responses for responses in training_responses.values()
        )
    )
    candidates = {
        client: [
            name for name in active_campaigns if name not in training_responses[client]
        ]
        for client in training_responses
    }
    recommended = {client: [] for client in training_responses}
    for client, rank, campaign in collect_sorted_rows(recommendations_df):
        recommended[client].append(campaign)
        assert rank == len(set(recommended[client])) and campaign in candidates[client]
    assert all(
        len(recommended[client]) == min(3, len(candidates[client]))
        for client in training_responses
    )
    return recommended, candidates


def test_recommendations_outperform_popularity_baseline(spark, sample_dir, tmp_path):
    recommendations_df = queries.next_best_campaign(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    recommended, candidates = _get_validated_choices(recommendations_df, sample_dir)
    holdout_responses = _get_responses_by_client(sample_dir, f"> '{TRAINING_END_DATE}'")
    eval_clients = [
        client
        for client in holdout_responses
        if holdout_responses[client] & set(candidates.get(client, []))
    ]
    hit_rate = np.mean(
        [
            bool(holdout_responses[client] & set(recommended[client]))
            for client in eval_clients
        ]
    )
    baseline_hit_rate = np.mean(
        [
            bool(holdout_responses[client] & set(candidates[client][:3]))
            for client in eval_clients
        ]
    )
    assert hit_rate > 1.2 * baseline_hit_rate
    expected_metrics = {
        "judged_clients": len(eval_clients),
        "hit_rate": hit_rate,
        "most_popular_hit_rate": baseline_hit_rate,
    }
    assert _read_saved_json(tmp_path, "quality.json") == pytest.approx(expected_metrics)


def test_recommendations_on_messy_data_are_valid_without_leakage(
    spark, messy_dir, other_future_dir
):
    recommendations_df = queries.next_best_campaign(spark, messy_dir)
    _get_validated_choices(recommendations_df, messy_dir)
    assert_same_rows(
        recommendations_df, queries.next_best_campaign(spark, other_future_dir)
    )


def test_recommender_scores_in_multiple_passes_with_five_thousand_campaigns(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommender, "AFFINITIES_PER_PASS", 1)
    rows = [contact("house", campaign_id=f"stray{i}") for i in range(5000)]
    for campaign, related_campaign in [("skis", "boots"), ("tent", "stove")]:
        rows += [
            sale(f"{campaign}{i}", campaign_id=name)
            for i in range(30)
            for name in (campaign, related_campaign)
        ]
        rows.append(sale(campaign, campaign_id=campaign))
    campaigns_df = make_dataframe(
        spark,
        [{"campaign_id": name, "start_date": day(0)} for name in ("boots", "stove")],
        "campaigns",
    )
    recommendations_df = recommender.next_best_campaign(
        make_dataframe(spark, rows), campaigns_df, day(9), str(tmp_path)
    )
    assert recommendations_df.count() == 60 + 2 * 2
    recommendations_df = recommendations_df.filter("client_id IN ('skis', 'tent')")
    assert collect_sorted_rows(recommendations_df) == [
        ("skis", 1, "boots"),
        ("skis", 2, "stove"),
        ("tent", 1, "stove"),
        ("tent", 2, "boots"),
    ]


def test_propensity_on_messy_data_is_complete_without_leakage(
    spark, messy_dir, other_future_dir, as_if_large
):
    scores_df = queries.response_propensity(spark, messy_dir)
    holdout_df = recent_deployments(spark, messy_dir, ANALYSIS_DATE).filter(
        col("deployment_date") > TRAINING_END_DATE
    )
    assert_same_rows(
        scores_df.filter("probability BETWEEN 0 AND 1").drop("probability"),
        holdout_df[propensity.PASSTHROUGH_COLUMNS],
    )
    other_scores_df = queries.response_propensity(spark, other_future_dir)
    assert_same_rows(
        scores_df.drop("response_flag"),
        other_scores_df.drop("response_flag"),
        tolerance=0,
    )


def test_forecast_on_messy_data_is_complete_without_leakage(
    spark, messy_dir, other_future_dir
):
    forecasts_df = queries.client_value_forecast(spark, messy_dir)
    revenue_sql = """
        SELECT client_id, coalesce(sum(cents) FILTER (is_past), 0) / 100,
            coalesce(sum(cents) FILTER (NOT is_past), 0) / 100
        FROM (SELECT *, deployment_date <= DATE '2025-10-22' AS is_past FROM {{known_client_deployments}})
        GROUP BY client_id HAVING bool_or(is_past)
    """
    valid_df = forecasts_df.filter("predicted_revenue BETWEEN 0 AND 1e300").drop(
        "predicted_revenue"
    )
    assert_same_rows(valid_df, run_sql(expand_sql(revenue_sql), messy_dir))
    other_forecasts_df = queries.client_value_forecast(spark, other_future_dir)
    assert_same_rows(
        forecasts_df.drop("actual_revenue"),
        other_forecasts_df.drop("actual_revenue"),
        tolerance=0,
    )


def test_clusters_are_compact_converged_and_deterministic(spark, sample_dir, tmp_path):
    features_sql = """
        SELECT ln(1 + count(*)), count(*) FILTER (response_flag = 1) / count(*),
            count(*) FILTER (conversion_flag = 1) / count(*), ln(1 + greatest(sum(revenue), 0)),
            DATE '2026-01-20' - max(deployment_date)
        FROM {{known_client_deployments}} GROUP BY client_id ORDER BY client_id
    """
    features = run_sql(expand_sql(features_sql), sample_dir).to_pandas().to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assignments_df = queries.client_clusters(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    labels = np.array(
        [cluster for _, _, cluster in collect_sorted_rows(assignments_df)]
    )
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.98
    assert ((features - centroids[labels]) ** 2).sum() < 0.45 * (features**2).sum()
    profiles = _read_saved_json(tmp_path, "clusters.json")["clusters"]
    assert [cluster["clients"] for cluster in profiles] == list(np.bincount(labels))

    repartitioned_df = recent_deployments(spark, sample_dir, ANALYSIS_DATE).repartition(
        3
    )
    assert_same_rows(
        clusters.client_clusters(repartitioned_df, ANALYSIS_DATE, str(tmp_path)),
        assignments_df,
    )


def test_identical_clients_form_one_cluster(spark, tmp_path):
    assignments_df = clusters.client_clusters(
        make_dataframe(spark, [contact("a"), contact("b")]), day(9), str(tmp_path)
    )
    assert collect_sorted_rows(assignments_df) == [("a", 1, 0), ("b", 1, 0)]


@pytest.mark.parametrize("name", discover_queries(queries))
def test_empty_input_returns_no_predictions(spark, empty_dir, name):
    assert discover_queries(queries)[name](spark, empty_dir).collect() == []
