"""Tests for cross-report invariants, run on the messy dataset."""

import pytest
from pyspark.sql.functions import col, struct, to_json, unix_date

from tests.comparison import assert_same_rows, collect_sorted_rows
from touchtally.operators import (
    attribution,
    campaigns,
    engagement,
    fatigue,
    frequency,
    pressure,
    timeline,
    trends,
)
from touchtally.period import ANALYSIS_DATE
from touchtally.sources.tables import recent_deployments

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def deployments(spark, messy_dir):
    return timeline.filter_known_clients(
        recent_deployments(spark, messy_dir, ANALYSIS_DATE)
    )


def _sum_by_group(df, column, *group_columns):
    return [row[-1] for row in df.groupBy(*group_columns).sum(column).collect()]


def test_breakdown_totals_match_deployment_count(deployments):
    totals = [
        *_sum_by_group(trends.monthly_trends(deployments), "deployments"),
        *_sum_by_group(engagement.client_segment_summary(deployments), "contacts"),
        *_sum_by_group(
            frequency.frequency_impact(deployments, min_sample=1), "deployment_count"
        ),
        *_sum_by_group(fatigue.contact_gap_response(deployments), "deployments"),
        *_sum_by_group(
            campaigns.campaign_rollup(deployments), "deployments", "rollup_level"
        ),
    ]
    assert set(totals) == {deployments.count()}


def test_per_contact_frequency_matches_distribution(deployments):
    contacts = timeline.contact_frequency(deployments)
    assert contacts.filter(
        "contacts_last_60d NOT BETWEEN contacts_last_30d AND contacts_last_90d"
    ).isEmpty()
    distribution = pressure.contact_pattern_distribution(deployments, [60]).select(
        "contacts", "deployments"
    )
    assert_same_rows(contacts.groupBy("contacts_last_60d").count(), distribution)


def test_attribution_models_and_paths_count_each_conversion_once(deployments):
    conversion_count = deployments.filter(
        "conversion_flag = 1 AND conversion_date IS NOT NULL"
    ).count()
    attributed_totals = _sum_by_group(
        attribution.conversion_attribution(deployments),
        "attributed_conversions",
        "model",
    )
    assert attributed_totals == pytest.approx(
        [conversion_count] * len(attribution.MODELS)
    )
    assert _sum_by_group(attribution.conversion_paths(deployments), "conversions") == [
        conversion_count
    ]


def test_cap_is_never_exceeded_and_suppression_only_occurs_at_cap(deployments):
    daily_contacts = pressure.frequency_cap_suppression(deployments).withColumns(
        {"day": unix_date("deployment_date"), "contacts": col("allowed")}
    )
    rolling_counts = daily_contacts.select(
        col("suppressed") > 0, timeline.rolling_contact_count(timeline.FREQUENCY_DAYS)
    ).distinct()
    assert collect_sorted_rows(rolling_counts) == [
        (False, 1),
        (False, 2),
        (False, 3),
        (True, 3),
    ]


def test_campaign_performance_variants_differ_only_by_rounding_with_unique_ids(
    deployments,
):
    deduplicated = (
        deployments.dropna(subset=["tactic_id"])
        .withColumn("tactic_id", to_json(struct("*")))
        .distinct()
    )
    raw = (
        campaigns.campaign_performance_raw(deduplicated)
        .toPandas()
        .set_index(campaigns.CAMPAIGN_GROUP)
        .sort_index()
    )
    rounded = (
        campaigns.campaign_performance(deduplicated)
        .toPandas()
        .set_index(campaigns.CAMPAIGN_GROUP)
        .sort_index()
    )
    assert rounded[raw.columns].to_numpy() == pytest.approx(
        raw.to_numpy(), abs=0.0501, nan_ok=True
    )
