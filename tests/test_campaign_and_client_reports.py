"""Test campaign, audience and client reports against hand-calculated results."""

import pytest
from pyspark.sql.functions import count, count_if, length

from tests.builders import contact, day, make_dataframe, sale
from tests.comparison import assert_matches_sql, collect_sorted_rows
from touchtally.definitions import load_definition
from touchtally.functions import measures
from touchtally.functions.scoring import SegmentRules
from touchtally.operators import (
    attribution,
    audience,
    campaigns,
    engagement,
    lifetime,
    summary,
    trends,
)
from touchtally.period import ANALYSIS_DATE, Period
from touchtally.sources.tables import recent_deployments


def test_standard_and_raw_reports_count_duplicate_and_null_ids_differently(spark):
    df = make_dataframe(
        spark,
        [
            sale(),
            sale(),
            contact(tactic_id=None),
            contact(None, campaign_id=None, tactic_id=None),
        ],
    )
    performance_cols = [
        "campaign_id",
        "total_deployments",
        "response_rate",
        "response_to_conversion_rate",
    ]
    rounded_df = campaigns.campaign_performance(df).select(*performance_cols)
    raw_df = campaigns.campaign_performance_raw(df).select(*performance_cols)
    assert collect_sorted_rows(rounded_df) == [
        ("spring", 1, 66.67, 100.0),
        (None, 0, 0.0, None),
    ]
    assert collect_sorted_rows(raw_df) == [
        ("spring", 2, 100.0, 100.0),
        (None, 0, None, None),
    ]

    count_cols = ["total_deployments", "unique_clients", "total_campaigns"]
    assert collect_sorted_rows(summary.executive_summary(df).select(*count_cols)) == [
        (1, 1, 1)
    ]
    assert collect_sorted_rows(
        summary.executive_summary_raw(df).select(*count_cols)
    ) == [(4, 2, 2)]


def test_top_campaigns_exclude_small_groups_and_break_ties_by_id(spark):
    rows = [sale(campaign_id="tiny", campaign_name="tiny")]
    for campaign in (None, "b", "a"):
        labels = {"campaign_id": campaign, "campaign_name": campaign}
        rows += [sale(**labels), contact(on=1, **labels)]
    top_df = campaigns.top_campaigns(
        campaigns.campaign_performance(make_dataframe(spark, rows)),
        2,
        min_deployments=2,
    )
    assert [row.campaign_name for row in top_df.collect()] == ["a", "b"]


def test_monthly_growth_skips_months_without_contacts(spark):
    df = make_dataframe(
        spark, [contact(on=0), contact(on=1), contact(on=2), contact(on=65)]
    )
    result_df = trends.monthly_trends(df).select(
        "year_month", "prev_month_deployments", "deployment_growth_pct"
    )
    assert collect_sorted_rows(result_df) == [
        ("2025-01", None, None),
        ("2025-03", 3, -66.67),
    ]


def test_engagement_score_and_segment_with_default_and_custom_options(spark):
    active_client_rows = [
        contact(response_flag=1, revenue=10.0),
        contact(),
        sale(on=30, revenue=5.0),
        contact(),
        contact(),
    ]
    df = make_dataframe(spark, [*active_client_rows, contact("c")])
    output_cols = ["client_id", "engagement_score", "client_segment"]
    default_df = engagement.client_engagement(df, day(40)).select(*output_cols)
    assert collect_sorted_rows(default_df) == [
        ("a", 22.6, "Medium Value"),
        ("c", 20.0, "Low Engagement"),
    ]

    rules = SegmentRules(high_value_revenue=15, over_contacted_contacts=1)
    custom_df = engagement.client_engagement(
        df, day(40), rules, null_revenue_as_zero=True
    ).select(*output_cols)
    assert collect_sorted_rows(custom_df) == [
        ("a", 22.6, "High Value"),
        ("c", 0.0, "Over-Contacted"),
    ]


def test_attribution_models_split_one_conversion(spark):
    journey = [
        contact(on=0, channel="too early"),
        contact(on=1, channel="SMS"),
        contact(on=1, channel="PUSH"),
    ]
    journey += [contact(on=9, channel="SMS"), sale(on=20, after=11, revenue=80.0)]
    late_sale = sale("b", after=31, revenue=7.0, channel="MAIL")
    assert collect_sorted_rows(
        attribution.conversion_attribution(make_dataframe(spark, [*journey, late_sale]))
    ) == [
        ("first_touch", "MAIL", 1.0, 7.0),
        ("first_touch", "PUSH", 0.5, 40.0),
        ("first_touch", "SMS", 0.5, 40.0),
        ("last_touch", "EMAIL", 1.0, 80.0),
        ("last_touch", "MAIL", 1.0, 7.0),
        ("linear", "EMAIL", 0.25, 20.0),
        ("linear", "MAIL", 1.0, 7.0),
        ("linear", "PUSH", 0.25, 20.0),
        ("linear", "SMS", 0.5, 40.0),
    ]


def test_rolling_reach_counts_distinct_clients_within_window(spark):
    df = make_dataframe(spark, [contact("a", 1), contact("a", 2), contact("b", 2)])
    result_df = audience.rolling_reach(df, Period(day(0), day(4)), window_days=1)
    assert [row[2:4] for row in collect_sorted_rows(result_df)] == [
        (0, 0),
        (1, 1),
        (3, 2),
        (2, 2),
        (0, 0),
    ]


def test_campaign_collision_window_is_seven_days_inclusive(spark):
    rows = [contact(client, 0, campaign_id="x") for client in "abc"]
    rows += [
        contact("a", 7, campaign_id="y"),
        contact("b", -8, campaign_id="y"),
        contact("d", campaign_id="z"),
    ]
    assert collect_sorted_rows(
        audience.campaign_audience_overlap(make_dataframe(spark, rows))
    ) == [("x", "y", 3, 2, 2, 1, 2 / 3)]


def test_cohort_lifetime_value_carries_forward_through_inactive_months(spark):
    df = make_dataframe(
        spark,
        [sale("a", 0, revenue=10.0), contact("b", 5), sale("b", 65, revenue=30.0)],
    )
    result_df = lifetime.cohort_lifetime_value(df, day(95))
    curve_df = result_df.select("months_since", "contacted_clients", "lifetime_value")
    assert collect_sorted_rows(curve_df) == [
        (0, 2, 5.0),
        (1, 0, 5.0),
        (2, 1, 20.0),
        (3, 0, 20.0),
    ]


def test_censored_clients_leave_risk_set_without_lowering_survival(spark):
    df = make_dataframe(
        spark,
        [sale("a", after=2), contact("b", 7), sale("c", after=5), sale("d", after=11)],
    )
    result_df = lifetime.first_conversion_survival(df, day(10)).drop("segment")
    assert collect_sorted_rows(result_df) == [
        (2, 4, 1, 0, 0.75),
        (3, 3, 0, 1, 0.75),
        (5, 2, 1, 0, 0.375),
        (10, 1, 0, 1, 0.375),
    ]


def test_multi_pass_audience_overlap_matches_sql(
    spark, messy_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(audience, "WORDS_PER_PASS", 1)
    overlap_df = audience.campaign_audience_overlap(
        recent_deployments(spark, messy_dir, ANALYSIS_DATE)
    )
    assert_matches_sql(
        overlap_df, load_definition("campaign_audience_overlap"), messy_dir
    )


def test_group_fingerprint_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(measures, "fingerprint", lambda keys: length("campaign_id"))
    df = make_dataframe(spark, [contact(campaign_id="x"), contact(campaign_id="y")])
    with pytest.raises(Exception, match="share a fingerprint"):
        campaigns.campaign_performance(df).collect()


def test_conversion_path_lists_distinct_channels_in_first_touch_order(spark):
    journey = [
        contact(on=0, channel="too early"),
        contact(on=1, channel="SMS"),
        contact(on=1, channel=None),
    ]
    journey += [sale(on=20, after=11, revenue=80.0), contact(on=25, channel="SMS")]
    paths_df = attribution.conversion_paths(
        make_dataframe(spark, [*journey, sale("b", after=31, revenue=None)])
    )
    assert collect_sorted_rows(paths_df) == [
        ("(unknown) > SMS > EMAIL", 3, 1, 80.0),
        (None, 0, 1, 0.0),
    ]


def test_client_can_reach_multiple_frequency_thresholds_in_one_week(spark):
    monday = 5
    rows = [
        contact("a", monday),
        contact("a", monday + 6),
        contact("a", monday + 14),
        contact("b", monday + 14),
    ]
    assert collect_sorted_rows(
        audience.campaign_reach_build(make_dataframe(spark, rows)).drop("campaign_id")
    ) == [
        (day(monday), 2, 1, 1, 1, 0),
        (day(monday + 14), 2, 1, 2, 1, 1),
    ]


def test_conversion_index_adjusts_for_segment_mix(spark):
    def make_deployments(campaign, segment, num_contacts, num_sales):
        labels = {"campaign_id": campaign, "segment": segment}
        return [
            (sale if n < num_sales else contact)(f"{campaign}{segment}{n}", **labels)
            for n in range(num_contacts)
        ]

    rows = (
        make_deployments("easy", "keen", 10, 5)
        + make_deployments("hard", "keen", 2, 1)
        + make_deployments("hard", None, 8, 1)
    )
    result_df = campaigns.campaign_conversion_index(make_dataframe(spark, rows))
    metrics_df = result_df.select("campaign_id", "conversion_rate", "conversion_index")
    assert collect_sorted_rows(metrics_df) == [("easy", 50.0, 1.0), ("hard", 20.0, 1.0)]


def test_projects_recent_month_from_historical_conversion_lag(spark):
    mature_rows = [sale(on=0, after=1), sale(on=0, after=8), sale(on=0, after=11)]
    recent_rows = [
        sale(on=35, after=2),
        sale(on=35, after=6),
        contact(on=35, channel="new"),
    ]
    result_df = trends.projected_conversions(
        make_dataframe(spark, mature_rows + recent_rows), day(40), settling_days=10
    )
    assert collect_sorted_rows(result_df.drop("projected_conversion_rate")) == [
        ("2025-01", "EMAIL", 3, 2, 1.0, 2.0),
        ("2025-02", "EMAIL", 2, 1, 0.5, 2.0),
        ("2025-02", "new", 1, 0, None, None),
    ]


def test_control_group_is_stratified_and_seeded_by_name(spark, messy_dir):
    df = recent_deployments(spark, messy_dir, ANALYSIS_DATE)
    assignments_df = engagement.control_group(df, "spring", one_in=5)
    strata_df = assignments_df.groupBy("client_segment", "total_contacts").agg(
        count_if("is_held_out") - count("*") / 5
    )
    assert all(abs(deviation) < 1 for *_, deviation in collect_sorted_rows(strata_df))
    assert collect_sorted_rows(
        engagement.control_group(df.repartition(3), "spring", one_in=5)
    ) == collect_sorted_rows(assignments_df)
    assert collect_sorted_rows(
        engagement.control_group(df, "autumn", one_in=5)
    ) != collect_sorted_rows(assignments_df)
