"""Tests for quality, ranking and trial reports against hand-computed results, including ties and nulls."""

import math

import pytest

from tests.builders import (
    contact,
    day,
    make_event,
    make_dataframe,
    utc_timestamp,
    make_offer,
    sale,
)
from tests.comparison import collect_sorted_rows
from touchtally.operators import (
    campaigns,
    engagement,
    fatigue,
    frequency,
    offers,
    quality,
    trials,
)


def test_null_profile_does_not_count_empty_strings(spark):
    df = make_dataframe(spark, [contact(None, channel=""), contact(), sale()]).select(
        "client_id", "channel", "revenue"
    )
    assert collect_sorted_rows(quality.null_profile(df)) == [
        ("channel", 3, 0, 0.0),
        ("client_id", 3, 1, 33.33),
        ("revenue", 3, 2, 66.67),
    ]


def test_duplicate_check_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [contact("copy")] * 3 + [
        contact("once"),
        contact(tactic_id=None),
        contact(tactic_id=None),
    ]
    rows += [
        contact(client_id, tactic_id="reused") for client_id in ("a", "a", "b", None)
    ]
    rows += [contact("moved", segment="x"), contact("moved", offer_type="x")]
    assert collect_sorted_rows(
        quality.duplicate_tactics(make_dataframe(spark, rows))
    ) == [
        ("copy-0", 3, 1, 1),
        ("moved-0", 2, 2, 1),
        ("reused", 4, 3, 2),
    ]


def test_violations_are_counted_per_rule(spark):
    rows = [
        sale(after=-1, revenue=-1.0),
        sale(response_flag=None),
        contact(response_flag=2),
    ]
    rows += [contact(conversion_flag=1), contact(on=None, response_flag=None)]
    result_df = quality.flag_date_rules(make_dataframe(spark, rows))
    assert result_df.count() == 10
    assert collect_sorted_rows(result_df.filter("violations > 0")) == [
        ("conversion_before_deployment", 1, 5),
        ("conversion_without_date", 1, 5),
        ("conversion_without_response", 2, 5),
        ("negative_revenue", 1, 5),
        ("response_before_deployment", 1, 5),
        ("response_date_without_flag", 1, 5),
        ("response_flag_invalid", 1, 5),
    ]


def test_calendar_check_lists_unknown_and_unused_campaigns(spark):
    planned_campaign = {
        "campaign_id": "spring",
        "campaign_name": "Spring",
        "start_date": day(1),
        "end_date": day(2),
    }
    rows = [contact(on=day_offset) for day_offset in (0, 1, 2, None)] + [
        contact(on=3, campaign_name="spring")
    ]
    rows += [contact(on=1, campaign_name=None), contact(campaign_id=None)]
    calendar_df = make_dataframe(
        spark, [planned_campaign, {"campaign_id": "unused"}], "campaigns"
    )
    assert collect_sorted_rows(
        quality.campaign_calendar(make_dataframe(spark, rows), calendar_df)
    ) == [
        ("spring", True, 6, 2, 1, 1, 1),
        ("unused", True, 0, 0, 0, 0, 0),
        (None, False, 1, 1, 0, 0, 0),
    ]


def test_tied_creatives_share_rank_and_small_samples_count_toward_baseline(spark):
    flags = {"A": [1, 0], None: [1, 1, 0, 2], "B": [0, None], "small": [1]}
    rows = [
        contact(creative_id=creative_id, response_flag=flag)
        for creative_id in flags
        for flag in flags[creative_id]
    ]
    assert [
        row[1:7]
        for row in collect_sorted_rows(
            campaigns.creative_performance(make_dataframe(spark, rows), min_sample=2)
        )
    ] == [
        ("A", 2, 1, 50.0, 300 / 7, 1),
        ("B", 2, 0, 0.0, 400 / 7, 3),
        (None, 4, 2, 50.0, 40.0, 1),
    ]


def test_treatment_window_bounds_are_inclusive(spark):
    end_dates = {
        "last day": day(5),
        "too late": day(4),
        "open": None,
        "backwards": day(-1),
        None: None,
    }
    treatments = [
        make_offer(client_id, treatment_end_date=end_date)
        for client_id, end_date in end_dates.items()
    ] * 2
    events = [
        make_event(
            1, kind="conversion", client_id=client_id, event_time=utc_timestamp(5, 23.9)
        )
        for client_id in end_dates
    ]
    events += [
        make_event(2, client_id="too late"),
        make_event(3, client_id="open", event_time=None),
    ]
    input_dfs = make_dataframe(spark, treatments, "offer_partitions"), make_dataframe(
        spark, events, "outcome_events"
    )
    assert collect_sorted_rows(offers.treatment_window_outcomes(*input_dfs)) == [
        ("x", 4, 1, 2, 50.0)
    ]


def test_deciles_break_ties_by_client_and_put_null_scores_last(spark):
    rows = [
        sale("b"),
        sale("a"),
        contact("c", revenue=0.0),
        contact("0", response_flag=None),
        sale(None),
    ]
    assert collect_sorted_rows(
        engagement.engagement_deciles(make_dataframe(spark, rows))
    ) == [
        ("0", None, 4, 8),
        ("a", 100.0, 1, 1),
        ("b", 100.0, 2, 3),
        ("c", 0.0, 3, 6),
    ]


def test_segment_migration_counts_transitions_including_not_contacted(spark):
    rows = [
        contact("up", 0),
        sale("up", 20, revenue=1000.0),
        contact("gone", 0),
        contact("left", 0),
    ]
    rows += [sale("new", 20, revenue=None), sale(None, 20)]
    assert collect_sorted_rows(
        engagement.client_segment_migration(make_dataframe(spark, rows), day(10))
    ) == [
        ("Low Engagement", "High Value", 1),
        ("Low Engagement", "Not Contacted", 2),
        ("Not Contacted", "Medium Value", 1),
    ]


def test_lift_significance_requires_nonzero_variance(spark):
    rows = [
        make_row(f"e{i}", day_offset)
        for i in range(8)
        for make_row, day_offset in [(contact, 0), (sale, 1)]
    ]
    rows += [
        contact(f"n{i}", day_offset, channel=None)
        for i in range(8)
        for day_offset in (0, 1)
    ]
    assert collect_sorted_rows(
        frequency.frequency_lift_significance(make_dataframe(spark, rows), min_sample=8)
    ) == [
        ("EMAIL", 0, 8, 0, 0, None, "baseline"),
        ("EMAIL", 1, 8, 8, 0, 4.0, "higher"),
        (None, 0, 8, 0, 0, None, "baseline"),
        (None, 1, 8, 0, 0, None, "unclear"),
    ]


def test_delay_percentiles_are_not_interpolated(spark):
    rows = [
        sale(after=delay, conversion_flag=0)
        for delay in (-3, 0, 2, 2, 2, 2, 7, 7, 7, 9, 40)
    ]
    result_df = campaigns.time_to_action_percentiles(
        make_dataframe(spark, [*rows, contact(response_flag=1)])
    )
    assert collect_sorted_rows(result_df) == [
        ("EMAIL", None, "response", 10, 2, 9, 40, 40)
    ]


def test_same_day_contacts_share_touch_number(spark):
    rows = [
        sale("a", 0),
        contact("a", 0),
        sale("a", 9),
        contact("b", 3),
        contact("b", 3),
        sale(None),
    ]
    rows += [contact("a", 4, campaign_id=None)]
    assert collect_sorted_rows(
        fatigue.contact_sequence_fatigue(make_dataframe(spark, rows))
    ) == [
        ("spring", 1, 4, 2, 1, 25.0, 1.0),
        ("spring", 2, 1, 1, 1, 100.0, 4.0),
        (None, 1, 1, 1, 0, 0.0, None),
    ]


def test_frequency_by_segment_counts_contacts_from_other_segments(spark):
    df = make_dataframe(
        spark,
        [
            contact("a", 0, segment="MASS"),
            sale("a", 31),
            contact(None, 0, response_flag=None),
        ],
    )
    assert [
        row[:7]
        for row in collect_sorted_rows(
            frequency.frequency_impact_by_segment(df, [30, 60], min_sample=1)
        )
    ] == [
        ("MASS", 30, 0, 1, 0.0, 0.0, None),
        ("MASS", 60, 0, 1, 0.0, 0.0, None),
        (None, 30, 0, 2, 100.0, 50.0, 100.0),
        (None, 60, 0, 1, None, 0.0, None),
        (None, 60, 1, 1, 100.0, 100.0, 100.0),
    ]


def test_unrounded_rankings_break_ties_by_name_with_nulls_last(spark):
    rows = [
        sale(str(i), campaign_id=name, channel=name)
        for i, name in enumerate([None, "b", "a"])
    ]
    deployments_df = make_dataframe(
        spark, [*rows, contact(campaign_id="0", channel="0"), sale("x", tactic_id=None)]
    )
    top_campaigns_df = campaigns.top_campaigns_raw(
        campaigns.campaign_performance_raw(deployments_df)
    )
    assert [row.campaign_id for row in top_campaigns_df.collect()] == [
        "a",
        "b",
        None,
        "0",
        "spring",
    ]
    frequencies_df = frequency.optimal_frequency_raw(
        frequency.channel_frequencies(deployments_df), min_sample=1
    )
    assert [
        row.channel for row in frequency.top_frequencies_raw(frequencies_df).collect()
    ] == ["a", "b", None, "0"]


def test_trial_return_uses_30_day_contact_lookback_and_max_cost(spark):
    def make_trial(assignment_id, arm, conversion_flag, revenue=None):
        fields = {
            "assignment_id": assignment_id,
            "arm": arm,
            "conversion_flag": conversion_flag,
            "revenue": revenue,
        }
        return fields | {"client_id": "a", "assigned_date": day(31), "channel": "SMS"}

    assignments = [make_trial(1, "sent", 1, 10.0)] * 2 + [
        make_trial(2, "sent", 0),
        make_trial(3, "withheld", 0),
    ]
    assignments += [
        make_trial(4, "cancelled", 1),
        make_trial(5, "sent", 2),
        make_trial(6, "sent", 1) | {"client_id": "alone"},
    ]
    capacity_rows = [
        {"period_start": day(start_day), "channel": "SMS", "cost_per_contact": cost}
        for start_day, cost in [(40, 0.25), (40, 0.5), (40, None), (70, 3.0)]
    ]
    result_df = trials.trial_incremental_return(
        make_dataframe(spark, assignments, "contact_trials"),
        make_dataframe(
            spark, [contact("a", day_offset) for day_offset in (0, 1, 30, 30, 31)]
        ),
        make_dataframe(spark, capacity_rows, "channel_capacity"),
        day(40),
        min_trials=1,
    )
    assert collect_sorted_rows(result_df) == [
        ("SMS", 3, 2, 1, 0.5, pytest.approx(math.sqrt(1 / 8)), 5.0, 4.5)
    ]
