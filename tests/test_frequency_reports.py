"""Tests for the contact frequency and contact pressure reports, using hand-calculated results."""

from tests.builders import contact, day, make_event, make_dataframe, sale
from tests.comparison import collect_sorted_rows
from touchtally.operators import fatigue, frequency, pressure, timeline


def test_windows_include_both_bounds_and_same_day_contacts(spark):
    day_offsets = {"t1": 0, "t2": 0, "t3": 30, "t4": 31, "t5": 335}
    rows = [
        contact("a", offset, tactic_id=tactic) for tactic, offset in day_offsets.items()
    ] + [contact("c", tactic_id="t7")]
    result = timeline.contact_frequency(make_dataframe(spark, rows)).drop(
        *timeline.CONTACT_COLUMNS[1:]
    )
    assert collect_sorted_rows(result) == [
        ("t1", None, 1, 1, 1, 1),
        ("t2", 0, 2, 1, 1, 1),
        ("t3", 30, 3, 2, 2, 2),
        ("t4", 1, 4, 1, 3, 3),
        ("t5", 304, 5, 0, 0, 0),
        ("t7", None, 1, 0, 0, 0),
    ]


def test_null_client_ids_form_one_group_distinct_from_empty_string(spark):
    rows = [contact(None, 0), contact(None, 1), contact("", 1), contact(".", 1)]
    result = timeline.contact_frequency(make_dataframe(spark, rows)).select(
        "client_id", "contact_number"
    )
    assert collect_sorted_rows(result) == [("", 1), (".", 1), (None, 1), (None, 2)]


def test_duplicate_contacts_are_numbered_consecutively(spark, as_if_large):
    rows = [contact("a", 0), *[contact("a", 7)] * 500, contact("a", 9)]
    result = timeline.contact_frequency(make_dataframe(spark, rows)).select(
        "contact_number", "days_since_last_contact"
    )
    assert collect_sorted_rows(result) == list(enumerate([None, 7, *[0] * 499, 2], 1))


def test_stddev_rounds_half_cent_up(spark):
    rows = [contact(str(i), revenue=0.0) for i in range(99)] + [sale(revenue=12.35)]
    result = frequency.frequency_impact(make_dataframe(spark, rows)).first()
    assert (result.revenue_stddev, result.confidence_level) == (1.24, "Medium")


def _make_contact_bursts(spark):
    """Build a DataFrame with one contact at frequency 0, two at frequency 1 and four at frequency 3."""
    client_b_rows = [sale("b", revenue=10.0), contact("b", revenue=0.0)]
    client_c_rows = [sale("c", revenue=20.0), *[contact("c", revenue=0.0)] * 3]
    return make_dataframe(spark, [sale("a"), *client_b_rows, *client_c_rows])


def test_lift_baseline_is_lowest_reported_frequency(spark):
    result = frequency.optimal_frequency(_make_contact_bursts(spark), min_sample=2)
    assert collect_sorted_rows(
        result.select("contacts_last_30d", "conversion_lift_pct")
    ) == [(1, 0.0), (3, -50.0)]


def test_tied_frequencies_are_all_recommended_and_the_lowest_is_enforced(spark):
    recommended = frequency.frequency_recommendation(
        frequency.optimal_frequency(_make_contact_bursts(spark), min_sample=2)
    )
    assert collect_sorted_rows(recommended.select("optimal_contacts_per_30d")) == [
        (1,),
        (3,),
    ]
    excess = frequency.contacts_above_recommendation(
        _make_contact_bursts(spark), min_sample=2
    )
    assert collect_sorted_rows(excess) == [("spring", "EMAIL", 1, 7, 4, 1, 1, 20.0)]


def test_suppressed_contacts_do_not_count_towards_cap(spark):
    contacts_by_day = {0: 2, 10: 2, 30: 1, 31: 3, 41: 2}
    rows = [
        contact("a", offset)
        for offset, count in contacts_by_day.items()
        for _ in range(count)
    ]
    result = pressure.frequency_cap_suppression(make_dataframe(spark, rows)).select(
        "deployment_date", "allowed"
    )
    assert collect_sorted_rows(result) == [
        (day(0), 2),
        (day(10), 1),
        (day(30), 0),
        (day(31), 2),
        (day(41), 1),
    ]


def test_episode_continues_when_one_contact_enters_window_as_another_expires(spark):
    rows = [contact("a", offset) for offset in (0, 5, 11, 40, 40)]
    result = pressure.over_contact_episodes(
        make_dataframe(spark, rows), day(44), min_contacts=2, window_days=10
    )
    assert collect_sorted_rows(result) == [
        ("a", day(5), day(15), 2, 2),
        ("a", day(40), day(44), 2, 2),
    ]


def test_same_day_contacts_have_the_same_gap(spark):
    rows = [contact("a", 0), contact("a", 13), sale("a", 13)]
    result = fatigue.contact_gap_response(make_dataframe(spark, rows)).select(
        "gap_weeks", "deployments", "response_rate"
    )
    assert collect_sorted_rows(result) == [(1, 2, 50.0), (None, 1, 0.0)]


def test_cap_scenarios_prorate_daily_revenue_at_risk(spark):
    rows = [
        contact("a", 0),
        sale("a", 5, revenue=90.0),
        contact("a", 5),
        contact("b", 0),
        contact(None, 5),
    ]
    assert collect_sorted_rows(
        pressure.frequency_cap_scenarios(make_dataframe(spark, rows), caps=(0, 2, 3))
    ) == [
        (0, 4, 4, 100.0, 2, 1.0, 90.0),
        (2, 4, 1, 25.0, 1, 0.5, 45.0),
        (3, 4, 0, 0.0, 0, 0.0, 0.0),
    ]


def test_opt_outs_are_deduplicated_and_matched_by_client(spark):
    rows = [contact("a", 0), sale("a", 9), contact("b", 0, tactic_id="a-9")]
    events = make_dataframe(
        spark,
        [
            make_event(1, "a-9", "opt_out"),
            make_event(2, "a-9", "opt_out"),
            make_event(3, "a-0"),
        ],
        "outcome_events",
    )
    assert collect_sorted_rows(
        fatigue.opt_outs_by_frequency(make_dataframe(spark, rows), events, min_sample=1)
    ) == [
        ("EMAIL", 0, 2, 0, 0, 0.0, None),
        ("EMAIL", 1, 1, 1, 1, 100.0, 1.0),
    ]


def test_outlier_driven_recommendation_fails_backtest(spark):
    training_rows = [
        sale("a", 0, revenue=900.0),
        sale("b", 0, revenue=10.0),
        sale("b", 0, revenue=10.0),
    ]
    holdout_rows = [
        contact("c", 100, revenue=0.0),
        sale("d", 100, revenue=5000.0),
        contact("d", 100),
    ]
    result = frequency.frequency_backtest(
        make_dataframe(spark, training_rows + holdout_rows), day(100), min_sample=1
    )
    assert collect_sorted_rows(result) == [
        ("EMAIL", 0, 1, 900.0, 1, 0.0, 5000.0, False)
    ]
