"""Tests for extra-contact uplift estimation and contact plan allocation."""

import json
import random
from collections import Counter
from functools import cache
from itertools import product

import pytest

from tests.builders import contact, day, make_dataframe, make_offer, sale
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from touchtally.definitions import expand_sql
from touchtally.models import queries, uplift
from touchtally.models.allocation import allocate
from touchtally.models.contact_plan import booked_plan, contact_plan
from touchtally.period import ANALYSIS_DATE
from touchtally.scale.bounded import create_local_dataframe
from touchtally.sources.tables import read_table

OPTIONS_SCHEMA = "client_id string, campaign_id string, channel string, expected_revenue double, room int"


def _make_capacity_df(spark, **contacts):
    return create_local_dataframe(
        spark, contacts.items(), "channel string, capacity bigint"
    )


def test_uplift_recovers_simulated_contact_fatigue(spark, tmp_path):
    # Per-contact conversion probability for burst sizes 1-4: constant for email, falling sharply for SMS.
    conversion_probs = {"EMAIL": [0.2, 0.2, 0.2, 0.2], "SMS": [0.3, 0.25, 0.08, 0.02]}
    rng, rows = random.Random(0), []
    for channel, burst_size, i in product(conversion_probs, (1, 2, 3, 4), range(2500)):
        for _ in range(burst_size):
            make_row = (
                sale
                if rng.random() < conversion_probs[channel][burst_size - 1]
                else contact
            )
            rows.append(
                make_row(f"{channel}{burst_size}-{i}", i % 250, channel=channel)
            )
    for channel, burst_size in product(conversion_probs, (1, 2)):
        rows += [contact(f"{channel}{burst_size}", 299, channel=channel)] * burst_size

    estimates = uplift.extra_contact_uplift(
        make_dataframe(spark, rows), day(300), str(tmp_path)
    )
    active_clients = estimates.filter("recent_contacts > 0").collect()
    assert {row.client_id for row in active_clients if row.leave_alone} == {
        "SMS2"
    } and len(active_clients) == 4
    for row in active_clients:
        probs = conversion_probs[row.channel]
        n = row.recent_contacts
        assert row.uplift == pytest.approx(
            (1 - probs[n - 1]) ** n - (1 - probs[n]) ** (n + 1), abs=0.06
        )


def test_uplift_model_generalises_to_later_contacts(spark, data_root, tmp_path):
    estimates = queries.extra_contact_uplift(
        spark, str(data_root / "sf0.01"), output_dir=str(tmp_path)
    )
    assert (
        estimates.filter("uplift BETWEEN -1 AND 1").count()
        == estimates.select("client_id").distinct().count()
    )
    metrics = json.loads((tmp_path / "uplift" / "quality.json").read_text())
    assert metrics["area_under_roc"] > 0.65
    assert metrics["mean_probability"] == pytest.approx(metrics["actual_rate"], rel=0.2)


def _brute_force_max_revenue(revenues, client_limits, capacity):
    """Return the maximum revenue of any feasible plan, using a memoised exhaustive search."""
    clients = list(client_limits)
    channels = list(capacity)

    @cache
    def max_revenue(client_index, remaining_capacity):
        if min(remaining_capacity) < 0:
            return float("-inf")
        if client_index == len(clients):
            return 0
        client = clients[client_index]
        return max(
            sum(
                revenues[client, campaign, channel]
                for campaign, channel in zip("xy", assignment)
                if channel
            )
            + max_revenue(
                client_index + 1,
                tuple(
                    slots - assignment.count(channel)
                    for slots, channel in zip(remaining_capacity, channels)
                ),
            )
            for assignment in product([None, *channels], repeat=2)
            if 2 - assignment.count(None) <= client_limits[client]
        )

    return max_revenue(0, tuple(capacity.values()))


@pytest.mark.parametrize(
    "capacity, least_share",
    [
        ({"branch": 40, "call": 40, "mail": 40}, 1.0),
        ({"branch": 3, "call": 5, "mail": 40}, 0.97),
        ({"branch": 3, "call": 0, "mail": 6}, 0.95),
    ],
)
def test_allocation_satisfies_constraints_and_is_near_optimal(
    spark, capacity, least_share
):
    rng = random.Random(0)
    client_limits = {f"c{i}": rng.choice([0, 1, 1, 2, 2]) for i in range(16)}
    client_values = {client: rng.lognormvariate(3, 1) for client in client_limits}
    channel_weights = {"branch": 2, "call": 1.6, "mail": 1}
    revenues = {
        (client, campaign, channel): client_values[client]
        * channel_weights[channel]
        * rng.uniform(0.7, 1.3)
        for client, campaign, channel in product(client_limits, "xy", capacity)
    }
    options = create_local_dataframe(
        spark,
        [(*key, revenue, client_limits[key[0]]) for key, revenue in revenues.items()],
        OPTIONS_SCHEMA,
    )

    plan = allocate(options, _make_capacity_df(spark, **capacity)).collect()
    assert len({row[:2] for row in plan}) == len(plan)
    assert Counter(row.client_id for row in plan) <= Counter(client_limits)
    assert Counter(row.channel for row in plan) <= Counter(capacity)
    assert (
        sum(revenues[row[:3]] for row in plan)
        >= least_share * _brute_force_max_revenue(revenues, client_limits, capacity)
        - 1e-9
    )


def test_plan_honours_offers_suppression_calendar_and_cap(spark):
    history = [
        sale("free", 0, channel="email "),
        contact("free", 1),
        contact("free", 2, campaign_id="over"),
    ]
    at_cap = [contact("full", 71), contact("full", 100), contact("full", 110)]
    outside_cap_window = [contact("rested", 70)] * 3
    eligible = [
        make_offer(client, 100)
        for client in ("free", "full", "rested", "blocked", "unseen", None)
    ]
    ineligible = [
        make_offer("free", 100, campaign_id="over"),
        make_offer("spent", 100, "EXPIRED"),
        make_offer("former", 99),
    ]
    ineligible += [
        make_offer("lapsed", 100, treatment_end_date=day(100)),
        make_offer("blocked", 98, feed="suppression"),
    ]
    calendar = [
        {"campaign_id": "spring", "start_date": day(0)},
        {"campaign_id": "over", "start_date": day(0), "end_date": day(100)},
    ]
    plan = contact_plan(
        make_dataframe(spark, history + at_cap + outside_cap_window),
        make_dataframe(spark, calendar, "campaigns"),
        make_dataframe(spark, eligible + ineligible, "offer_partitions"),
        as_of=day(100),
        capacity=_make_capacity_df(spark, EMAIL=9),
    )
    assert [row[:3] for row in collect_sorted_rows(plan)] == [
        (client, "spring", "EMAIL") for client in ("free", "rested", "unseen")
    ]


def test_plan_on_sample_data_stays_within_cap_and_historical_volume(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    plan = queries.contact_plan_allocation(spark, data_dir).collect()
    recent_contacts = run_sql(
        "FROM deployments WHERE deployment_date >= DATE '2025-12-22'", data_dir
    ).to_pylist()
    contacts_by_client = Counter(row["client_id"] for row in recent_contacts)
    contacts_by_channel = Counter(
        (row["channel"] or "").strip().upper() for row in recent_contacts
    )
    assert len(plan) > 100 and all(row.expected_revenue > 0 for row in plan)
    assert all(
        contacts_by_client[client] + planned <= 3
        for client, planned in Counter(row.client_id for row in plan).items()
    )
    assert Counter(row.channel for row in plan) <= contacts_by_channel


def test_uplift_on_messy_data_covers_every_client(spark, messy_dir):
    estimates = queries.extra_contact_uplift(spark, messy_dir).filter(
        "uplift BETWEEN -1 AND 1"
    )
    clients = run_sql(
        expand_sql("SELECT DISTINCT client_id FROM {{known_client_deployments}}"),
        messy_dir,
    )
    assert_same_rows(estimates.select("client_id"), clients)


def test_plan_on_messy_data_assigns_only_offered_campaigns_without_duplicates(
    spark, messy_dir, as_if_large
):
    tables = [
        read_table(spark, messy_dir, name)
        for name in ("deployments", "campaigns", "offer_partitions")
    ]
    plan = collect_sorted_rows(
        contact_plan(
            *tables, ANALYSIS_DATE, capacity=_make_capacity_df(spark, EMAIL=4, SMS=2)
        )
    )
    offers_sql = (
        "SELECT clnt_id, campaign_id FROM offer_partitions WHERE feed = 'eligibility'"
    )
    assert Counter(row[:2] for row in plan) <= Counter(
        set(collect_sorted_rows(run_sql(offers_sql, messy_dir)))
    )
    assert Counter(row[2] for row in plan) == {"EMAIL": 4, "SMS": 2} and not any(
        None in row for row in plan
    )


def test_plan_selects_low_volume_high_value_channel(spark):
    history = [(contact if i % 50 else sale)(f"c{i}") for i in range(7960)]
    history += [sale(f"b{i}", channel="BRANCH") for i in range(40)]
    calendar = make_dataframe(
        spark, [{"campaign_id": "spring", "start_date": day(0)}], "campaigns"
    )
    offers = make_dataframe(spark, [make_offer("new", 100)], "offer_partitions")
    plan = contact_plan(
        make_dataframe(spark, history),
        calendar,
        offers,
        day(100),
        _make_capacity_df(spark, EMAIL=5, BRANCH=1),
    )
    assert [row.channel for row in plan.collect()] == ["BRANCH"]


def test_booked_plan_sums_capacity_and_excludes_unprofitable_contacts(spark):
    history = [
        sale(f"{channel}{i}", channel=channel)
        for channel in ("EMAIL", "BRANCH", "SMS")
        for i in range(20)
    ]
    history += [contact(f"idle{i}") for i in range(60)]
    calendar = make_dataframe(
        spark, [{"campaign_id": "spring", "start_date": day(0)}], "campaigns"
    )
    offers = make_dataframe(
        spark, [make_offer(f"new{i}", 100) for i in range(9)], "offer_partitions"
    )
    bookings = [
        (day(101), "EMAIL", 2, 0.03),
        (day(101), "email ", 1, None),
        (day(101), "EMAIL", None, 9.0),
        (day(131), "EMAIL", 9, 0.01),
        (day(101), "BRANCH", 9, 500.0),
        (day(101), "SMS", 9, None),
        (day(101), None, 9, 0.01),
    ]
    rows = [
        dict(
            zip(
                ["period_start", "channel", "contacts", "cost_per_contact"],
                row,
                strict=True,
            )
        )
        for row in bookings
    ]
    plan = booked_plan(
        make_dataframe(spark, history),
        calendar,
        offers,
        make_dataframe(spark, rows, "channel_capacity"),
        day(100),
    )
    assert collect_sorted_rows(plan.select("channel", "cost")) == [("EMAIL", 0.03)] * 3


def test_booked_plan_on_sample_data_is_profitable_and_within_capacity(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    plan = queries.booked_contact_plan(spark, data_dir).collect()
    capacity_sql = (
        "SELECT upper(trim(channel)), sum(contacts)::bigint FROM channel_capacity "
    )
    capacity_sql += "WHERE period_start = '2026-01-21' AND contacts > 0 GROUP BY 1"
    assert len(plan) > 100 and all(
        row.net_return == row.expected_revenue - row.cost > 0 for row in plan
    )
    assert sorted(row[:2] for row in plan) == sorted(
        {(row.client_id, row.campaign_id) for row in plan}
    )
    assert Counter(row.channel for row in plan) <= Counter(
        dict(collect_sorted_rows(run_sql(capacity_sql, data_dir)))
    )


def test_allocation_selects_top_client_for_each_of_2000_channels(spark):
    candidate_counts = {f"channel{i}": 3 if i % 300 == 0 else 1 for i in range(2000)}
    rows = [
        (f"{channel}-{i}", "x", channel, i + 1.0, 1)
        for channel, count in candidate_counts.items()
        for i in range(count)
    ]
    plan = allocate(
        create_local_dataframe(spark, rows, OPTIONS_SCHEMA),
        _make_capacity_df(spark, **dict.fromkeys(candidate_counts, 1)),
    )
    assert collect_sorted_rows(plan.select("channel", "expected_revenue")) == sorted(
        candidate_counts.items()
    )
