"""Tests for the monitoring and reconciliation reports, using hand-calculated results."""

import math

import pytest
from pyspark.sql.functions import lit

from tests.builders import contact, day, make_event, make_dataframe, utc_timestamp, sale
from tests.comparison import collect_sorted_rows
from touchtally.operators import monitoring, queries, reconciliation
from touchtally.period import Period


def test_volume_anomalies_flag_missing_and_duplicate_loads_but_not_weekend_dips(spark):
    daily_volumes = {
        offset: 5 if day(offset).weekday() >= 5 else 40 for offset in range(35)
    } | {22: 0, 29: 80, 34: 0}
    deployments = make_dataframe(
        spark,
        [
            contact(on=offset)
            for offset, volume in daily_volumes.items()
            for _ in range(volume)
        ],
    )
    result = monitoring.volume_anomalies(deployments, Period(day(0), day(34)), weeks=3)
    assert result.count() == 14
    assert collect_sorted_rows(
        result.filter("finding != 'normal'").select(
            "report_date", "usual_deployments", "finding"
        )
    ) == [
        (day(22), 40.0, "drop"),
        (day(29), 40.0, "spike"),
        (day(34), 40.0, "drop"),
    ]


def test_volume_anomalies_flag_outage_and_spike_on_noisy_channel(spark):
    weekly_volumes = [60, 140, 70, 130, 80, 120, 65, 135, 0, 0, 0, 0, 0, 250]
    deployments = make_dataframe(
        spark,
        [
            contact(on=7 * week)
            for week, volume in enumerate(weekly_volumes)
            for _ in range(volume)
        ],
    )
    anomalies = monitoring.volume_anomalies(
        deployments, Period(day(0), day(91))
    ).filter("finding != 'normal'")
    expected = [(day(7 * week), "drop") for week in range(8, 13)] + [(day(91), "spike")]
    assert collect_sorted_rows(anomalies.select("report_date", "finding")) == expected


def test_volume_anomalies_flag_every_day_of_missing_month_in_sample_data(
    spark, data_root
):
    result = queries.volume_anomalies(spark, str(data_root / "sf0.1"))
    february = result.filter(
        "channel = 'DIRECT_MAIL' AND report_date BETWEEN '2025-02-01' AND '2025-02-28'"
    )
    assert (
        collect_sorted_rows(february.select("deployments", "finding"))
        == [(0, "drop")] * 28
    )


def test_mix_drift_compares_only_consecutive_months(spark):
    rows = [contact(on=0, channel="SMS"), contact(on=35, channel=None), contact(on=100)]
    drift = monitoring.contact_mix_drift(
        make_dataframe(spark, rows), ["channel", "segment"]
    )
    assert collect_sorted_rows(drift) == [
        ("2025-02", "channel", 1, 1, 1, 1, pytest.approx(math.log(3)), "changed"),
        ("2025-02", "segment", 1, 1, 0, 0, 0.0, "stable"),
    ]


def test_feed_delays_use_only_first_delivery_of_each_event(spark):
    arrivals = [
        (1, utc_timestamp(0, 3)),
        (2, utc_timestamp(0, 13.5)),
        (2, utc_timestamp(9)),
        (3, utc_timestamp(1)),
    ]
    events = [
        make_event(event_id, received_time=arrival) for event_id, arrival in arrivals
    ] + [make_event(4, event_time=None)]
    delays = monitoring.outcome_feed_delays(
        make_dataframe(spark, events, "outcome_events"), percentiles=[1, 50]
    )
    assert collect_sorted_rows(delays) == [("2025-01", "response", 3, 0, 2, 24)]


def test_outcome_reconciliation_classifies_each_mismatch_type(spark):
    stored = [
        *map(sale, ["agreed", "agreed", "late", "restated", "unreported"]),
        contact("missed"),
        contact("idle"),
    ]
    feed_conversions = {
        "agreed": (0, 100.0),
        "late": (3, 100.0),
        "restated": (0, 70.0),
        "missed": (0, 5.0),
        "alien": (0, 1.0),
    }
    events = [
        make_event(2, f"{client}-0", "conversion", offset, revenue=revenue)
        for client, (offset, revenue) in feed_conversions.items()
    ]
    events.append(make_event(1, "agreed-0", "conversion", revenue=3.0))
    result = reconciliation.outcome_reconciliation(
        make_dataframe(spark, stored), make_dataframe(spark, events, "outcome_events")
    )
    assert collect_sorted_rows(
        result.filter("outcome = 'conversion'").drop("year_month", "outcome")
    ) == [
        ("agreed", 1, 100.0, 100.0),
        ("only_in_feed", 1, 0.0, 5.0),
        ("only_in_table", 1, 100.0, 0.0),
        ("other_amount", 1, 100.0, 70.0),
        ("other_date", 1, 100.0, 100.0),
        ("unknown_contact", 1, 0.0, 1.0),
    ]


def test_export_reconciliation_uses_best_matching_stored_row(spark):
    stored = make_dataframe(
        spark,
        [contact("a"), sale("a"), sale("a"), contact("b"), contact(tactic_id=None)],
    )
    rows = [
        sale("a"),
        sale("a"),
        sale("b"),
        contact("b", channel=None),
        contact("c"),
        contact(tactic_id=None),
    ]
    exported = make_dataframe(spark, rows).withColumn("file_name", lit("f.csv"))
    assert collect_sorted_rows(
        reconciliation.export_reconciliation(exported, stored)
    ) == [("f.csv", 6, 2, 1, 1, 2)]
