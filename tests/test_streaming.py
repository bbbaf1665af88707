"""Tests for streaming jobs: incremental updates, late data and recovery from mid-batch failures."""

import pytest

from tests.builders import (
    HEADER,
    contact,
    csv_line,
    day,
    make_event,
    utc_timestamp,
    make_offer,
    sale,
    write_csv,
    write_parquet,
)
from tests.comparison import collect_sorted_rows
from tests.executions import shuffled_rows
from tests.stops import stopped_after_write
from touchtally.period import Period
from touchtally.sources.csv_export import stream_deployments
from touchtally.sources.tables import stream_table
from touchtally.streaming import (
    campaign_totals,
    client_segments,
    csv_ingest,
    daily_outcomes,
    frequency_alerts,
    offer_state,
    outcome_match,
)

YEAR = Period(day(0), day(364))


class Inbox:
    """A streaming source directory that receives Parquet files for one table."""

    def __init__(self, spark, root, table):
        self.folder, self.table = root / table, table
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), table)

    def deliver(self, *rows):
        write_parquet(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            list(rows),
            self.table,
        )


@pytest.fixture
def job_dir(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deployments(spark, tmp_path):
    return Inbox(spark, tmp_path, "deployments")


@pytest.fixture
def events(spark, tmp_path):
    return Inbox(spark, tmp_path, "outcome_events")


def run_until_caught_up(start_query, *args):
    query = start_query(*args)
    query.awaitTermination()
    return query


def crash_and_restart(start_query, *args, last_write=1):
    """Fail the query after a batch writes but before it commits, then restart it."""
    with stopped_after_write(last_write):
        run_until_caught_up(start_query, *args)
    return run_until_caught_up(start_query, *args)


def test_state_store_uses_rocksdb(deployments, job_dir):
    deployments.deliver(contact())
    (state_operator,) = run_until_caught_up(
        client_segments.start, deployments.stream, job_dir, YEAR
    ).lastProgress.stateOperators
    assert "rocksdbPutCount" in state_operator.customMetrics


def test_each_csv_file_is_ingested_once(spark, tmp_path, job_dir):
    input_dir = write_csv(
        tmp_path / "in" / "a +1.csv",
        HEADER,
        csv_line(sale()),
        csv_line(contact(on=None)),
    )
    job = (csv_ingest.start, stream_deployments(spark, input_dir), job_dir)
    run_until_caught_up(*job)
    write_csv(
        tmp_path / "in" / "b.csv",
        HEADER,
        csv_line(sale()),
        "",
        csv_line(contact(on=40)),
        HEADER,
    )
    crash_and_restart(*job)
    assert collect_sorted_rows(csv_ingest.read_ingest_summary(spark, job_dir)) == [
        ("a +1.csv", "2025-01", 1, 1, 1, 100.0),
        ("a +1.csv", None, 1, 0, 0, 0.0),
        ("b.csv", "2025-01", 1, 1, 1, 100.0),
        ("b.csv", "2025-02", 1, 0, 0, 0.0),
        ("b.csv", None, 1, 0, 0, 0.0),
    ]


def test_reach_counts_a_returning_client_once(spark, deployments, job_dir):
    job = (campaign_totals.start, deployments.stream, job_dir, YEAR)
    deployments.deliver(
        contact("a", 300), contact(None, 300), contact("a", 300, channel=None)
    )
    run_until_caught_up(*job)
    assert [
        row[2:4]
        for row in collect_sorted_rows(campaign_totals.read_performance(spark, job_dir))
    ] == [(2, 1), (1, 1)]
    deployments.deliver(sale("a", 0), contact("b", 1), contact("early", -1))
    crash_and_restart(*job)
    assert collect_sorted_rows(campaign_totals.read_performance(spark, job_dir)) == [
        ("spring", "EMAIL", 4, 2, 1, 1, 100.0, 25.0),
        ("spring", None, 1, 1, 0, 0, 0.0, 0.0),
    ]


def test_late_sale_moves_a_client_to_another_segment(spark, deployments, job_dir):
    job = (client_segments.start, deployments.stream, job_dir, YEAR)
    deployments.deliver(
        contact("a", 300), contact("b", 300, response_flag=None), contact(None)
    )
    run_until_caught_up(*job)
    deployments.deliver(sale("a", 0, revenue=1000.0))
    crash_and_restart(*job)
    assert collect_sorted_rows(client_segments.read_clients(spark, job_dir)) == [
        ("a", 2, 1, 1, 1000.0, day(300), "High Value"),
        ("b", 1, None, 0, None, day(300), "Low Engagement"),
    ]


def test_late_contact_triggers_and_updates_later_alerts(spark, deployments, job_dir):
    job = (frequency_alerts.start, deployments.stream, job_dir, YEAR)
    deployments.deliver(
        *[
            contact("a", day_offset)
            for day_offset in (31, 45, 59, 60, 61, 140, 150, 160, 170)
        ]
    )
    run_until_caught_up(*job)
    initial_alerts = [(day(60), 1, 4), (day(61), 1, 5), (day(170), 1, 4)]
    assert [
        row[1:]
        for row in collect_sorted_rows(frequency_alerts.read_alerts(spark, job_dir))
    ] == initial_alerts
    deployments.deliver(contact("a", 30), contact("a", 205))
    crash_and_restart(*job)
    updated_alerts = [
        (day(59), 1, 4),
        (day(60), 1, 5),
        (day(61), 1, 5),
        (day(170), 1, 4),
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(frequency_alerts.read_alerts(spark, job_dir))
    ] == updated_alerts


def test_late_contact_updates_state_only_for_its_client(deployments, job_dir):
    job = (frequency_alerts.start, deployments.stream, job_dir, YEAR)
    deployments.deliver(
        *[
            contact(str(client_id), day_offset)
            for client_id in range(50)
            for day_offset in range(0, 360, 9)
        ]
    )
    run_until_caught_up(*job)
    deployments.deliver(contact("7", 100))
    (state_operator,) = run_until_caught_up(*job).lastProgress.stateOperators
    assert state_operator.numRowsUpdated <= 2 and state_operator.numRowsTotal > 500


def test_out_of_order_files_do_not_drop_events(spark, events, job_dir):
    for day_offset in (20, 21, 5, 20):
        events.deliver(make_event(day_offset, on=day_offset))
        run_until_caught_up(daily_outcomes.start, events.stream, job_dir)
    daily_counts_df = daily_outcomes.read_daily_counts(spark, job_dir).select(
        "event_date", "events"
    )
    assert collect_sorted_rows(daily_counts_df) == [
        (day(5), 1),
        (day(20), 1),
        (day(21), 1),
    ]


@pytest.mark.parametrize("last_write", [5, 6])
def test_redeliveries_are_deduplicated_despite_future_dated_event(
    spark, events, job_dir, last_write
):
    job = (daily_outcomes.start, events.stream, job_dir)
    events.deliver(
        make_event(1),
        make_event(1),
        make_event(2, on=90, received_time=utc_timestamp(0)),
        make_event(3, event_time=None),
    )
    run_until_caught_up(*job)
    at_cutoff = utc_timestamp(7)
    after_cutoff = utc_timestamp(7, hours=12.01)
    events.deliver(
        *[make_event(event_id, received_time=at_cutoff) for event_id in (1, 4)],
        make_event(5, received_time=after_cutoff),
    )
    crash_and_restart(*job, last_write=last_write)
    events.deliver(make_event(6, kind=None, on=60, revenue=2.5))
    run_until_caught_up(*job)
    events.deliver(make_event(2, on=90))
    run_until_caught_up(*job)

    assert collect_sorted_rows(daily_outcomes.read_daily_counts(spark, job_dir)) == [
        (day(0), "response", 2, 0.0),
        (day(60), None, 1, 2.5),
        (day(90), "response", 1, 0.0),
    ]
    rejected_df = daily_outcomes.read_rejected_events(spark, job_dir).select(
        "event_id", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [(3, "no_event_time"), (5, "too_late")]


@pytest.mark.parametrize("last_write", [5, 6, 7])
def test_outcomes_and_contacts_match_in_either_arrival_order(
    spark, deployments, events, job_dir, last_write
):
    job = (outcome_match.start, deployments.stream, events.stream, job_dir)

    def collect_days_to_outcome():
        return collect_sorted_rows(
            outcome_match.read_matches(spark, job_dir).select(
                "event_id", "days_to_outcome"
            )
        )

    deployments.deliver(contact("a", 30))
    events.deliver(
        make_event(1, "b-0", on=3), make_event(2, "a-30", on=30), make_event(3, None)
    )
    run_until_caught_up(*job)
    assert collect_days_to_outcome() == [(1, None), (2, 0), (3, None)]
    deployments.deliver(contact("b", 0), contact("a", 30), contact(tactic_id=None))
    events.deliver(
        make_event(2, "a-30", on=30),
        make_event(4, "a-30", on=60),
        make_event(5, "a-30", on=61),
    )
    crash_and_restart(*job, last_write=last_write)
    assert collect_days_to_outcome() == [(1, 3), (2, 0), (3, None), (4, 30), (5, None)]


def test_late_older_partition_does_not_overwrite_offer_state(spark, tmp_path, job_dir):
    offers = Inbox(spark, tmp_path, "offer_partitions")
    job = (offer_state.start, offers.stream, job_dir)
    offers.deliver(make_offer("a", 5, "ACCEPTED"), make_offer("a", 5, None))
    run_until_caught_up(*job)
    offers.deliver(make_offer("a", 2, "PRESENTED"), make_offer(None, 2))
    crash_and_restart(*job)
    assert collect_sorted_rows(
        offer_state.read_state(spark, job_dir).drop("feed", "offr_id")
    ) == [
        ("a", day(2), day(5), "ACCEPTED", True),
        (None, day(2), day(2), "ELIGIBLE", False),
    ]


@pytest.mark.parametrize("last_write", [3, 4])
def test_alerts_store_one_count_per_client_day_and_update_it_after_restart(
    spark, deployments, job_dir, last_write
):
    job = (frequency_alerts.start, deployments.stream, job_dir, YEAR)
    deployments.deliver(
        *[contact("a", day_offset) for day_offset in (10, 40, 40, 70, 200, 300)]
    )
    (state_operator,) = run_until_caught_up(*job).lastProgress.stateOperators
    assert state_operator.numRowsTotal == 5
    deployments.deliver(contact("a", 40))
    crash_and_restart(*job, last_write=last_write)
    deployments.deliver(contact("a", 70))
    run_until_caught_up(*job)
    assert collect_sorted_rows(frequency_alerts.read_alerts(spark, job_dir)) == [
        ("a", day(40), 3, 4),
        ("a", day(70), 2, 5),
    ]


def test_contacts_without_outcomes_are_excluded_from_join(
    spark, deployments, events, job_dir
):
    num_contacts = 5_000
    deployments.deliver(*[contact(str(i)) for i in range(num_contacts)])
    events.deliver(make_event(1, "7-0", on=2))
    with shuffled_rows(spark) as shuffle_counts:
        run_until_caught_up(
            outcome_match.start, deployments.stream, events.stream, job_dir
        )
    assert collect_sorted_rows(
        outcome_match.read_matches(spark, job_dir).select(
            "tactic_id", "days_to_outcome"
        )
    ) == [("7-0", 2)]
    assert sum(shuffle_counts) < 3.1 * num_contacts
