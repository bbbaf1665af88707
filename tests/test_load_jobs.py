"""Tests for the load, merge and refresh jobs: stored output, untouched partitions and idempotency."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    HEADER,
    contact,
    csv_line,
    day,
    make_event,
    make_file_line_rows,
    make_dataframe,
    sale,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.stops import list_data_files, stopped_after_write
from touchtally.plans import client_totals
from touchtally.plans.csv_audit import audit_files
from touchtally.plans.delivery_upsert import upsert_deliveries
from touchtally.plans.deployment_store import DeploymentStore
from touchtally.plans.load_to_report import load_to_report
from touchtally.plans.outcome_merge import merge_outcomes
from touchtally.plans.trends_refresh import read_trends, refresh_trends
from touchtally.plans.validated_load import load_validated
from touchtally.schema import DEPLOYMENTS

JANUARY, FEBRUARY, MARCH = 0, 35, 65


@pytest.fixture
def store(spark, tmp_path):
    return DeploymentStore(spark, str(tmp_path / "deployments"))


@pytest.fixture
def aside(tmp_path):
    return str(tmp_path / "aside")


def test_audit_quarantines_malformed_lines_unchanged(spark, aside):
    # Two synthetic malformed lines.
    bad_value_line = csv_line(contact(response_flag="yes"))
    truncated_line = "t9,a, spring"
    lines = make_file_line_rows(
        "f.csv", " ", HEADER.upper(), csv_line(sale()), bad_value_line, truncated_line
    )
    assert collect_sorted_rows(
        audit_files(make_dataframe(spark, lines, "deployment_lines"), aside)
    ) == [("f.csv", True, 1, 3, 1, 1, 1)]
    assert collect_sorted_rows(spark.read.parquet(aside)) == [
        ("f.csv", 4, bad_value_line, "bad_value"),
        ("f.csv", 5, truncated_line, "wrong_width"),
    ]


def test_load_routes_each_row_to_table_or_quarantine(spark, store, aside):
    with stopped_after_write(1):
        load_validated(make_dataframe(spark, [contact("gone", MARCH)]), store, aside)
    rejected = [contact(), contact(on=None), contact(response_flag=2), sale(after=-1)]
    counts = load_validated(make_dataframe(spark, [sale(), *rejected]), store, aside)
    statuses = ["bad_flag", "bad_outcome_date", "duplicate", "loaded", "missing_key"]
    assert collect_sorted_rows(counts.select("status", "row_count")) == [
        (status, 1) for status in statuses
    ]
    assert_same_rows(
        spark.read.parquet(store.path).drop("year_month"),
        make_dataframe(spark, [sale()]),
    )
    assert_same_rows(
        spark.read.parquet(aside).drop("status"), make_dataframe(spark, rejected)
    )


@pytest.mark.parametrize("last_write", [5, 6, 7])
def test_upsert_moves_row_between_partitions_after_interrupted_run(
    spark, store, aside, last_write
):
    untouched = contact("c", MARCH)
    moved = sale("a", FEBRUARY, tactic_id="a-0")
    inserted = contact("new", None)
    store.replace(
        make_dataframe(spark, [contact("a", JANUARY), contact("a", JANUARY), untouched])
    )
    march_files = list_data_files(Path(store.path, "year_month=2025-03"))
    delivery_rows = make_file_line_rows("2.csv", HEADER, csv_line(moved))
    delivery_rows += make_file_line_rows(
        "1.csv", csv_line(inserted), csv_line(contact(tactic_id=None)), csv_line(sale())
    )
    lines = make_dataframe(spark, delivery_rows, "deployment_lines")

    with stopped_after_write(last_write):
        upsert_deliveries(store, lines, aside)
    upsert_deliveries(store, lines, aside)
    assert_same_rows(
        store.read().select(*DEPLOYMENTS.names),
        make_dataframe(spark, [untouched, moved, inserted]),
    )
    assert march_files <= list_data_files(Path(store.path))
    rejected = spark.read.parquet(aside).drop("line_text")
    assert collect_sorted_rows(rejected) == [
        ("1.csv", 2, "missing_tactic_id"),
        ("2.csv", 1, "bad_value"),
    ]


@pytest.mark.parametrize("last_write", [2, 7, 11])
def test_repeated_outcome_merge_rewrites_no_files(spark, store, aside, last_write):
    store.replace(make_dataframe(spark, [contact("a", JANUARY), contact("c", MARCH)]))
    event_rows = [
        make_event(1, on=2),
        make_event(3, kind="conversion", on=2, revenue=9.5),
        make_event(4, "stranger"),
    ]
    events = make_dataframe(
        spark,
        [*event_rows, make_event(2, kind="conversion", on=1, revenue=1.0)],
        "outcome_events",
    )
    with stopped_after_write(last_write):
        merge_outcomes(store, events, aside)
    merge_outcomes(store, events, aside)
    files_before_rerun = list_data_files(Path(store.path))
    merge_outcomes(store, events, aside)

    assert list_data_files(Path(store.path)) == files_before_rerun
    expected = make_dataframe(
        spark, [sale("a", JANUARY, revenue=9.5, after=2), contact("c", MARCH)]
    )
    assert_same_rows(store.read().select(*DEPLOYMENTS.names), expected)
    assert collect_sorted_rows(spark.read.parquet(aside).select("event_id")) == [(4,)]


@pytest.mark.parametrize("order", ["abca", "cba"])
def test_incremental_merge_is_independent_of_batch_order(spark, store, aside, order):
    def make_conversion(event_id, client, revenue, on=0):
        return make_event(event_id, f"{client}-0", "conversion", on, revenue=revenue)

    batches = {
        "a": [
            make_conversion(1, "up", 50.0),
            make_conversion(2, "unstated", 60.0),
            make_conversion(3, "back", 1.0, on=4),
        ],
        "b": [
            make_conversion(4, "up", 70.0),
            make_conversion(5, "unstated", None, on=2),
        ],
        "c": [make_conversion(6, "back", 100.0), make_event(7, "up-0", on=1)],
    }
    store.replace(make_dataframe(spark, [sale("up"), sale("unstated"), sale("back")]))
    for batch_id in order:
        merge_outcomes(
            store, make_dataframe(spark, batches[batch_id], "outcome_events"), aside
        )
    assert collect_sorted_rows(
        store.read().select(
            "client_id", "response_date", "conversion_date", "revenue", "changed"
        )
    ) == [
        ("back", day(0), day(0), 100.0, False),
        ("unstated", day(0), day(2), 100.0, True),
        ("up", day(1), day(0), 70.0, True),
    ]


def test_late_arriving_file_does_not_overwrite_newer_rows(spark, store, aside):
    store.replace(make_dataframe(spark, [contact("a", None, tactic_id="a-0")]))
    for file_name, rows in [
        ("2.csv", [sale("a"), sale("b")]),
        ("1.csv", map(contact, "abc")),
        ("2.csv", [sale("b")] * 2),
    ]:
        upsert_deliveries(
            store,
            make_dataframe(
                spark,
                make_file_line_rows(file_name, *map(csv_line, rows)),
                "deployment_lines",
            ),
            aside,
        )
    stored = store.read().select("client_id", "revenue", "change_type")
    assert collect_sorted_rows(stored) == [
        ("a", 100.0, "replaced"),
        ("b", 100.0, "inserted"),
        ("c", None, "inserted"),
    ]


@pytest.mark.parametrize("last_write", [7, 18, 26])
def test_load_to_report_pipeline_recovers_from_interrupted_run(
    spark, tmp_path, last_write
):
    inputs = [
        make_dataframe(spark, [contact("a"), contact("a"), contact(None)]),
        make_dataframe(
            spark,
            make_file_line_rows("1.csv", HEADER, csv_line(sale("b"))),
            "deployment_lines",
        ),
        make_dataframe(
            spark,
            [make_event(1, kind="conversion", revenue=5.0), make_event(2, "stranger")],
            "outcome_events",
        ),
    ]
    with stopped_after_write(last_write):
        load_to_report(*inputs, str(tmp_path), day(9))
    totals = load_to_report(*inputs, str(tmp_path), day(9)).select(
        "stage", "row_count", "total_revenue"
    )
    assert collect_sorted_rows(totals) == [
        ("clean", 2, 105.0),
        ("given", 3, 0.0),
        ("merged", 4, 110.0),
        ("upserted", 4, 100.0),
    ]
    reject_dirs = ("rejected_lines", "unmatched_events", "quarantine")
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in reject_dirs
    ] == [1, 1, 2]
    assert (
        spark.read.parquet(f"{tmp_path}/reports/executive_summary")
        .first()
        .total_revenue
        == 105.0
    )
    assert spark.table("client_engagement").count() == 2


def test_refresh_rewrites_only_affected_partitions_and_counts_each_delivery_once(
    spark, tmp_path
):
    refresh_trends(
        str(tmp_path),
        make_dataframe(spark, [contact("a", JANUARY), contact("a", FEBRUARY)]),
        "first",
    )
    january_files = list_data_files(tmp_path / "trends" / "year_month=2025-01")
    late_delivery = make_dataframe(spark, [sale("a", FEBRUARY), contact("b", MARCH)])
    with stopped_after_write(1):
        refresh_trends(str(tmp_path), late_delivery, "second")
    refresh_trends(str(tmp_path), late_delivery, "second")

    assert january_files <= list_data_files(tmp_path)
    trends = read_trends(spark, str(tmp_path)).select(
        "year_month", "deployments", "unique_clients", "last_delivery"
    )
    assert collect_sorted_rows(trends) == [
        ("2025-01", 1, 1, "first"),
        ("2025-02", 2, 1, "second"),
        ("2025-03", 1, 1, "second"),
    ]


def test_roll_forward_is_idempotent_and_matches_full_recompute(spark, tmp_path):
    old_end = date(2026, 7, 1)
    new_end = date(2026, 8, 1)
    rows = [
        contact("left", 0),
        contact("same", 99),
        contact("less", 0),
        sale("less", 99),
        contact("new", 570),
    ]
    deployments = make_dataframe(spark, rows)
    table = client_totals.get_totals_table(spark, str(tmp_path))
    client_totals.initialise_totals(table, deployments, old_end)
    for _ in range(2):
        changes = client_totals.roll_forward(table, deployments, new_end).select(
            "client_id", "change_type"
        )
        assert dict(collect_sorted_rows(changes)) == {
            "left": "deleted",
            "less": "updated",
            "new": "inserted",
            "same": "unchanged",
        }
        assert_same_rows(
            table.read(), client_totals.compute_window_totals(deployments, new_end)
        )
