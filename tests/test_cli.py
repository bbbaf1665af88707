"""End-to-end CLI tests covering argument parsing, saved results and printed output."""

import pytest

from tests.builders import (
    HEADER,
    contact,
    csv_line,
    day,
    make_event,
    make_dataframe,
    make_offer,
    sale,
    write_csv,
    write_parquet,
)
from tests.comparison import collect_sorted_rows
from touchtally.catalog import get_named_queries
from touchtally.cli import main
from touchtally.models import propensity
from touchtally.models.scorecard import BINOMIAL, Scorecard
from touchtally.streaming import client_segments, csv_ingest


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def export(tmp_path):
    return write_csv(
        tmp_path / "export" / "a.csv", HEADER, csv_line(sale("b", revenue=42.5))
    )


def test_load_upsert_and_merge_update_same_table(spark, run, export, tmp_path):
    table_path = tmp_path / "table"
    source_path = write_parquet(
        tmp_path / "source.parquet", [contact("a"), contact("a")]
    )
    events_path = write_parquet(
        tmp_path / "events.parquet", [make_event(1, "a-0")], "outcome_events"
    )
    assert "duplicate" in run("load", source_path, table_path, tmp_path / "quarantine")
    assert "a.csv" in run("audit", export, tmp_path / "faulty")
    run("upsert", export, table_path, tmp_path / "rejects")
    run("merge-outcomes", events_path, table_path, tmp_path / "unmatched")
    stored_df = spark.read.parquet(str(table_path)).select(
        "client_id", "response_flag", "change_type", "changed"
    )
    assert collect_sorted_rows(stored_df) == [
        ("a", 1, "kept", True),
        ("b", 1, "inserted", False),
    ]


def test_report_commands_print_results(spark, run, export, tmp_path):
    assert "42.50" in run(
        "csv-report", export, tmp_path / "reports", "--end-date", day(0)
    )
    assert "42.5" in run(
        "refresh-trends", export, tmp_path / "trends", "first", "--end-date", day(0)
    )
    make_dataframe(spark, [sale(revenue=42.5)]).createOrReplaceTempView("base")
    assert "42.5" in run("sql-report", "base", "--end-date", day(0))
    write_parquet(
        tmp_path / "feed" / f"effectDate={day(1)}" / "a.parquet",
        [make_offer()],
        "offer_partitions",
    )
    assert "APPEND" in run("check-feeds", tmp_path / "feed", day(1), day(0))


def test_named_query_saves_full_result(spark, run, messy_dir, tmp_path):
    run(
        "query",
        "rolling_reach",
        messy_dir,
        "--end-date",
        "2025-07-01",
        "--save-to",
        tmp_path / "reach",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/reach").select("report_date").distinct().count()
        == 548
    )


def test_small_reports_are_printed_sorted_by_key(run, messy_dir):
    output = run("query", "monthly_trends", messy_dir, "--end-date", "2026-01-20")
    months = [
        line.split("|")[1].strip()
        for line in output.splitlines()
        if line.startswith("|   20")
    ]
    assert months == sorted(months) and months[0] == "2024-07"


def test_help_describes_every_named_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    output = capsys.readouterr().out
    assert all(
        name in output and query.__doc__ in output
        for name, query in get_named_queries().items()
    )


def test_saved_model_scores_scheduled_contacts(spark, run, tmp_path):
    Scorecard(BINOMIAL, intercept=0.0).save(
        spark, f"{tmp_path}/model/{propensity.MODEL_FILE}"
    )
    source_path = write_parquet(
        tmp_path / "source.parquet", [sale("a", 0), contact("a", 9, response_flag=None)]
    )
    run(
        "score",
        tmp_path / "model",
        source_path,
        tmp_path / "scores",
        "--end-date",
        day(5),
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/scores").select("tactic_id", "probability")
    ) == [("a-9", 0.5)]


def test_stream_commands_process_available_input_files(spark, run, export, tmp_path):
    run("stream", "csv-ingest", tmp_path / "ingest", export)
    assert csv_ingest.read_ingested(spark, f"{tmp_path}/ingest").count() == 1
    write_parquet(
        tmp_path / "inbox" / "a.parquet", [sale(), contact("far ahead", 50_000)]
    )
    run("stream", "client-segments", tmp_path / "open", tmp_path / "inbox")
    assert client_segments.read_clients(spark, f"{tmp_path}/open").count() == 2
    run(
        "stream",
        "client-segments",
        tmp_path / "segments",
        tmp_path / "inbox",
        "--end-date",
        day(0),
    )
    assert client_segments.read_clients(spark, f"{tmp_path}/segments").count() == 1
    with pytest.raises(SystemExit, match="outcome_events"):
        run("stream", "outcome-match", tmp_path / "matches", tmp_path / "inbox")
