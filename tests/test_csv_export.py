"""Tests for reading the CSV export. All malformed lines are synthetic test data."""

from itertools import groupby

import pytest

from tests import messy_data
from tests.builders import HEADER, contact, csv_line, make_dataframe, sale, write_csv
from tests.comparison import assert_matches_sql, assert_same_rows
from touchtally.definitions import load_definition
from touchtally.plans.csv_audit import audit_files
from touchtally.sources.csv_export import (
    read_deployments,
    read_lines,
    stream_deployments,
)
from touchtally.sources.tables import read_table
from touchtally.streaming import csv_ingest


@pytest.fixture
def messy_export(spark, tmp_path):
    """Write the messy lines to CSV files and configure Spark to read them in many small splits."""
    for file_name, lines in groupby(
        messy_data.generate_tables()["deployment_lines"],
        key=lambda line: line["file_name"],
    ):
        write_csv(tmp_path / file_name, *[line["line_text"] for line in lines])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield str(tmp_path)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    rows = [
        sale("007", campaign_name="Été, 青 ", channel=" sms", revenue=-0.5),
        contact(None, None),
        contact(),
    ]
    export_dir = write_csv(tmp_path / "export.csv", HEADER, *map(csv_line, rows))
    assert_same_rows(read_deployments(spark, export_dir), make_dataframe(spark, rows))


def test_malformed_value_becomes_null_without_affecting_other_columns(spark, tmp_path):
    malformed = {
        "deployment_date": [
            "2025-02-30",
            "2025-3-04",
            "2025-03-04 ",
            "2025-03-04T00",
            "0000-01-01",
        ],
        "response_flag": ["Y", "1.0", " 1", "2147483648"],
        "revenue": ["1e3", "NaN", "Infinity", "5d", "1,000.00", "-"],
    }
    lines = [
        csv_line(sale() | {column: value})
        for column, values in malformed.items()
        for value in values
    ]
    expected = [
        sale() | {column: None} for column, values in malformed.items() for _ in values
    ]
    assert_same_rows(
        read_deployments(spark, write_csv(tmp_path / "a.csv", HEADER, *lines)),
        make_dataframe(spark, expected),
    )


def test_header_validation_is_opt_in(spark, tmp_path):
    export_dir = write_csv(
        tmp_path / "a.csv", HEADER.replace("client_id", "customer"), csv_line(contact())
    )
    assert read_deployments(spark, export_dir).first().client_id == "a"
    with pytest.raises(Exception, match="header"):
        read_deployments(spark, export_dir, check_header=True).collect()


def test_messy_files_match_sql_definition(spark, messy_export, messy_dir):
    assert_matches_sql(
        read_deployments(spark, messy_export),
        load_definition("delivered_deployments"),
        messy_dir,
    )


def test_line_numbers_are_preserved_across_file_splits(spark, messy_export, messy_dir):
    assert_same_rows(
        read_lines(spark, messy_export),
        read_table(spark, messy_dir, "deployment_lines"),
    )


def test_batch_stream_and_audit_count_tab_only_lines_consistently(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "a.csv",
        " ",
        HEADER,
        csv_line(sale()),
        "\t",
        csv_line(contact()),
    )
    export_dir = write_csv(tmp_path / "in" / "b.csv", "\t", csv_line(sale()))
    csv_ingest.start(
        stream_deployments(spark, export_dir), f"{tmp_path}/job"
    ).awaitTermination()
    assert read_deployments(spark, export_dir).count() == 4
    assert (
        sum(
            row.row_count
            for row in csv_ingest.read_ingest_summary(
                spark, f"{tmp_path}/job"
            ).collect()
        )
        == 4
    )
    assert (
        sum(
            row.data_lines
            for row in audit_files(
                read_lines(spark, export_dir), f"{tmp_path}/bad"
            ).collect()
        )
        == 4
    )
