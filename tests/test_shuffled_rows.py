"""Test that jobs shuffle only the rows and columns they need, rather than whole tables."""

import pytest

from tests.builders import (
    contact,
    csv_line,
    make_event,
    make_file_line_rows,
    sale,
    write_tables,
)
from tests.executions import shuffled_rows
from touchtally.catalog import get_named_queries

ROWS = 5_000


@pytest.fixture
def quiet_dir(tmp_path):
    """Write a dataset of many contacts where one is redelivered and another has a late-arriving outcome."""
    return write_tables(
        tmp_path,
        deployments=[contact(str(i)) for i in range(ROWS)],
        deployment_lines=make_file_line_rows("1.csv", csv_line(sale("1"))),
        outcome_events=[make_event(1, "2-0")],
    )


def test_validation_shuffles_ids_once_and_full_rows_only_for_duplicates(
    spark, quiet_dir
):
    with shuffled_rows(spark) as row_counts:
        assert (
            get_named_queries()["validated_load"](spark, quiet_dir).first().row_count
            == ROWS
        )
    assert ROWS <= sum(row_counts) < 1.1 * ROWS


def test_merge_shuffles_only_rows_with_outcomes(spark, quiet_dir):
    with shuffled_rows(spark) as row_counts:
        merged_df = get_named_queries()["late_outcome_merge"](spark, quiet_dir)
    assert (merged_df.count(), merged_df.filter("changed").count()) == (ROWS, 1)
    assert 0 < sum(row_counts) < ROWS / 10


def test_upsert_shuffles_only_incoming_rows(spark, quiet_dir):
    with shuffled_rows(spark) as row_counts:
        upserted_df = get_named_queries()["csv_delivery_upsert"](spark, quiet_dir)
    assert (
        upserted_df.count(),
        upserted_df.filter("change_type = 'replaced'").count(),
    ) == (ROWS, 1)
    assert 0 < sum(row_counts) < ROWS / 10
