"""Test that scans feeding hundreds of shuffle partitions use small splits, since they buffer rows in memory."""

import pytest

from tests.comparison import assert_same_rows
from tests.executions import recorded_plans, count_file_scans
from touchtally.catalog import get_named_queries
from touchtally.operators import frequency
from touchtally.scale import sizing
from touchtally.session import overridden
from touchtally.sources.tables import read_table

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
TASKS = 13


@pytest.fixture
def as_if_buffered(monkeypatch):
    """Size every input to ``TASKS`` tasks and set the unbuffered shuffle threshold just below that."""
    monkeypatch.setattr(sizing, "task_count", lambda df: TASKS)
    monkeypatch.setattr(sizing, "_unbuffered_tasks", lambda spark: TASKS - 1)


def _get_plan_and_split_size(df):
    return df._jdf.queryExecution().executedPlan().toString(), df.sparkSession.conf.get(
        MAX_PARTITION_BYTES_KEY
    )


@pytest.fixture
def writes(spark, monkeypatch):
    """Record the physical plan and configured split size of each Parquet write."""
    writer_class = type(spark.range(1).write)
    original_write = writer_class.parquet
    recorded_writes = []

    def record_and_write(self, path):
        recorded_writes.append(_get_plan_and_split_size(self._df))
        original_write(self, path)

    monkeypatch.setattr(writer_class, "parquet", record_and_write)
    return recorded_writes


def _get_split_sizes(writes, num_partitions):
    return {
        split_size
        for plan, split_size in writes
        if f", {num_partitions}), REPARTITION_BY_NUM" in plan
    }


def test_large_table_uses_small_splits_and_publishes_same_rows(
    spark, messy_dir, writes, monkeypatch
):
    query = get_named_queries()["frequency_impact"]
    expected_df = query(spark, messy_dir)
    original_conf = spark.conf.getAll
    monkeypatch.setattr(sizing, "MIN_TASKS", 201)
    actual_df = query(spark, messy_dir)
    assert _get_split_sizes(writes, 201) == {str(8 << 20)}
    assert spark.conf.getAll == original_conf
    assert_same_rows(actual_df, expected_df)
    assert_same_rows(spark.table("frequency_impact"), expected_df)


@pytest.mark.parametrize(
    "name",
    [
        "frequency_impact_by_segment",
        "top_frequencies_raw",
        "optimal_frequency",
        "frequency_backtest",
        "frequency_lift_significance",
        "contacts_above_recommendation",
        "contact_pattern_distribution",
        "over_contact_episodes",
        "contact_gap_response",
        "contact_sequence_fatigue",
        "campaign_conversion_index",
        "campaign_rollup",
        "outcome_reconciliation",
        "rolling_reach",
        "frequency_response_curve",
        "frequency_rate_bootstrap",
        "channel_removal_attribution",
        "response_propensity",
        "extra_contact_uplift",
        "trial_contact_uplift",
        "contact_plan_allocation",
    ],
)
def test_scans_feeding_buffered_shuffles_use_small_splits(
    spark, messy_dir, as_if_buffered, writes, name
):
    original_conf = spark.conf.getAll
    result_df = get_named_queries()[name](spark, messy_dir)
    assert _get_split_sizes([*writes, _get_plan_and_split_size(result_df)], TASKS) == {
        str(8 << 20)
    }
    assert spark.conf.getAll == original_conf


def test_nested_report_is_materialized_once(spark, messy_dir, as_if_buffered, writes):
    frequency.optimal_frequency(deployments=read_table(spark, messy_dir, "deployments"))
    assert len(writes) == 1


def test_report_stays_lazy_when_splits_are_already_small(
    spark, messy_dir, as_if_buffered
):
    with overridden(spark, {MAX_PARTITION_BYTES_KEY: "4m"}):
        report_df = frequency.frequency_impact(
            read_table(spark, messy_dir, "deployments")
        )
        with recorded_plans(spark) as plans:
            report_df.collect()
    assert count_file_scans(plans, "deployments.parquet") == 1
