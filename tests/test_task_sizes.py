"""Tests that shuffle partition counts scale with the input so that task size stays bounded."""

import re

import pytest

from tests.builders import contact, write_tables
from tests.executions import recorded_plans
from touchtally.catalog import get_named_queries
from touchtally.scale import sizing
from touchtally.scale.skew import HeavyKeys

TASKS = 101


@pytest.fixture
def large_dir(tmp_path, monkeypatch):
    """Return a data directory whose deployments need ``TASKS`` tasks based on file size."""
    data_dir = write_tables(
        tmp_path, deployments=[contact(str(i % 50), i % 300) for i in range(900)]
    )
    monkeypatch.setattr(
        sizing,
        "INPUT_BYTES_PER_TASK",
        (tmp_path / "deployments.parquet").stat().st_size // TASKS,
    )
    return data_dir


@pytest.fixture
def compact_dir(tmp_path, monkeypatch, as_if_large):
    """Return a data directory whose deployments are small on disk but need ``TASKS`` tasks based on row count."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 9)
    return write_tables(
        tmp_path, deployments=[contact(str(i % 50), i % 300) for i in range(9 * TASKS)]
    )


@pytest.mark.parametrize(
    "name, key",
    [
        ("campaign_rollup", "client_id"),
        ("contacts_above_recommendation", "client_id"),
        ("over_contact_episodes", "client_id"),
        ("contact_pattern_distribution", "client_id"),
        ("frequency_effect_adjusted", "client_id"),
        ("campaign_audience_overlap", "client_id"),
        ("frequency_impact", "client_id"),
        ("outcome_reconciliation", "tactic_id"),
    ],
)
def test_shuffle_partitions_scale_with_input_size(spark, large_dir, name, key):
    with recorded_plans(spark) as plans:
        get_named_queries()[name](spark, large_dir).collect()
    partition_counts = re.findall(
        rf"hashpartitioning\({key}#[^)]*, (\d+)\)", "".join(plans)
    )
    assert max(map(int, partition_counts)) >= TASKS


@pytest.mark.parametrize(
    "name, key",
    [
        ("executive_summary", "tactic_id"),
        ("client_value_forecast", "client_id"),
    ],
)
def test_materialized_query_scales_shuffle_partitions_and_restores_conf(
    spark, large_dir, monkeypatch, name, key
):
    writer_cls = type(spark.range(1).write)
    original_write = writer_cls.parquet
    plans = []
    conf_before = spark.conf.getAll

    def record_plan_and_write(self, path):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        original_write(self, path)

    monkeypatch.setattr(writer_cls, "parquet", record_plan_and_write)
    get_named_queries()[name](spark, large_dir)
    partition_counts = re.findall(
        rf"hashpartitioning\([^)]*{key}#[^)]*, (\d+)\)", "".join(plans)
    )
    assert min(map(int, partition_counts), default=0) >= TASKS
    assert spark.conf.getAll == conf_before


def test_sampling_unique_keys_estimates_row_count_and_finds_no_skew(spark):
    heavy_keys = HeavyKeys.find(spark.range(5_000_000), ["id"])
    assert not heavy_keys
    assert heavy_keys.total_rows == pytest.approx(5_000_000, rel=0.1)


def test_row_based_partition_count_is_capped_to_avoid_shuffle_buffering(spark):
    assert (
        sizing.spread(
            spark.range(10), ["id"], 1_000 * sizing.ROWS_PER_TASK
        ).rdd.getNumPartitions()
        == 200
    )


@pytest.mark.parametrize(
    "name, key",
    [
        ("contact_pattern_distribution", "client_id"),
        ("campaign_rollup", "client_id"),
        ("outcome_reconciliation", "tactic_id"),
        ("frequency_effect_adjusted", "client_id"),
        ("campaign_audience_overlap", "client_id"),
        ("frequency_impact", "client_id"),
    ],
)
def test_shuffle_partitions_scale_with_row_count_for_compact_input(
    spark, compact_dir, name, key
):
    with recorded_plans(spark) as plans:
        get_named_queries()[name](spark, compact_dir).collect()
    partition_counts = re.findall(
        rf"hashpartitioning\({key}#[^)]*, (\d+)\)", "".join(plans)
    )
    assert max(map(int, partition_counts)) == TASKS


@pytest.mark.parametrize(
    "name", ["frequency_effect_adjusted", "campaign_audience_overlap"]
)
def test_join_with_large_campaign_table_scales_shuffle_partitions(
    spark, large_dir, as_if_large, monkeypatch, name
):
    writer_cls = type(spark.range(1).write)
    original_write = writer_cls.parquet
    plans = []
    conf_before = spark.conf.getAll

    def record_plan_and_write(self, path):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        original_write(self, path)

    monkeypatch.setattr(writer_cls, "parquet", record_plan_and_write)
    get_named_queries()[name](spark, large_dir)
    join_plans = "".join(plan for plan in plans if "SortMergeJoin" in plan)
    partition_counts = re.findall(
        r"hashpartitioning\(campaign_id#[^)]*, (\d+)\)", join_plans
    )
    assert min(map(int, partition_counts), default=0) >= TASKS
    assert spark.conf.getAll == conf_before
