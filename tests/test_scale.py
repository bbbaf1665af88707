"""Test that skew handling balances tasks without changing results, and that query plans do not regress."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    date_add,
    desc,
    lit,
    spark_partition_id,
    when,
)

from tests.builders import day, make_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.executions import recorded_plans, count_file_scans
from touchtally.catalog import discover_queries
from touchtally.operators import queries as reports
from touchtally.operators import timeline
from touchtally.plans import queries as jobs
from touchtally.scale.bounded import create_local_dataframe
from touchtally.scale.ordering import with_global_position, with_ordered_slices
from touchtally.scale.skew import HeavyKeys, combine_heavy, flag_first, salted_join
from touchtally.scale.vocabulary import Vocabulary

ROWS = 9_000


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a skewed DataFrame in equal thirds: exact duplicates with key 0, null keys, and unique keys."""
    remainder = col("id") % 3
    key = when(remainder == 0, 0).when(remainder == 1, col("id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.range(0, ROWS, 1, 48).select(
        key.alias("key"), (col("id") * remainder).alias("value")
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _max_group_size(df, *group_columns):
    return (
        df.withColumn("task", spark_partition_id())
        .groupBy(*group_columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_only_frequent_keys_are_detected_as_heavy(skewed):
    heavy_keys = HeavyKeys.find(skewed, ["key"])
    assert collect_sorted_rows(
        skewed.filter(heavy_keys.matches()).select("key").distinct()
    ) == [(0,), (None,)]


def test_salts_do_not_depend_on_row_order_within_partition(skewed):
    heavy_keys = HeavyKeys.find(skewed, ["key"])
    reordered_df = skewed.sortWithinPartitions(desc("value"))
    assert_same_rows(
        *[df.withColumn("salt", heavy_keys.salt(df)) for df in (skewed, reordered_df)]
    )


def test_only_heavy_keys_are_preaggregated(skewed):
    assert_same_rows(
        combine_heavy(skewed, ["key"], ["value"]), skewed.groupBy("key").sum("value")
    )
    assert (
        combine_heavy(skewed.union(skewed), ["key"], ["value"]).count()
        == 2 + 2 * ROWS / 3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(200).select(
        (col("id") % 100).alias("key"), col("id").alias("label")
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_balances_partitions(spark, skewed):
    lookup_df = spark.range(100).select(
        col("id").alias("key"), col("id").alias("label")
    )
    assert _max_group_size(skewed.join(lookup_df, "key", "left"), "task") > ROWS / 3
    assert _max_group_size(salted_join(skewed, lookup_df, ["key"]), "task") < ROWS / 4


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, ["key"], "full")


def test_flag_first_marks_exactly_one_row_per_key(skewed):
    flagged_df = flag_first(skewed, ["key"], [desc("value")], "is_first")
    assert_same_rows(flagged_df.drop("is_first"), skewed)
    assert_same_rows(
        flagged_df.filter("is_first").drop("is_first"),
        skewed.groupBy("key").max("value"),
    )


def test_slices_are_small_and_preserve_sort_order(skewed):
    sliced_df = with_ordered_slices(skewed, ["key"], [asc("value")])
    assert _max_group_size(sliced_df, "key", "slice") < ROWS / 20
    values = [
        value
        for _, value in collect_sorted_rows(
            sliced_df.filter("key IS NULL").select("slice", "value")
        )
    ]
    assert values == sorted(values) and len(values) == ROWS / 3


def test_global_positions_are_consecutive_across_range_partitions(skewed):
    ranked_rows = collect_sorted_rows(
        with_global_position(skewed, [desc("value")]).select(
            "position", "value", "positions"
        )
    )
    values = sorted((row.value for row in skewed.collect()), reverse=True)
    assert ranked_rows == [
        (position, value, ROWS) for position, value in enumerate(values, 1)
    ]


def test_vocabulary_encodes_null(spark):
    df = create_local_dataframe(
        spark, [("b",), (None,), ("",), ("b",)], "channel string"
    )
    vocabulary = Vocabulary(df, "channel")
    assert collect_sorted_rows(vocabulary.decode(vocabulary.encode(df))) == [
        (0, ""),
        (1, "b"),
        (1, "b"),
        (2, None),
    ]


@pytest.mark.parametrize(
    "operator", [timeline.contact_frequency, timeline.frequency_tallies]
)
def test_skewed_client_is_split_across_partitions(spark, skewed, operator):
    columns = {
        "client_id": col("key").cast("string"),
        "deployment_date": date_add(lit(day(0)), (col("value") % 499).cast("int")),
    }
    deployments_df = make_dataframe(spark, []).unionByName(
        skewed.withColumns(columns), allowMissingColumns=True
    )
    assert (
        _max_group_size(
            operator(deployments_df).filter(col(timeline.FREQUENCY) >= 0), "task"
        )
        < ROWS / 6
    )


def _explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_reports_avoid_cross_joins_global_windows_and_python_udfs(
    spark, messy_dir, capsys
):
    for name, query in discover_queries(reports).items():
        plan = _explain_plan(query(spark, messy_dir), capsys)
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan), name
        assert not re.search(
            r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
        ), name


def test_scan_uses_date_filter_pushdown_and_column_pruning(spark, messy_dir, capsys):
    plan = _explain_plan(reports.contact_pattern_distribution(spark, messy_dir), capsys)
    assert "GreaterThanOrEqual(deployment_date,2024-07-20)" in plan
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<client_id:string,deployment_date:date>"
    ]


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (reports.client_engagement, 1),
        (reports.contact_frequency, 1),
        (reports.over_contact_episodes, 1),
        (reports.frequency_cap_suppression, 2),
        (reports.frequency_impact, 2),
        (reports.conversion_attribution, 2),
        (reports.conversion_paths, 2),
        (reports.campaign_rollup, 3),
    ],
)
def test_client_partitioning_is_reused(spark, messy_dir, capsys, query, shuffles):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", _explain_plan(query(spark, messy_dir), capsys)
            )
        )
        == shuffles
    )


@pytest.mark.parametrize("query", [reports.contact_frequency, jobs.sql_report_job])
def test_core_reports_scan_base_table_three_times_despite_skewed_days(
    spark, messy_dir, as_if_large, query
):
    with recorded_plans(spark) as plans:
        query(spark, messy_dir).collect()
    assert count_file_scans(plans, "deployments.parquet") == 3
    assert sum(") Sample" in plan for plan in plans) <= 1


def test_skewed_client_filter_is_pushed_down(spark, messy_dir, as_if_large):
    with recorded_plans(spark) as plans:
        reports.contact_frequency(spark, messy_dir)
    assert any(
        re.search(r"PushedFilters: .*In\(client_id, .*house", plan) for plan in plans
    )


def test_duplicate_check_does_not_shuffle_full_rows(
    spark, messy_dir, as_if_large, capsys
):
    column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]",
        _explain_plan(reports.dq_duplicate_tactics(spark, messy_dir), capsys),
    )
    assert 0 < max(map(int, column_counts)) <= 5
