"""Tests for table consistency after interrupted writes and for intermediate data in shared storage."""

from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.comparison import collect_sorted_rows
from tests.executions import recorded_plans
from tests.stops import list_data_files
from touchtally.catalog import get_named_queries
from touchtally.scale.bounded import create_local_dataframe
from touchtally.storage import files, sinks, workspace
from touchtally.storage.batch_log import BatchLog
from touchtally.storage.keyed_table import KeyedTable
from touchtally.storage.monthly_table import MonthlyTable

MONTHLY_SCHEMA = StructType().add("value", "integer").add("year_month", "string")
KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def monthly(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "table"), MONTHLY_SCHEMA)
    table.replace(
        create_local_dataframe(
            spark, [(1, "2025-01"), (2, "2025-02"), (3, None)], MONTHLY_SCHEMA
        )
    )
    return table


def _times_ten(df):
    return df.withColumn("value", col("value") * 10)


def test_rewrite_affects_only_given_partitions_and_can_empty_one(monthly):
    january_files = list_data_files(Path(monthly.path, "year_month=2025-01"))
    monthly.rewrite(["2025-02", None], _times_ten(monthly.read([None])))
    assert collect_sorted_rows(monthly.read()) == [(1, "2025-01"), (30, None)]
    assert january_files <= list_data_files(Path(monthly.path)) and not list_data_files(
        Path(monthly.path, "_staging")
    )


def test_recover_restores_partition_after_interrupted_rewrite(spark, monthly):
    def truncate_february_and_fail(*_):
        sinks.overwrite_folder(
            create_local_dataframe(spark, [], "value int"),
            f"{monthly.path}/year_month=2025-02",
        )
        raise RuntimeError

    with patch.object(
        sinks, "replace_partitions", truncate_february_and_fail
    ), pytest.raises(RuntimeError):
        monthly.rewrite(["2025-02"], _times_ten(monthly.read(["2025-02"])))
    reopened = MonthlyTable(spark, monthly.path, MONTHLY_SCHEMA)
    reopened.recover()
    assert collect_sorted_rows(reopened.read()) == [
        (1, "2025-01"),
        (3, None),
        (20, "2025-02"),
    ]


def test_recover_ignores_truncated_rewrite_manifest(spark, monthly):
    # Simulate an interrupted write with truncated JSON.
    files.write_text(spark, f"{monthly.path}/_pending_rewrite.json", '{"staged": "/no')
    monthly.recover()
    assert monthly.read().count() == 3


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_after=2),
        {},
    )
    batches = [
        {"a": 1, None: 1},
        {"a": 2, "b": 2},
        {"a": None, None: 3},
        {"b": None},
        {"a": 5},
    ]
    for version, changes in enumerate(batches):
        table.upsert(
            create_local_dataframe(spark, changes.items(), KEY_VALUE_SCHEMA),
            version,
            deleted=col("value").isNull(),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert sorted(collect_sorted_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert files.list_subfolders(spark, str(tmp_path)) == [
        "0000000002-full",
        "0000000003-changes",
        "0000000004-full",
    ]


def test_uncommitted_upsert_is_invisible_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for version in (0, 1):
        table.upsert(
            create_local_dataframe(spark, [("a", version)], KEY_VALUE_SCHEMA), version
        )
    (tmp_path / "0000000001-changes" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [("a", 0)]
    table.upsert(create_local_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="at version 1"):
        table.upsert(table.read(), 0)


def test_upsert_is_visible_when_success_markers_are_disabled(spark, tmp_path):
    no_marker_session = spark.newSession()
    no_marker_session.conf.set(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    KeyedTable(no_marker_session, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(
        no_marker_session.sql("SELECT 'a' AS key, 1 AS value"), 0
    )
    assert collect_sorted_rows(
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).read()
    ) == [("a", 1)]


def test_folders_from_previous_runs_are_never_deleted(spark, tmp_path):
    for version in range(3):
        table = KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_after=1
        )
        table.upsert(
            create_local_dataframe(spark, [("a", version)], KEY_VALUE_SCHEMA), version
        )
    assert len(files.list_subfolders(spark, str(tmp_path))) == 3
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))


def test_batch_log_auto_compacts_and_looks_up_only_requested_keys(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key", fan_in=2)
    for batch_id in (0, 1, 2, 3, 3, 4):
        log.append(
            create_local_dataframe(
                spark, [(key, batch_id) for key in (None, "a", "b")], KEY_VALUE_SCHEMA
            ),
            batch_id,
        )
    assert files.list_subfolders(spark, str(tmp_path)) == [
        "0000000003-from-0000000000",
        "0000000004-from-0000000004",
    ]
    assert (log.read().count(), log.next_batch_id()) == (15, 5)
    with recorded_plans(spark) as plans:
        matched_rows = collect_sorted_rows(
            log.lookup(
                create_local_dataframe(spark, [("a", 9), (None, 9)], KEY_VALUE_SCHEMA),
                4,
            )
        )
    assert matched_rows == [
        (key, batch_id) for key in ("a", None) for batch_id in range(4)
    ]
    assert (
        "PushedFilters: [In(_bucket" in plans[0] and "hashpartitioning" not in plans[0]
    )


@pytest.mark.parametrize(
    "name", ["contact_plan_allocation", "next_best_campaign", "load_to_report_job"]
)
def test_materialized_job_cleans_up_staging_dirs(spark, messy_dir, name):
    def list_staging_dirs():
        return set(
            Path(workspace.get_shared_root(spark).removeprefix("file:")).glob(
                "touchtally/stage-*"
            )
        )

    dirs_before = list_staging_dirs()
    assert get_named_queries()[name](spark, messy_dir).count() > 0
    assert list_staging_dirs() == dirs_before


def test_materialize_writes_under_shared_root(spark):
    materialized_df = workspace.materialize(spark.range(10))
    root = workspace.get_shared_root(spark).removeprefix("file:")
    assert materialized_df.count() == 10 and all(
        root in path for path in materialized_df.inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = MagicMock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert workspace.get_shared_root(cluster_session) == "hdfs:///shared"
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(cluster_session)
