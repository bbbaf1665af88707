"""Working folders under ``spark.checkpoint.dir``, where data outlives the executor that wrote it."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from touchtally.session import shuffle_files_released
from touchtally.storage.files import ManagedFolder

_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_active_cleanup_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "temporary_copies", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions may fall back to a temporary directory."""
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="touchtally-"))
    return spark_context.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared root."""
    return f"{get_shared_root(spark)}/touchtally/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, defaulting to a new unique directory."""
    return f"{output_dir or make_unique_path(spark, 'output')}/{name}"


def _write_parquet_copy(
    df: DataFrame,
    cleanup_scope: list[ManagedFolder] | None,
    read_by: SparkSession | None = None,
) -> DataFrame:
    spark = df.sparkSession
    folder = ManagedFolder(spark, make_unique_path(spark, "stage"))
    folder.remove_at_exit()
    if cleanup_scope is not None:
        cleanup_scope.append(folder)
    with shuffle_files_released(spark):
        df.write.mode("append").parquet(folder.path)
    materialized_df = (read_by or spark).read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize(df: DataFrame, read_by: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    The copy survives executor loss and gives Spark accurate size statistics, so downstream joins
    broadcast it only if it is below the session's broadcast threshold. It is kept until it is released,
    the enclosing ``temporary_copies`` block exits, or the application ends.
    Pass ``read_by`` to read the copy in a different SparkSession.
    """
    return _write_parquet_copy(df, _active_cleanup_scope.get(), read_by)


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``. The DataFrames must not be read afterwards."""
    for df in materialized_dfs:
        _materialized_folders.pop(df).remove()


@contextmanager
def temporary_copies() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the copies materialized within a ``with`` block or decorated function on exit.

    Yields a variant of ``materialize`` bound to the outer scope, for results that must outlive the block.
    """
    outer_scope = _active_cleanup_scope.get()
    current_scope = []
    token = _active_cleanup_scope.set(current_scope)
    try:
        yield lambda df: _write_parquet_copy(df, outer_scope)
    finally:
        _active_cleanup_scope.reset(token)
        for folder in current_scope:
            folder.remove()
