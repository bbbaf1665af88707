"""Scale the number of tasks with the input size to keep the data per task bounded.

Spark splits scans and coalesces shuffle partitions by compressed size. A contact compresses to a few bytes, so by
default a task gets millions of them, and its sorts and hash tables no longer fit in memory.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from touchtally.session import overridden
from touchtally.storage.workspace import materialize

# Target input per post-shuffle task, in bytes on disk and in rows.
INPUT_BYTES_PER_TASK = 4 << 20
ROWS_PER_TASK = 500_000
MIN_TASKS = 8
MAX_TASKS = 32_768

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
# Upper limits on split size, shuffle partition size and file open cost for jobs that write their results.
_BYTE_LIMITS = {
    _SPLIT_BYTES: 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _unbuffered_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def _get_exceeded_limits(spark: SparkSession) -> dict[str, int]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        name: limit
        for name, limit in _BYTE_LIMITS.items()
        if parse_bytes(spark.conf.get(name)) > limit
    }


def task_count(rows: DataFrame) -> int:
    """Derive a task count from plan statistics, without a scan. Use the shuffle partition count if size is unknown."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    # Deduplicate with a set, because a plan may scan the same table several times.
    input_bytes = sum(
        {int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())}
    )
    if input_bytes >= 1 << 62:
        return _get_shuffle_partitions(rows)
    num_tasks = min(math.ceil(input_bytes / INPUT_BYTES_PER_TASK), MAX_TASKS)
    return max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism, MIN_TASKS)


def spread(rows: DataFrame, keys: Sequence[str], total_rows: int = 0) -> DataFrame:
    """Repartition by ``keys`` into small partitions, reused by later windows and aggregations that include the keys.

    Memory use scales with row count, so a ``total_rows`` estimate adds partitions when the input compresses well.
    That increase is capped at the shuffle bypass merge threshold, above which each scan task buffers all its rows.
    """
    row_based_tasks = min(
        math.ceil(total_rows / ROWS_PER_TASK), _unbuffered_tasks(rows.sparkSession)
    )
    return rows.repartition(max(task_count(rows), row_based_tasks), *keys)


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Tune scan and shuffle partition sizes for ``inputs``, restoring the session settings on exit."""
    spark = inputs[0].sparkSession
    settings = _get_exceeded_limits(spark)
    num_tasks = max(map(task_count, inputs))
    if (
        num_tasks > _get_shuffle_partitions(inputs[0])
        and spark.conf.get(_INITIAL_PARTITIONS, None) is None
    ):
        settings[_INITIAL_PARTITIONS] = num_tasks
    with overridden(spark, settings):
        yield


@contextmanager
def small_tasks_if_large(*inputs: DataFrame) -> Iterator[bool]:
    """Apply ``small_tasks`` if ``spread`` would exceed the bypass merge threshold, making scans buffer whole splits.

    Yields whether the split size was reduced, which is false if the session's split size is already small.
    """
    spark = inputs[0].sparkSession
    resize = _SPLIT_BYTES in _get_exceeded_limits(spark) and max(
        map(task_count, inputs)
    ) > _unbuffered_tasks(spark)
    with small_tasks(*inputs) if resize else nullcontext():
        yield resize


def sized_to_input(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run under ``small_tasks_if_large``.

    Files are split at execution time, so the result is materialized eagerly if splits were resized, and lazy otherwise.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        inputs = [
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        ]
        with small_tasks_if_large(*inputs) as resized:
            result = operator(*args, **kwargs)
            return materialize(result) if resized else result

    return wrapper
