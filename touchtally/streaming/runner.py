"""Shared helpers for streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from touchtally.session import enable_rocksdb_state_store
from touchtally.storage.workspace import temporary_copies

DEDUPLICATION_SALTS = 64


def start_job(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``process_batch`` must be idempotent, as micro-batches can be replayed."""
    enable_rocksdb_state_store(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(
        temporary_copies()(process_batch)
    ).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Streaming deduplication has no map-side combine, so a salted first pass spreads each key's
    duplicates across tasks. The final pass then receives at most one row per key and salt.
    """
    salted_stream = stream.withColumn(
        "_salt", spark_partition_id() % DEDUPLICATION_SALTS
    )
    return (
        salted_stream.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )
