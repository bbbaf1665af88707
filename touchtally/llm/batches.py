"""Helpers for running NumPy code over Arrow batches in Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from touchtally.scale.shipping import ship_package

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless the session already sets a limit.

    Each batch has several off-heap copies, and Spark's default of 64 MB is no faster here.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Configure the session and apply a function from this package with ``mapInArrow``."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF whose first argument is text. ``func`` receives about ``chunk_bytes`` of text per call."""
    _configure_session(SparkSession.active())

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(byte_lengths(columns[0]), chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # The UDF is deterministic; it is marked otherwise only to stop a downstream filter from evaluating it again.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size, excluding the last item, is below ``limit``."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return [
        slice(start, stop)
        for start, stop in pairwise([*group_starts(chunk_ids).tolist(), len(sizes)])
    ]


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def rebatch_by_key(
    batches: Batches, keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by numeric keys so that no key spans batches. The caller must bound the rows per key."""
    buffered, new_row_count = [], 0
    for batch in batches:
        buffered.append(batch)
        new_row_count += batch.num_rows
        if new_row_count >= min_rows:
            combined = pa.concat_batches(buffered)
            last_group_start = group_starts(
                *(combined[key].to_numpy() for key in keys)
            )[-1]
            buffered, new_row_count = [combined[last_group_start:]], 0
            if last_group_start:
                yield combined[:last_group_start]
    if any(batch.num_rows for batch in buffered):
        yield pa.concat_batches(buffered)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each of the lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, treating null as empty and replacing malformed bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts).to_numpy(False)]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts as one flat array, along with the offsets of each text."""
    texts = as_bytes(texts)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Rebuild a binary array from the output of ``flatten_bytes`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_uint64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys so that the high bits are uniformly distributed."""
    keys = (keys ^ (keys >> 30)) * _HASH_MULTIPLIERS[0]
    return (keys ^ (keys >> 27)) * _HASH_MULTIPLIERS[1]
