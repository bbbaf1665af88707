"""Exact substring deduplication using a distributed suffix array and its longest-previous-factor array.

A *window* is the first ``min_bytes`` of a suffix. Equal windows have the same *minimizer*, the seed
(short substring) with the smallest hash, so the suffix array can be partitioned into one bucket per minimizer
without losing matches. Adjacent windows usually share a minimizer and are shuffled together as one *piece*.

1. Split texts into pieces and count identical pieces by digest, so duplicates cannot cause task skew.
2. Shuffle bytes only for candidate pieces. A piece that is alone in its bucket cannot match another piece.
3. Sort the suffixes in each bucket and find earlier matches from the longest previous factors.
4. Re-split the pieces of oversized buckets with longer seeds, up to the window length.

Each step reports the windows it has *cleared* (marked to keep); all others are duplicates.
"""

import hashlib
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from touchtally.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    as_bytes,
    byte_lengths,
    flatten_bytes,
    group_starts,
    map_batches,
    concat_ranges,
    chunk_slices,
    make_text_udf,
    rebatch_by_key,
)
from touchtally.llm.documents import ROW_KEY_TYPE, document_row_key, text_or_empty
from touchtally.llm.suffix_array import longest_previous_factors, sort_suffixes
from touchtally.scale.skew import salted_join
from touchtally.storage.workspace import materialize, release, temporary_copies

CHUNK_BYTES = 1 << 17
WINDOWS_PER_SORT = 8192

_PIECES_SCHEMA = f"""row {ROW_KEY_TYPE}, base int, copies bigint, start int, windows int,
    bucket bigint, digest binary, recurring boolean"""
_RANGES_SCHEMA = f"row {ROW_KEY_TYPE}, start int, stop int"
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_LOW_32_MASK = np.uint64(0xFFFF_FFFF)


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a range from length 1 to ``width`` by merging it with a shifted copy."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def _minimizers(
    data: np.ndarray, min_bytes: int, seed_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed hash at each position and the position of each window's leftmost minimizer."""
    hashes = data.astype(np.uint64)
    for shift in _doubling_shifts(seed_bytes):
        hashes = (
            hashes[:-shift] * np.uint64(pow(int(GOLDEN_RATIO_64), shift, 1 << 64))
            + hashes[shift:]
        )
    min_keys = (hashes * GOLDEN_RATIO_64) & ~_LOW_32_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    for shift in _doubling_shifts(min_bytes - seed_bytes + 1):
        min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
    return hashes.view(np.int64), (min_keys & _LOW_32_MASK).view(np.int64)


def _split_into_pieces(
    texts: pa.RecordBatch, min_bytes: int, seed_bytes: int
) -> pa.RecordBatch:
    data, bounds = flatten_bytes(texts["bytes"])
    hashes, minimizer_pos = _minimizers(data, min_bytes, seed_bytes)
    buckets = hashes[minimizer_pos]
    ends = bounds[1:] - min_bytes + 1
    split_points = np.unique(np.concatenate([group_starts(buckets), bounds[:-1], ends]))
    # Periodic text has the same minimizer throughout, so split long runs into multiple pieces.
    piece_counts = -(-np.diff(split_points) // min_bytes)
    starts = np.repeat(split_points[:-1], piece_counts) + min_bytes * concat_ranges(
        piece_counts
    )
    stops = np.append(starts[1:], split_points[-1])
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts < ends[text_idx]
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    text_idx = text_idx[in_bounds]
    content = memoryview(data)
    spans = zip(starts.tolist(), (stops + min_bytes - 1).tolist(), strict=True)
    metadata = texts.select(["row", "base", "copies"]).take(text_idx)
    return pa.record_batch(
        dict(zip(metadata.column_names, metadata.columns, strict=True))
        | {
            "start": (starts - bounds[text_idx] + metadata["base"].to_numpy()).astype(
                np.int32
            ),
            "windows": (stops - starts).astype(np.int32),
            "bucket": buckets[starts],
            "digest": pa.array(
                [
                    hashlib.sha256(content[start:end]).digest()[:16]
                    for start, end in spans
                ]
            ),
            # A piece can match itself only if it contains its minimizer more than once.
            "recurring": minimizer_pos[starts] != minimizer_pos[stops - 1],
        }
    )


def _split_batches(batches: Batches, min_bytes: int, seed_bytes: int) -> Batches:
    for batch in batches:
        chunks = chunk_slices(byte_lengths(batch["bytes"]), CHUNK_BYTES)
        yield from (
            _split_into_pieces(batch[chunk], min_bytes, seed_bytes) for chunk in chunks
        )


def _find_cleared_windows(
    pieces: pa.RecordBatch, min_bytes: int, keep_first: bool
) -> pa.RecordBatch:
    """Return the ranges of non-duplicate windows. ``pieces`` must hold complete buckets, each in corpus order."""
    data, bounds = flatten_bytes(pieces["bytes"])
    window_counts = np.diff(bounds) - min_bytes + 1
    piece_idx = np.repeat(np.arange(len(pieces)), window_counts)
    offsets = concat_ranges(window_counts)
    lengths, sources = longest_previous_factors(
        *sort_suffixes(data, bounds[piece_idx] + offsets, min_bytes)
    )
    is_duplicate = lengths >= min_bytes
    if not keep_first:
        is_duplicate[sources[is_duplicate]] = True
        is_duplicate |= pieces["copies"].to_numpy()[piece_idx] > 1
    run_starts = group_starts(piece_idx, is_duplicate)
    is_cleared = ~is_duplicate[run_starts]
    cleared_idx = run_starts[is_cleared]
    run_lengths = np.diff(run_starts, append=len(piece_idx))[is_cleared]
    starts = (
        pieces["base"].to_numpy()[piece_idx[cleared_idx]] + offsets[cleared_idx]
    ).astype(np.int32)
    return pa.record_batch(
        {
            "row": pieces["row"].take(piece_idx[cleared_idx]),
            "start": starts,
            "stop": starts + run_lengths.astype(np.int32),
        }
    )


def _sort_buckets(batches: Batches, min_bytes: int, keep_first: bool) -> Batches:
    for batch in rebatch_by_key(batches, ["bucket"]):
        bucket_starts = group_starts(batch["bucket"].to_numpy())
        bounds = np.append(bucket_starts, len(batch))
        window_counts = np.add.reduceat(
            byte_lengths(batch["bytes"]) - min_bytes + 1, bucket_starts
        )
        for chunk in chunk_slices(window_counts, WINDOWS_PER_SORT):
            yield _find_cleared_windows(
                batch[bounds[chunk.start] : bounds[chunk.stop]], min_bytes, keep_first
            )


def _classify_pieces(
    texts: DataFrame, min_bytes: int, seed_bytes: int, keep_first: bool
) -> DataFrame:
    """Classify each text's pieces as ``cleared`` (alone in their bucket) or ``contested`` (duplicate candidates).

    Only the first of a set of identical pieces is listed; every window in the later copies is a duplicate.
    """
    pieces_df = map_batches(
        texts,
        partial(_split_batches, min_bytes=min_bytes, seed_bytes=seed_bytes),
        _PIECES_SCHEMA,
    )
    first_occurrence = F.min(
        struct("row", "start", "base", "windows", "recurring")
    ).alias("first")
    distinct_df = materialize(
        pieces_df.groupBy("bucket", "digest")
        .agg(first_occurrence, F.sum("copies").alias("copies"))
        .select("bucket", "copies", "first.*")
    )
    shared_buckets_df = materialize(
        distinct_df.groupBy("bucket")
        .agg(
            F.sum("windows").alias("bucket_windows"),
            ((count("*") > 1) | F.max("recurring")).alias("shared"),
        )
        .filter("shared")
    )
    piece_range = struct("start", (col("start") + col("windows")).alias("stop"))
    is_cleared = col("shared").isNull() & (lit(keep_first) | (col("copies") == 1))
    candidate = struct("start", "windows", "copies", "bucket", "bucket_windows")
    classified_df = materialize(
        salted_join(distinct_df, shared_buckets_df, ["bucket"])
        .groupBy("row", "base")
        .agg(
            collect_list(when(is_cleared, piece_range)).alias("cleared"),
            collect_list(when(col("shared"), candidate)).alias("contested"),
        )
    )
    release(distinct_df, shared_buckets_df)
    return classified_df


def _extract_contested_pieces(
    texts: DataFrame, classified_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the bytes of each ``contested`` piece into a separate text row."""
    candidates_df = classified_df.filter(size("contested") > 0).select(
        "row", "base", "contested"
    )
    joined_df = (
        texts.drop("copies")
        .dropDuplicates(["row", "base"])
        .join(candidates_df, ["row", "base"])
    )
    content = col("bytes").substr(
        col("start") - col("base") + 1, col("windows") + (min_bytes - 1)
    )
    return joined_df.select("row", "base", "bytes", inline("contested")).select(
        "row",
        col("start").alias("base"),
        "copies",
        content.alias("bytes"),
        "bucket",
        "bucket_windows",
    )


def _split_overlapping_chunks(df: DataFrame, min_bytes: int) -> DataFrame:
    """Split documents into bounded-size chunks that overlap so each window is in exactly one chunk."""
    last_window_start = octet_length("bytes") - min_bytes
    chunk_offsets = explode(sequence(lit(0), last_window_start, lit(CHUNK_BYTES)))
    content = col("bytes").substr(col("base") + 1, lit(CHUNK_BYTES + min_bytes - 1))
    exploded_df = df.filter(last_window_start >= 0).withColumn("base", chunk_offsets)
    return exploded_df.select(
        "row", "base", lit(1).cast("bigint").alias("copies"), content.alias("bytes")
    )


def _find_cleared_runs(
    df: DataFrame, min_bytes: int, keep_first: bool, bucket_windows: int
) -> DataFrame:
    """Return the ``starts`` and ``stops`` of each document's maximal runs of non-duplicate windows."""
    texts = _split_overlapping_chunks(df, min_bytes)
    cleared_dfs = []
    for seed_bytes in sorted(
        {max(1, min_bytes // 3), min_bytes - min_bytes // 16, min_bytes}
    ):
        classified_df = _classify_pieces(texts, min_bytes, seed_bytes, keep_first)
        pieces_df = materialize(
            _extract_contested_pieces(texts, classified_df, min_bytes)
        )
        is_oversized = (col("bucket_windows") > bucket_windows) & lit(
            seed_bytes < min_bytes
        )
        buckets_df = (
            pieces_df.filter(~is_oversized)
            .repartition("bucket")
            .sortWithinPartitions("bucket", "row", "base")
        )
        ranges_df = map_batches(
            buckets_df,
            partial(_sort_buckets, min_bytes=min_bytes, keep_first=keep_first),
            _RANGES_SCHEMA,
        )
        cleared_dfs += [
            classified_df.select("row", "cleared"),
            ranges_df.select("row", array(struct("start", "stop"))),
        ]
        texts = pieces_df.filter(is_oversized).select(*texts.columns)
        if texts.isEmpty():
            break
    combined_df = (
        reduce(DataFrame.union, cleared_dfs)
        .groupBy("row")
        .agg(flatten(collect_list("cleared")).alias("all"))
    )
    return combined_df.select(
        "row",
        sort_array(array_except("all.start", "all.stop")).alias("starts"),
        sort_array(array_except("all.stop", "all.start")).alias("stops"),
    )


def _remove_duplicate_spans(
    texts: pa.Array, starts: pa.Array, stops: pa.Array, min_bytes: int
) -> pa.StructArray:
    """Remove the bytes covered by windows outside the cleared runs."""
    deduped_texts, removed_spans = [], []
    for text, run_starts, run_stops in zip(
        as_bytes(texts).to_pylist(), starts.to_pylist(), stops.to_pylist(), strict=True
    ):
        span_bounds = []
        for gap_start, gap_stop in zip(
            [0, *(run_stops or [])],
            [*(run_starts or []), len(text) - min_bytes + 1],
            strict=True,
        ):
            if gap_start >= gap_stop:
                continue
            if span_bounds and gap_start <= span_bounds[-1]:
                span_bounds[-1] = gap_stop + min_bytes - 1
            else:
                span_bounds += [gap_start, gap_stop + min_bytes - 1]
        retained_spans = zip(
            [0, *span_bounds[1::2]], [*span_bounds[::2], len(text)], strict=True
        )
        deduped_texts.append(b"".join(text[start:end] for start, end in retained_spans))
        removed_spans.append(
            list(zip(span_bounds[::2], span_bounds[1::2], strict=True))
        )
    columns = [
        pa.array(deduped_texts, pa.binary()),
        pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
    ]
    return pa.StructArray.from_arrays(columns, ["kept", "removed"])


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_windows: int = 250_000,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier in the corpus.

    Occurrences are ordered by id (nulls last), then by offset in the text. If ``keep_first`` is false, the first
    occurrence is removed too. Matches may overlap, never span documents, and are computed on the original input.
    ``bucket_windows`` is the threshold for splitting a bucket and does not affect the result.

    Returns one row per input row: its id, ``n_bytes``, ``removed`` (maximal byte spans, end exclusive), ``kept``
    (the remaining bytes) and ``kept_text`` (those bytes decoded, with U+FFFD where a removal splits a character).
    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with the same id and
    text are duplicates of each other, but all count as the first occurrence. Other columns are ignored, and
    empty input returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    content = text_or_empty(text_column).cast("binary").alias("bytes")
    keyed_df = docs.select(
        document_row_key(id_column, text_column).alias("row"), content
    )
    with temporary_copies() as retain:
        runs_df = retain(
            _find_cleared_runs(keyed_df, min_bytes, keep_first, bucket_windows)
        )
    remove_spans_udf = make_text_udf(
        partial(_remove_duplicate_spans, min_bytes=min_bytes),
        "kept binary, removed array<struct<start: int, end: int>>",
        1 << 22,
    )
    deduped_df = keyed_df.join(runs_df, "row", "left").withColumn(
        "cut", remove_spans_udf("bytes", "starts", "stops")
    )
    return deduped_df.select(
        col("row.id").alias(id_column),
        octet_length("bytes").cast("bigint").alias("n_bytes"),
        "cut.removed",
        "cut.kept",
        make_valid_utf8(col("cut.kept").cast("string")).alias("kept_text"),
    )
