"""Interpolated Kneser-Ney character models, counted and estimated in Spark and stored in sorted hash arrays.

P(c | h) = share(hc) + backoff(h) * P(c | h without its first character), down to a uniform distribution.
Highest-order n-grams use raw counts; lower orders use continuation counts, the number of distinct preceding
characters (Chen and Goodman, 1998). Text is normalised to lowercase letters and marks, with each run of other
characters collapsed to a single space.
"""

import logging
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    left,
    log2,
    substring,
    when,
)

from touchtally.llm.batches import (
    GOLDEN_RATIO_64,
    Batches,
    as_strings,
    lengths_to_offsets,
    byte_lengths,
    code_points,
    map_batches,
    chunk_slices,
)
from touchtally.scale.bounded import create_local_dataframe
from touchtally.storage.workspace import materialize, temporary_copies

log = logging.getLogger(__name__)

# Approximate number of letters in Unicode; every model backs off to the uniform distribution over them.
ALPHABET_SIZE = 1 << 17
TEXT_BYTES_PER_CHUNK = 1 << 21
SYMBOLS_PER_STEP = 3 << 20

_SPACE = ord(" ")
_COUNT_COLUMNS = ["group", "gram", "count"]


@cache
def _char_folding_table() -> np.ndarray:
    """Build a lookup table from each code point to its normalised symbol."""
    table = np.full(0x110000, _SPACE, np.uint32)
    letters_and_marks = [
        code_point
        for code_point in range(0x40000)
        if unicodedata.category(chr(code_point))[0] in "LM"
    ]
    table[letters_and_marks] = [
        ord(chr(code_point).lower()[0]) for code_point in letters_and_marks
    ]
    return table


def _hash_ngrams(columns: Sequence[np.ndarray], rows: int) -> np.ndarray:
    """Hash n-grams given as one array per character position."""
    hashes = np.ones(rows, np.uint64)
    for column in columns:
        hashes *= GOLDEN_RATIO_64
        hashes += column
    return hashes


def _extract_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's distinct n-grams, the n-gram index of each occurrence, and the occurrences per text."""
    padded = [f"{' ' * (order - 1)}{text} " for text in as_strings(texts)]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    symbols = _char_folding_table()[code_points("".join(padded))]
    is_target = symbols != _SPACE
    is_target[1:] |= is_target[:-1].copy()
    keep_mask = is_target.copy()
    keep_mask[starts[:, None] + np.arange(order - 1)] = True
    offsets = lengths_to_offsets(
        [np.count_nonzero(mask) for mask in np.split(is_target, starts[1:])]
    )
    num_processed = 0
    symbols, is_target = symbols[keep_mask], is_target[keep_mask]
    for chunk_start in range(0, len(symbols) - order + 1, SYMBOLS_PER_STEP):
        windows = sliding_window_view(symbols, order)[
            chunk_start : chunk_start + SYMBOLS_PER_STEP
        ]
        positions = np.flatnonzero(
            is_target[chunk_start + order - 1 :][:SYMBOLS_PER_STEP]
        )
        encoded = pa.array(
            _hash_ngrams(windows.T, len(windows))[positions]
        ).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        unique_positions = np.zeros(len(encoded.dictionary), np.intp)
        unique_positions[ngram_ids] = positions
        yield windows[unique_positions], ngram_ids, np.diff(
            np.clip(offsets - num_processed, 0, len(positions))
        )
        num_processed += len(positions)


@dataclass(frozen=True)
class SortedTable:
    """A lookup table of numeric values keyed by string hash and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, strings: list[str], values: np.ndarray) -> "SortedTable":
        texts = np.array(strings)
        hashes = np.ones(len(strings), np.uint64)
        lengths = np.char.str_len(texts)
        symbols = texts.view(np.uint32).reshape(len(texts), -1)
        for length in np.unique(lengths):
            mask = lengths == length
            hashes[mask] = _hash_ngrams(symbols[mask, :length].T, mask.sum())
        hashes, first_indices = np.unique(hashes, return_index=True)
        return cls(hashes, values[first_indices])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharModel:
    """A character model with a discounted probability per n-gram and a backoff weight per context."""

    order: int
    shares: SortedTable
    backoffs: SortedTable


def cross_entropies(
    texts: pa.Array, models: Sequence[CharModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per symbol of each full text (rows) under each model (columns), and each text's symbol count."""
    order = models[0].order
    bits = np.zeros((len(texts), len(models)))
    symbol_counts = np.zeros(len(texts), np.int64)
    for ngrams, ngram_ids, lengths in _extract_ngrams(texts, order):
        spans = [
            ngrams.T[start:stop]
            for start in reversed(range(order))
            for stop in (order, order - 1)
        ]
        hashes, hash_indices = np.unique(
            np.concatenate([_hash_ngrams(span, len(ngrams)) for span in spans]),
            return_inverse=True,
        )
        non_empty = np.flatnonzero(lengths)
        symbol_counts += lengths
        for model_index, model in enumerate(models):
            discounted_probs = model.shares.get(hashes, 0.0)
            backoffs = model.backoffs.get(hashes, 1.0)
            probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
            for ngram_indices, context_indices in hash_indices.reshape(
                order, 2, len(ngrams)
            ):
                probs = (
                    discounted_probs[ngram_indices] + backoffs[context_indices] * probs
                )
            bits[non_empty, model_index] -= np.add.reduceat(
                np.log2(probs).take(ngram_ids), lengths_to_offsets(lengths)[non_empty]
            )
    return bits / np.maximum(symbol_counts, 1)[:, None], symbol_counts


def _count_batch_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for group in pc.unique(batch["group"]):
            texts = batch["text"].filter(pc.equal(batch["group"], group))
            chunks = chunk_slices(byte_lengths(texts), TEXT_BYTES_PER_CHUNK)
            for ngrams, ngram_ids, _ in chain.from_iterable(
                _extract_ngrams(texts[chunk], order) for chunk in chunks
            ):
                strings = pa.array(
                    ngrams.ravel().view(f"U{order}").tolist(), pa.string()
                )
                yield pa.record_batch(
                    [pa.repeat(group, len(strings)), strings, np.bincount(ngram_ids)],
                    _COUNT_COLUMNS,
                )


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` per group, given rows of ``group`` (a non-null string) and ``text``."""
    counts = map_batches(
        texts,
        partial(_count_batch_ngrams, order=order),
        "group string, gram string, count bigint",
    )
    return counts.groupBy("group", "gram").agg(F.sum("count").alias("count"))


def _count_all_orders(counts: DataFrame, order: int) -> DataFrame:
    """Compute the raw frequency (``seen``) and Kneser-Ney ``count`` of every n-gram up to ``order``."""
    suffixes = explode(
        array(*[substring("gram", start + 1, order) for start in range(order)])
    )
    raw_counts = counts.select("group", suffixes.alias("gram"), "count").groupBy(
        "group", "gram"
    )
    raw_counts = raw_counts.agg(F.sum("count").alias("seen"))
    continuation_counts = (
        raw_counts.filter(F.length("gram") > 1)
        .groupBy("group", substring("gram", 2, order).alias("gram"))
        .agg(F.sum("seen").alias("seen"), F.count("*").alias("count"))
    )
    return (
        raw_counts.filter(F.length("gram") == order)
        .withColumn("count", col("seen"))
        .unionByName(continuation_counts)
    )


def _pruning_thresholds(
    histogram: Sequence[tuple[str, int, int]], capacity: int
) -> dict[str, int]:
    """Return the lowest log2 frequency bucket each group can store, given (group, bucket, n-gram count) rows.

    Buckets are added greedily from most to least frequent, always to the model that would end up smallest, so capacity
    unused by small models goes to large ones. A model stops only when its next bucket would exceed the total capacity.
    """
    model_sizes, candidates = Counter(), []
    for group, bucket, count in sorted(histogram, reverse=True):
        model_sizes[group] += count
        candidates.append((model_sizes[group], group, bucket, count))
    thresholds = {}
    capped_groups = set()
    remaining_capacity = capacity
    for _, group, bucket, count in sorted(candidates):
        if count > remaining_capacity:
            capped_groups.add(group)
        elif group not in capped_groups:
            thresholds[group], remaining_capacity = bucket, remaining_capacity - count
    return thresholds


@temporary_copies()
def estimate(counts: DataFrame, order: int, capacity: int) -> dict[str, CharModel]:
    """Estimate one model per group from ``count_ngrams`` output, summing the counts of duplicate n-grams.

    Discounts and totals are computed from all n-grams. The models are sent to every executor, so together they
    store at most ``capacity`` n-grams. Above that limit, the rarest n-grams of the largest models are pruned and
    a warning is logged. Their probability mass moves to the next shorter context, so probabilities still sum to 1.
    """
    ngrams = materialize(
        _count_all_orders(counts, order).withColumns(
            {"length": F.length("gram"), "octave": floor(log2("seen"))}
        )
    )
    histogram = ngrams.groupBy("group", "octave").count().collect()
    total_ngrams = sum(row["count"] for row in histogram)
    singletons = count_if(col("count") == 1)
    doubletons = count_if(col("count") == 2)
    discounts = ngrams.groupBy("group", "length").agg(
        ((singletons + 1) / (singletons + 2 * doubletons + 2)).alias("discount")
    )
    thresholds = create_local_dataframe(
        counts.sparkSession,
        _pruning_thresholds(histogram, capacity).items(),
        "group string, floor bigint",
    )

    context_window = Window.partitionBy("group", "context")
    discounted_count = when(
        col("octave") >= col("floor"), col("count") - col("discount")
    )
    table = (
        ngrams.join(
            materialize(discounts.join(thresholds, "group")), ["group", "length"]
        )
        .withColumn("context", left("gram", col("length") - 1))
        .select(
            "group",
            "gram",
            "context",
            (discounted_count / F.sum("count").over(context_window))
            .cast("float")
            .alias("share"),
            (
                1
                - F.sum(discounted_count).over(context_window)
                / F.sum("count").over(context_window)
            )
            .cast("float")
            .alias("backoff"),
        )
        .filter(col("share").isNotNull())
        .toArrow()
    )
    if len(table) < total_ngrams:
        log.warning(
            "The character models store the commonest %d of %d n-grams",
            len(table),
            total_ngrams,
        )

    def build_model(rows: pa.Table) -> CharModel:
        discounted_probs = SortedTable.of(
            rows["gram"].to_pylist(), rows["share"].to_numpy()
        )
        return CharModel(
            order,
            discounted_probs,
            SortedTable.of(rows["context"].to_pylist(), rows["backoff"].to_numpy()),
        )

    return {
        group: build_model(table.filter(pc.field("group") == group))
        for group in pc.unique(table["group"]).to_pylist()
    }
