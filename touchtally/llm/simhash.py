"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The bit masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016): any two
fingerprints within the Hamming radius agree on all bits of at least one mask, so no pair is missed.
"""

import re
from functools import partial
from itertools import chain, count, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    lower,
    lpad,
)

from touchtally.llm.batches import (
    Batches,
    as_bytes,
    group_starts,
    map_batches,
    make_text_udf,
    rebatch_by_key,
)
from touchtally.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    to_star_edges,
    union_sets,
)
from touchtally.llm.documents import select_rows_by_key, document_row_key
from touchtally.scale.bounded import create_local_dataframe
from touchtally.scale.skew import salted_join
from touchtally.storage.workspace import materialize, temporary_copies

HASH_SEED = 42
ALL_BITS = (1 << 64) - 1
MAX_DISTANCE = 8
PROBES_PER_OVERSIZED_BUCKET = 32

# Long texts are split into words one chunk at a time.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _CHUNK_PATTERN.finditer(text)
    )
    shingles = zip(
        *(
            islice(it, offset, None)
            for offset, it in enumerate(tee(words, shingle_words))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    if len(hashes):
        return hashes
    normalized = b" ".join(text.lower().split())
    return np.array(
        [xxhash.xxh64_intdigest(normalized, HASH_SEED) if normalized else 0], np.uint64
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes_per_text = [
        _shingle_hashes(text, shingle_words) for text in as_bytes(texts).to_pylist()
    ]
    shingle_counts = np.array([len(hashes) for hashes in hashes_per_text])
    hashes = np.concatenate(hashes_per_text)
    starts = np.cumsum(shingle_counts) - shingle_counts
    halves = np.zeros((len(texts), 2), np.uint32)
    for bit in range(32):
        # A single sum counts the set bits at this position in both the low and high 32-bit halves.
        bit_counts = (
            np.add.reduceat((hashes >> bit) & 0x1_0000_0001, starts)
            .view(np.uint32)
            .reshape(-1, 2)
        )
        halves |= (bit_counts > shingle_counts[:, None] // 2).astype(np.uint32) << bit
    return pa.array(halves.view(np.int64).ravel())


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash as the bitwise majority of its shingles' XXH64 hashes (0 on a tie).

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is a single shingle; null or blank text has fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", 1 << 18
    )(text)


def covering_masks(radius: int, bits: int = ALL_BITS) -> list[int]:
    """Build masks over ``bits`` such that, for any ``radius`` positions, at least one mask excludes them all.

    Each position is labelled with a vector of ``radius + 1`` bits. Each non-zero vector defines a mask of the
    positions whose labels are not orthogonal to it, about half of ``bits``. For any ``radius`` labels, at least
    one non-zero vector is orthogonal to all of them.
    """
    vectors = range(1, 2 << radius)
    positions = [position for position in range(64) if bits >> position & 1]
    labels = {
        position: vectors[i % len(vectors)] for i, position in enumerate(positions)
    }
    return [
        sum(((label & vector).bit_count() % 2) << pos for pos, label in labels.items())
        for vector in vectors
    ]


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Return one row per distinct fingerprint and ``mask``, splitting oversized buckets on their unmasked bits.

    At radius 4, the refined masks leave at most 17 bits unmasked, which bounds bucket size regardless of skew.
    """
    masks = covering_masks(radius)
    refined_masks = [
        (
            _to_signed_int64(mask),
            [_to_signed_int64(mask | extra) for extra in covering_masks(radius, ~mask)],
        )
        for mask in masks
    ]

    def explode_bucket_keys(df: DataFrame) -> DataFrame:
        masked_df = df.withColumn(
            "mask", explode(lit(np.array([_to_signed_int64(mask) for mask in masks])))
        )
        return masked_df.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))

    sample_fraction = min(1.0, PROBES_PER_OVERSIZED_BUCKET / bucket_size)
    counts_df = (
        explode_bucket_keys(fingerprints.sample(sample_fraction, seed=0))
        .groupBy("mask", "key")
        .count()
    )
    oversized_df = materialize(
        counts_df.filter(col("count") > bucket_size * sample_fraction).join(
            broadcast(
                create_local_dataframe(
                    fingerprints.sparkSession,
                    refined_masks,
                    "mask bigint, finer array<bigint>",
                )
            ),
            "mask",
        )
    )
    buckets_df = explode_bucket_keys(fingerprints).join(
        oversized_df, ["mask", "key"], "left"
    )
    return buckets_df.select(
        "fingerprint", explode(coalesce("finer", array("mask"))).alias("mask")
    )


def _link_buckets(batches: Batches, radius: int) -> Batches:
    """Find pairs within the Hamming radius in each bucket and yield only a spanning forest of those edges."""
    for batch in rebatch_by_key(batches, ["mask", "key"]):
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        bounds = np.append(
            group_starts(batch["mask"].to_numpy(), batch["key"].to_numpy()),
            len(fingerprints),
        )
        bucket_end = np.repeat(bounds[1:], np.diff(bounds))
        roots = np.arange(len(fingerprints))
        left = np.arange(len(fingerprints))
        for offset in count(1):
            left = left[left + offset < bucket_end[left]]
            if not len(left):
                break
            matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
            roots = union_sets(roots, matches, matches + offset)
        is_non_root = fingerprints != fingerprints[roots]
        yield to_star_edges(fingerprints[is_non_root], fingerprints[roots[is_non_root]])


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 2048
) -> DataFrame:
    """Compute connected components for a single-column DataFrame of distinct fingerprints.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. Returns ``fingerprint``
    and ``component``, the smallest fingerprint in the component, which has no row of its own.
    ``bucket_size`` is the threshold for splitting a bucket and does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}; each further bit doubles the tables"
        )
    key = col("fingerprint").bitwiseAND(col("mask"))
    buckets_df = _assign_buckets(
        fingerprints.toDF("fingerprint"), max_distance, bucket_size
    )
    partitioned_df = (
        buckets_df.repartition("mask", key)
        .sortWithinPartitions(key, "mask")
        .withColumn("key", key)
    )
    edges_df = map_batches(
        partitioned_df, partial(_link_buckets, radius=max_distance), EDGES_SCHEMA
    )
    return connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def _fingerprint_documents(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    return docs.select(
        document_row_key(id_column, text_column).alias("row"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )


def _group_by_fingerprint(df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its smallest ``row`` key and its ``component``."""
    distinct_df = materialize(df.groupBy("fingerprint").agg(F.min("row").alias("row")))
    joined_df = distinct_df.join(
        fingerprint_components(distinct_df.select("fingerprint"), max_distance),
        "fingerprint",
        "left",
    )
    return joined_df.withColumn("component", coalesce("component", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` (16 hex digits) and near-duplicate ``component_id`` of each input row.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Null and blank texts have fingerprint 0 and are matched
    normally. Duplicate rows are preserved. Null ids are included, but ``component_id`` is null only if every id
    in the component is null. Other columns are ignored, and empty input returns an empty result.
    """
    with temporary_copies() as retain:
        fingerprints_df = retain(
            _fingerprint_documents(docs, id_column, text_column, shingle_words)
        )
        components_df = materialize(
            _group_by_fingerprint(fingerprints_df, max_distance)
        )
        component_ids_df = components_df.groupBy("component").agg(
            F.min("row.id").alias("component_id")
        )
        lookup_df = retain(
            salted_join(components_df, component_ids_df, ["component"]).select(
                "fingerprint", "component_id"
            )
        )
    return salted_join(
        fingerprints_df.select("row.id", "fingerprint"), lookup_df, ["fingerprint"]
    ).select(
        col("id").alias(id_column),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to one row per ``near_duplicate_groups`` component, keeping the smallest id and all columns."""
    with temporary_copies() as retain:
        fingerprints_df = materialize(
            _fingerprint_documents(docs, id_column, text_column, shingle_words)
        )
        canonical_keys_df = retain(
            _group_by_fingerprint(fingerprints_df, max_distance)
            .groupBy("component")
            .agg(F.min("row").alias("row"))
            .select("row")
        )
        duplicate_hashes_df = retain(
            fingerprints_df.select("row.text_hash", lit(1).alias("spare"))
            .union(canonical_keys_df.select("row.text_hash", lit(-1)))
            .groupBy("text_hash")
            .agg(F.sum("spare").alias("spare"))
            .filter(col("spare") > 0)
            .select("text_hash")
        )
    return select_rows_by_key(
        docs, canonical_keys_df, duplicate_hashes_df, id_column, text_column
    )
