"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition starts as one *run*: its sorted distinct digests, each with the id to keep and a
row count. Each round of a binomial tree merges adjacent runs into one. A run is stored as *segments*,
sorted arrays that each cover a range of digests. The ranges narrow at the same rate as the runs grow,
so segment size stays constant and even the final merge is distributed across all tasks. The merge never
shuffles the text itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    flatten,
    floor,
    get,
    inline_outer,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from touchtally.llm.documents import select_rows_by_key, row_key, text_or_empty
from touchtally.scale.bloom import might_contain
from touchtally.scale.skew import salted_join
from touchtally.storage.workspace import materialize, temporary_copies

SEGMENT_ENTRIES = 1024
PREFIX_BITS = 60


def text_signature(text: Column) -> Column:
    """Return a text's SHA-256 digest, plus the byte length and independent hash used to verify matches."""
    return struct(
        unhex(sha2(text, 256)).alias("digest"),
        octet_length(text).alias("bytes"),
        xxhash64(text).alias("check"),
    )


def _keep_rank(id_or_rank: Column, keep: str) -> Column:
    """Convert ids to ranks, or ranks back to ids. The id to keep has the smallest rank."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    return id_or_rank if keep == "smallest" else bitwise_not(id_or_rank)


def _build_sorted_runs(entries: DataFrame, range_bits: int) -> DataFrame:
    """Build one sorted run per partition. Duplicates within a partition are counted before the shuffle."""
    distinct = entries.groupBy("run", "signature").agg(
        F.min("rank").alias("rank"), count("*").alias("size")
    )
    prefix = conv(
        substring(F.hex("signature.digest"), 1, PREFIX_BITS // 4), 16, 10
    ).cast("bigint")
    entry = struct(
        "prefix", "signature", col("rank").isNull().alias("no_rank"), "rank", "size"
    )
    return (
        distinct.withColumn("prefix", prefix)
        .groupBy("run", shiftright("prefix", PREFIX_BITS - range_bits).alias("range"))
        .agg(sort_array(collect_list(entry)).alias("segment"))
    )


def _merge_round(runs: DataFrame, fan_in: int, range_bits: int) -> DataFrame:
    """Merge every ``fan_in`` adjacent runs into one, segmented by the first ``range_bits`` bits of the digest."""
    segment = col("segment")
    group_starts = col("heads")

    def is_in_range(entry: Column) -> Column:
        return shiftright(entry["prefix"], PREFIX_BITS - range_bits) == col("range")

    def is_group_start(index: Column) -> Column:
        return ~get(segment, index)["signature"].eqNullSafe(
            get(segment, index - 1)["signature"]
        )

    def merge_group(start: Column, group_index: Column) -> Column:
        indices = sequence(
            start, coalesce(get(group_starts, group_index + 1), F.size(segment)) - 1
        )
        size = aggregate(
            indices,
            lit(0).cast("bigint"),
            lambda acc, index: acc + get(segment, index)["size"],
        )
        return get(segment, start).withField("size", size)

    subrange = explode(
        sequence(col("range") * fan_in, col("range") * fan_in + (fan_in - 1))
    )
    return (
        runs.select(
            floor(col("run") / fan_in).alias("run"), subrange.alias("range"), "segment"
        )
        .withColumn("segment", F.filter(segment, is_in_range))
        .filter(F.size(segment) > 0)
        .groupBy("run", "range")
        # Spark sorts structs with a merge sort that takes advantage of already sorted runs.
        .agg(sort_array(flatten(collect_list(segment))).alias("segment"))
        .withColumn(
            "heads", F.filter(sequence(lit(0), F.size(segment) - 1), is_group_start)
        )
        .select("run", "range", transform(group_starts, merge_group).alias("segment"))
    )


def merge_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Reduce (``run``, ``signature``, ``rank``) rows to one per signature, with its minimum rank and group ``size``."""
    if fan_in < 2 or fan_in.bit_count() > 1:
        raise ValueError("fan_in must be a power of two")
    max_run_id, max_run_length = (
        entries.groupBy("run").count().agg(F.max("run"), F.max("count")).first()
    )
    range_bits = ((max_run_length or 0) // SEGMENT_ENTRIES).bit_length()
    runs = _build_sorted_runs(entries, range_bits)
    while max_run_id:
        max_run_id = max_run_id // fan_in
        range_bits = range_bits + fan_in.bit_length() - 1
        runs = _merge_round(runs, fan_in, range_bits)
    # Segments are never empty. A plain inline would add an emptiness check that evaluates the final merge twice.
    return runs.select(inline_outer("segment")).select("signature", "rank", "size")


def _compute_signatures(
    docs: DataFrame, keep: str, id_column: str, text_column: str
) -> DataFrame:
    text = text_or_empty(text_column)
    rank = _keep_rank(col(id_column).cast("bigint"), keep)
    return docs.select(
        rank.alias("rank"), text.alias("text"), text_signature(text).alias("signature")
    )


def _entries(texts: DataFrame) -> DataFrame:
    return texts.select(spark_partition_id().alias("run"), "signature", "rank")


@temporary_copies()
def _check_hash_collisions(texts: DataFrame, repeated: DataFrame) -> None:
    """Raise if texts with the same signature are not byte-identical. A Bloom filter avoids shuffling most others."""
    candidates = texts.filter(
        might_contain(col("signature.check"), repeated.select("signature.check"))
    )
    distinct_texts = candidates.select("signature", "text").distinct()
    collision = (
        distinct_texts.groupBy("signature").count().filter(col("count") > 1).first()
    )
    if collision:
        raise ValueError(
            f"different texts share the SHA-256 digest {collision.signature.digest.hex()}"
        )


def exact_duplicate_groups(
    docs: DataFrame,
    keep: str = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Identical texts form a group, and ``keep`` ("smallest" or "largest") selects the id to keep. Texts with colliding
    digests stay in separate groups unless their length and second hash also match. ``compare_texts`` catches that
    case too: it compares the grouped texts directly, at the cost of a second scan, and raises on a mismatch.

    Null text is treated as empty. Duplicate rows are each counted, and are all marked ``kept`` if their id is kept.
    A null id is kept only if its group has no other id. Other columns are ignored; empty input gives an empty result.
    """
    texts = _compute_signatures(docs, keep, id_column, text_column)
    entries = materialize(_entries(texts))
    duplicate_groups = materialize(
        merge_runs(entries, fan_in)
        .filter(col("size") > 1)
        .withColumnRenamed("rank", "best")
    )
    if compare_texts:
        _check_hash_collisions(texts, duplicate_groups)
    best_rank = coalesce("best", "rank")
    return salted_join(entries, duplicate_groups, ["signature"]).select(
        _keep_rank(col("rank"), keep).alias(id_column),
        _keep_rank(best_rank, keep).alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        best_rank.eqNullSafe(col("rank")).alias("kept"),
        lower(F.hex("signature.digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one full row from each of the ``exact_duplicate_groups``."""
    texts = _compute_signatures(docs, keep, id_column, text_column)
    with temporary_copies() as materialize_result:
        groups = materialize_result(merge_runs(materialize(_entries(texts)), fan_in))
    duplicate_groups = groups.filter(col("size") > 1)
    if compare_texts:
        _check_hash_collisions(texts, duplicate_groups)
    keys = groups.select(row_key(_keep_rank(col("rank"), keep), col("signature.check")))
    return select_rows_by_key(
        docs, keys, duplicate_groups.select("signature.check"), id_column, text_column
    )
