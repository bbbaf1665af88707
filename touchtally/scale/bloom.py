"""A Bloom filter built from DataFrame functions, used to prune non-matching rows before a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from touchtally.storage.workspace import materialize

# The filter is sent to every task, so cap it at 16 MiB. Past the cap, more keys only raise the false positive rate.
MAX_WORDS = 1 << 21
HASHES_PER_WORD = 2
BITS_PER_HASH = 4


def might_contain(value: Column, hashes: DataFrame) -> Column:
    """Test whether a 64-bit hash is in a materialized single-column table. False positives are possible."""
    num_words = min(hashes.count() // HASHES_PER_WORD + 1, MAX_WORDS)

    def word_index(hash_col: Column) -> Column:
        return (
            pmod(shiftright(hash_col, 6 * BITS_PER_HASH), lit(num_words))
            .cast("int")
            .alias("word")
        )

    def bit_mask(hash_col: Column) -> Column:
        positions = [
            shiftright(hash_col, 6 * i).bitwiseAND(63).cast("int")
            for i in range(BITS_PER_HASH)
        ]
        masks = [
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in positions
        ]
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    member_hash = col(hashes.columns[0])
    zero_words = hashes.sparkSession.range(num_words).select("id", lit(0))
    grouped = (
        hashes.select(word_index(member_hash), bit_mask(member_hash).alias("bits"))
        .union(zero_words)
        .groupBy("word")
    )
    sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"].alias(
        "words"
    )
    bitset = materialize(grouped.agg(bit_or("bits").alias("bits")).agg(sorted_words))
    return get(bitset.scalar(), word_index(value)).bitwiseAND(
        bit_mask(value)
    ) == bit_mask(value)


def might_match(df: DataFrame, keys: Sequence[str]) -> Column:
    """Test whether a row's ``keys`` are in a materialized table. Key types must match; false positives are possible."""
    return might_contain(xxhash64(*keys), df.select(xxhash64(*keys).alias("hash")))
