"""Read and write a tokenized corpus as range-coded blocks of token ids, ordered by document id.

``blocks`` is a Parquet table with one file per shard (a range of document ids) and one row per block: the encoded
``data``, its documents' ids and lengths, and its ``offset`` in the shard. ``shards`` stores each shard's
``start`` offset in the corpus and is written last, so it also serves as a completion marker. Blocks contain
whole documents and can be decoded independently; see ``range_coder`` for the binary format.
"""

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from touchtally.llm.batches import (
    Batches,
    lengths_to_offsets,
    byte_lengths,
    map_batches,
    unflatten_bytes,
    chunk_slices,
)
from touchtally.llm.documents import text_or_empty
from touchtally.llm.range_coder import CorruptBlockError, decode_block, encode_block
from touchtally.llm.word_cache import CachedTokenizer
from touchtally.session import shuffle_files_released

TEXT_BYTES_PER_CHUNK = 1 << 21

_BLOCKS_SCHEMA = "offset bigint, tokens bigint, doc_ids array<bigint>, lengths array<bigint>, data binary"
_SHARDS_SCHEMA = "shard int, start bigint, tokens bigint"
# Blocks are large and already compressed, so limit each Parquet row group to a few blocks.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

BlockParts = list[tuple[pa.Array, np.ndarray, np.ndarray]]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> CachedTokenizer:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedTokenizer(definition)


def _tokenise(
    batches: Batches, tokenizer: CachedTokenizer, end_id: int, block_tokens: int
) -> Iterator[BlockParts]:
    """Tokenize documents and yield each block as a list of (document ids, lengths, token ids) tuples.

    A block is flushed after the document that brings it to at least ``block_tokens`` tokens.
    """
    buffer, capacity = [], block_tokens
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch["text"]), TEXT_BYTES_PER_CHUNK):
            token_ids, bounds = tokenizer.encode(batch["text"][chunk])
            doc_ids = batch["id"][chunk]
            lengths = np.diff(bounds) + 1
            token_ids = np.insert(token_ids, bounds[1:], end_id)
            while len(token_ids) >= capacity:
                ends = np.cumsum(lengths)
                num_docs = int(np.searchsorted(ends, capacity)) + 1
                yield [
                    *buffer,
                    (
                        doc_ids[:num_docs],
                        lengths[:num_docs],
                        token_ids[: ends[num_docs - 1]],
                    ),
                ]
                doc_ids = doc_ids[num_docs:]
                lengths = lengths[num_docs:]
                token_ids = token_ids[ends[num_docs - 1] :]
                buffer, capacity = [], block_tokens
            buffer.append((doc_ids, lengths, token_ids))
            capacity -= len(token_ids)
    if capacity < block_tokens:
        yield buffer


def _write_blocks(
    batches: Batches, definition: Broadcast, end_id: int, block_tokens: int
) -> Batches:
    offset = 0
    for parts in _tokenise(batches, _tokenizer(definition.value), end_id, block_tokens):
        doc_ids, lengths, token_ids = zip(*parts, strict=True)
        doc_ids = pa.concat_arrays(doc_ids)
        token_ids = np.concatenate(token_ids)
        yield pa.record_batch(
            {
                "offset": [offset],
                "tokens": [len(token_ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "lengths": [np.concatenate(lengths)],
                "data": [encode_block(token_ids)],
            }
        )
        offset += len(token_ids)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize whole documents, append ``end_id`` to each, and write them to a new directory in ascending id order.

    ``tokenizer_file`` is a ``tokenizers`` library file and only needs to be readable on the driver.
    Null or empty text is stored as just ``end_id``, and a text longer than ``block_tokens`` produces a larger block.
    Null ids sort last. Duplicate rows are preserved, and the order of rows with the same id is not guaranteed.
    Other columns are ignored, and empty input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts_df = docs.select(
        col(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    # Including the input partition in the sort key lets a skewed id span shards and range sampling skip the texts.
    sort_keys = [col("id").asc_nulls_last(), "origin"]
    sorted_df = (
        texts_df.withColumn("origin", spark_partition_id())
        .sort(*sort_keys)
        .drop("origin")
    )
    encode_batches = partial(
        _write_blocks, definition=definition, end_id=end_id, block_tokens=block_tokens
    )
    blocks_df = map_batches(sorted_df, encode_batches, _BLOCKS_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    with shuffle_files_released(spark):
        blocks_df.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")
    shards_df = (
        _stored_blocks(spark, path)
        .groupBy("shard")
        .agg(F.sum("tokens").alias("tokens"))
    )
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shards_df.select("shard", shard_start.alias("start"), "tokens").write.parquet(
        f"{path}/shards"
    )


def _stored_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCKS_SCHEMA}, shard int").parquet(f"{path}/blocks")


def _read_blocks(batches: Batches, packed: bool) -> Batches:
    for batch in batches:
        for start, doc_ids, lengths, data in zip(*batch.columns, strict=True):
            token_ids = decode_block(data.as_py())
            bounds = lengths_to_offsets(lengths.values.to_numpy())
            if bounds[-1] != len(token_ids):
                raise CorruptBlockError(
                    "the documents' lengths do not add up to their block"
                )
            if packed:
                doc_tokens = unflatten_bytes(token_ids.view(np.uint8), bounds * 4).cast(
                    pa.binary()
                )
            else:
                doc_tokens = pa.ListArray.from_arrays(bounds, token_ids.view(np.int32))
            columns = [
                doc_ids.values,
                start.as_py() + bounds[:-1],
                lengths.values,
                doc_tokens,
            ]
            yield pa.record_batch(columns, ["id", "start", "n_tokens", "ids"])


def read_tokens(
    spark: SparkSession, path: str, packed: bool = False, id_column: str = "doc_id"
) -> DataFrame:
    """Read one row per stored document: its id, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is an array of token ids or, if ``packed`` is true, a binary value of little-endian uint32 ids.
    The read fails if any block has a checksum mismatch.
    """
    shards_df = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "start")
    )
    joined_df = _stored_blocks(spark, path).join(shards_df, "shard")
    blocks_df = joined_df.select(
        (col("start") + col("offset")).alias("start"), "doc_ids", "lengths", "data"
    )
    schema = f"id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        blocks_df, partial(_read_blocks, packed=packed), schema
    ).withColumnRenamed("id", id_column)
