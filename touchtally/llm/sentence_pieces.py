"""SentencePiece encoding with seeded BPE dropout, and decoding."""

from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from touchtally.llm.batches import (
    Batches,
    as_bytes,
    as_strings,
    byte_lengths,
    map_batches,
    chunk_slices,
)
from touchtally.llm.documents import text_or_empty
from touchtally.llm.merge_dropout import MergeModel

CHUNK_SIZE = 1 << 20


@lru_cache(maxsize=1)
def _load_model(content: bytes) -> MergeModel:
    return MergeModel(content)


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    content = Path(model_file).read_bytes()
    # Fail fast on the driver if the model is unsupported, rather than in every task.
    _load_model(content)
    return df.sparkSession.sparkContext.broadcast(content)


def _encode_batches(batches: Batches, content: Broadcast, dropout: float) -> Batches:
    for batch in batches:
        model = _load_model(content.value)
        for chunk in chunk_slices(byte_lengths(batch["text"]), CHUNK_SIZE):
            doc_ids, texts, dropout_seeds = batch[chunk].columns
            piece_ids = model.encode(
                as_strings(texts), dropout_seeds.to_numpy(), dropout
            )
            lossless = pc.equal(as_bytes(model.decode(piece_ids)), as_bytes(texts))
            yield pa.record_batch(
                {
                    "id": doc_ids,
                    "ids": piece_ids,
                    "n_pieces": piece_ids.value_lengths(),
                    "lossless": lossless,
                }
            )


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    dropout: float = 0.1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each row, returning its id, piece ``ids``, ``n_pieces`` and whether the text round-trips (``lossless``).

    Each candidate merge is skipped with probability ``dropout``; at 0 the ids match the sentencepiece library,
    except that a literal U+2581 is encoded as bytes to preserve it. Segmentation is deterministic given the seed,
    id and text, so reruns and duplicate rows get the same ids. Change the seed to resample for another epoch.

    ``model_file`` is a BPE model with byte fallback and only needs to be readable on the driver. Texts are never
    truncated; null and empty texts produce no ids. Only malformed UTF-8 fails to round-trip. Null ids are treated
    like any other id. Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    seeded_texts = texts.withColumn("key", xxhash64(lit(seed).cast("bigint"), "id"))
    encode = partial(
        _encode_batches, content=_broadcast_model(docs, model_file), dropout=dropout
    )
    encoded = map_batches(
        seeded_texts,
        encode,
        "id bigint, ids array<int>, n_pieces int, lossless boolean",
    )
    return encoded.withColumnRenamed("id", id_column)


def _decode_batches(batches: Batches, content: Broadcast) -> Batches:
    for batch in batches:
        for chunk in chunk_slices(
            batch["ids"].value_lengths().fill_null(0).to_numpy(), CHUNK_SIZE
        ):
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk],
                    "bytes": _load_model(content.value).decode(batch["ids"][chunk]),
                }
            )


def decode_pieces(
    encoded: DataFrame,
    model_file: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's piece ids, returning its id and ``text``.

    A null array decodes to an empty string. Null, control and unknown ids are skipped, and byte pieces that form
    invalid UTF-8 are replaced with U+FFFD.
    """
    pieces = encoded.select(
        col(id_column).cast("bigint").alias("id"), col(ids_column).alias("ids")
    )
    decoded = map_batches(
        pieces,
        partial(_decode_batches, content=_broadcast_model(pieces, model_file)),
        "id bigint, bytes binary",
    )
    return decoded.select(
        col("id").alias(id_column),
        make_valid_utf8(col("bytes").cast("string")).alias("text"),
    )
