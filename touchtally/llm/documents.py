"""Row keys that identify the documents in a corpus, even when ids are null or duplicated."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

from touchtally.scale.bloom import might_contain

ROW_KEY_TYPE = "struct<no_id: boolean, id: bigint, text_hash: bigint>"

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(col(column), lit(""))


def word_count(column: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("bigint")


def row_key(doc_id: Column, text_hash: Column) -> Column:
    """A key that sorts rows by id, with null last, and separates different texts under one id."""
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.cast("bigint").alias("id"),
        text_hash.alias("text_hash"),
    )


def document_row_key(id_column: str, text_column: str) -> Column:
    """Build a document's ``row_key`` from its id and text columns."""
    return row_key(col(id_column), xxhash64(text_or_empty(text_column)))


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def select_rows_by_key(
    docs: DataFrame,
    keys: DataFrame,
    duplicate_hashes: DataFrame,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` in the single-column DataFrame ``keys``.

    ``duplicate_hashes`` must contain the text hash of every row to drop. Rows with other texts bypass the shuffle.
    """
    key = temp_column_name("row")
    keyed_docs = docs.withColumn(key, document_row_key(id_column, text_column))
    is_candidate = might_contain(col(key)["text_hash"], duplicate_hashes)
    # Duplicate rows are dropped map-side before the shuffle, which the join then reuses.
    deduplicated = (
        keyed_docs.filter(is_candidate)
        .dropDuplicates([key])
        .join(keys.toDF(key), key, "left_semi")
    )
    return keyed_docs.filter(~is_candidate).drop(key).union(deduplicated.drop(key))
