"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    floor,
    octet_length,
    regexp_extract,
    sha2,
    transform,
    when,
)

from touchtally.llm import (
    exact_dedup,
    language_id,
    mixing,
    pii,
    sentence_pieces,
    simhash,
    suffix_dedup,
    token_files,
    top_k,
    url_filter,
)
from touchtally.llm.documents import word_count
from touchtally.llm.pii_spans import KINDS
from touchtally.llm.url_filter import ALLOW, BLOCK, ListedRule
from touchtally.scale.ordering import with_global_position
from touchtally.scale.skew import salted_join
from touchtally.storage.workspace import materialize, resolve_output_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
PASSAGE_BYTES = 400
MAX_REPEATS, WEIGHT_CYCLE = 3, 3
MERGE_DROPOUT = 0.1
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

LISTED_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def plan_source_mix(docs: DataFrame, size: Column) -> mixing.MixPlan:
    """Plan a corpus-sized mix with source weights cycling 1, 2, 3, 1, ... in name order, nulls last."""
    ranked = with_global_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = ranked.select(
        "source", ((col("position") - 1) % WEIGHT_CYCLE + 1).alias("weight")
    )
    return mixing.plan_mix(
        docs, weights, size, array("source"), max_repeats=MAX_REPEATS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings and return per-document counts and a hash of the rest."""
    deduplicated = suffix_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir), PASSAGE_BYTES, keep_first=False
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of those marked ``certain``."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir)
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return pii.find_personal_data(
        docs, pii.fit_pii_model(pii.generate_synthetic_annotations(docs))
    ).select(
        "doc_id",
        *map(count_certain_spans, KINDS),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label each ``url`` by its trailing document id: ``blocked`` if toxic or low quality, null if unlabelled."""
    doc_id = regexp_extract(
        url_filter.extract_path(col("url")), r"/([0-9]+)(?:/|\.html)?$", 1
    ).try_cast("bigint")
    block_labels = labels.select(
        "doc_id", ((col("toxic") == 1) | (col("quality") == 0)).alias("blocked")
    )
    return salted_join(
        pages.select("url", doc_id.alias("doc_id")), block_labels, ["doc_id"]
    ).drop("doc_id")


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Classify pages as allowed or blocked using ``LISTED_RULES``, falling back to rules mined from labelled URLs.

    ``labelled`` has ``url`` and ``blocked`` columns and defaults to the ``labelled_urls`` of the data directory.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    if labelled is None:
        labelled = labelled_urls(pages, read_corpus_table(spark, data_dir, "labels"))
    return url_filter.classify_urls(
        pages, url_filter.mine_rules(labelled), LISTED_RULES
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as range-coded token ids, then read back each document's offset, length and checksum."""
    path = resolve_output_path(spark, output_dir, "token_ids")
    token_files.write_tokens(
        read_corpus_table(spark, data_dir),
        path,
        tokenizer_file(BYTE_TOKENIZER, tokenizer_dir),
    )
    stored_tokens = token_files.read_tokens(spark, path, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the largest id as the canonical document."""
    return exact_dedup.exact_duplicate_groups(
        read_corpus_table(spark, data_dir), keep="largest"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantised inner product for each vector whose id is divisible by 50."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    return top_k.top_k_inner_products(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    doc_sizes = materialize(
        read_corpus_table(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    plan = plan_source_mix(doc_sizes, col("size"))
    # Wrap the join key in an array to make the join null-safe.
    doc_copies, targets = (
        df.withColumn("source", array("source"))
        for df in (plan.with_copies(doc_sizes), plan.targets)
    )
    return salted_join(doc_copies, targets, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids with BPE dropout, and whether they round-trip to its text."""
    model_file = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode_pieces(
        read_corpus_table(spark, data_dir), model_file, MERGE_DROPOUT
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third of documents marked ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    identifier = language_id.fit_language_identifier(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), identifier.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


NAMED_QUERIES = (
    exact_duplicate_groups,
    near_duplicate_groups,
    repeated_passages,
    predicted_languages,
    personal_data,
    url_verdicts,
    source_mix,
    top_inner_products,
    sampled_pieces,
    stored_token_ids,
)
