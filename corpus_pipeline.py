"""Five-stage pipeline from raw documents to training tokens. Each stage's output is materialized as Parquet.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from touchtally.llm import exact_dedup, language_id, queries, sentence_pieces, simhash
from touchtally.llm.documents import word_count
from touchtally.session import start_session
from touchtally.storage.workspace import release, temporary_copies


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled documents; drop unrecognized or null texts and those without letters."""
    return language_id.drop_rejected(docs, language_id.fit_language_identifier(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash connected component. Texts without words form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so each source, including null, meets its target word share. Upsampled rows keep their id."""
    return queries.plan_source_mix(docs, word_count("text")).draw(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids with BPE dropout, verified by decoding. Null or empty text yields no ids."""
    return sentence_pieces.encode_pieces(
        docs, queries.tokenizer_file(queries.PIECE_MODEL), queries.MERGE_DROPOUT
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = queries.read_corpus_table(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        with temporary_copies() as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(start_session("touchtally corpus pipeline"), args.data_dir).write.parquet(
        args.output_dir
    )
