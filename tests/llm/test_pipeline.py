"""Tests that each corpus pipeline stage transforms the output of the previous stage."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import make_corpus, edge_case_rows, generate_text
from touchtally.llm import queries
from touchtally.storage.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def run_stages(spark, rows):
    docs = make_corpus(spark, rows, DOCUMENTS_SCHEMA)
    input_columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    return results


def test_each_stage_handles_injected_and_edge_case_rows(spark):
    languages = ["en", "de"]
    sources = ["a", "a", "a", "b", None]
    rows = [
        (n, generate_text(n, 900, languages[n % 2]), languages[n % 2], sources[n % 5])
        for n in range(100, 400)
    ]
    rows += [
        (500, generate_text(0, 200, "el"), None, "a"),
        (501, rows[0][1], "en", "b"),
        (502, rows[2][1].upper(), "en", "b"),
    ]
    rows += [(doc_id, text, None, "a") for doc_id, text in edge_case_rows()]
    results = run_stages(spark, rows)
    id_counts = [
        Counter(row[0] for row in stage_rows) for stage_rows in [rows, *results]
    ]
    (
        input_ids,
        known_language_ids,
        exact_dedup_ids,
        near_dedup_ids,
        mixed_ids,
        encoded_ids,
    ) = id_counts
    assert input_ids - known_language_ids == Counter([500, 1, 2, 3, 4, 8])
    assert known_language_ids - exact_dedup_ids == Counter([100, 5, 5, None])
    assert exact_dedup_ids - near_dedup_ids == Counter([502])
    assert (
        set(mixed_ids) < set(near_dedup_ids)
        and max(mixed_ids.values()) == 3
        and encoded_ids == mixed_ids
    )

    word_counts = Counter()
    for row in results[3]:
        word_counts[row.source] += len(row.text.split())
    assert (
        word_counts["b"] == pytest.approx(2 * word_counts["a"], rel=0.03)
        and word_counts[None] > word_counts["b"]
    )
    tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_file(queries.PIECE_MODEL)
    )
    assert sorted(tokenizer.decode(row.ids) for row in results[4]) == sorted(
        row.text for row in results[3]
    )


def test_empty_table(spark):
    assert run_stages(spark, []) == [[]] * 5


def test_sample_corpus(spark, sample_dir, sample_texts):
    output_rows = (
        corpus_pipeline.run(spark, sample_dir).select("doc_id", "lossless").collect()
    )
    texts = dict(sample_texts)
    output_ids = {row.doc_id for row in output_rows}
    assert all(row.lossless for row in output_rows)
    assert (
        len({texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > 0.6 * len(texts)
    )
