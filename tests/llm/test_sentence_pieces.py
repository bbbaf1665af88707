"""Tests that encoding matches SentencePiece without dropout, and varies but still round-trips with dropout."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from touchtally.llm import merge_dropout, queries
from touchtally.llm.sentence_pieces import decode_pieces, encode_pieces

FRAGMENTS = [*"  \n\r\t=-ae7é日😀\x00", " " * 9, "the", "tion", "a" * 40, "<s>"]


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(library):
    return merge_dropout.MergeModel(library.serialized_model_proto())


def encode(model, texts, dropout, seed=0):
    return model.encode(
        texts, np.random.default_rng(seed).integers(1 << 62, size=len(texts)), dropout
    ).to_pylist()


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(database=None, deadline=None, max_examples=200)
def test_encoding_matches_sentencepiece_and_round_trips(model, library, texts):
    assert encode(model, texts, 0.0) == library.encode(texts)
    assert [library.decode(ids) for ids in encode(model, texts, 0.4)] == texts


def test_vectorized_encoding_matches_per_word_encoding(model, monkeypatch):
    texts = [
        generate_text(seed, 300, language)
        for seed, language in enumerate(["en", "de", "el"])
    ] + ["a" * 60 + " " * 50]
    vectorized_ids = encode(model, texts, 0.3)
    monkeypatch.setattr(merge_dropout, "WORD_LENGTHS", (1,))
    monkeypatch.setattr(merge_dropout, "SYMBOLS_IN_STEP", 333)
    assert encode(model, texts, 0.3) == vectorized_ids


def test_token_count_with_dropout_matches_sentencepiece(model, library):
    text = generate_text(0, 20_000)
    for dropout in (0.1, 0.5):
        reference_ids = library.encode(text, enable_sampling=True, alpha=dropout)
        assert len(encode(model, [text], dropout)[0]) == pytest.approx(
            len(reference_ids), rel=0.015
        )
    assert len(encode(model, [text], 1.0)[0]) == len(text) + 1


def test_edge_case_rows_round_trip(spark, spread_out, model_file):
    encoded_df = encode_pieces(make_corpus(spark, edge_case_rows()), model_file)
    assert all(
        row.lossless and row.n_pieces == len(row.ids) for row in encoded_df.collect()
    )
    assert to_sorted_tuples(decode_pieces(encoded_df, model_file)) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )


def test_encoding_depends_only_on_seed_id_and_text(spark, model_file):
    docs = make_corpus(spark, [(doc_id, generate_text(0)) for doc_id in range(20)])
    baseline = to_sorted_tuples(encode_pieces(docs, model_file))
    assert len({tuple(row[1]) for row in baseline}) == 20
    assert to_sorted_tuples(encode_pieces(docs.coalesce(1), model_file)) == baseline
    assert to_sorted_tuples(encode_pieces(docs, model_file, seed=1)) != baseline


def test_decoding_handles_null_special_and_invalid_ids(spark, model_file, library):
    rows = [
        (1, None),
        (2, [1, *library.encode("hi"), None, -4, 10**6, 2]),
        (3, [library.piece_to_id("<0xE2>")]),
    ]
    decoded_df = decode_pieces(
        make_corpus(spark, rows, "doc_id bigint, ids array<int>"), model_file
    )
    assert to_sorted_tuples(decoded_df) == [(1, ""), (2, "hi"), (3, "\ufffd")]


def test_empty_table(spark, model_file):
    assert encode_pieces(make_corpus(spark, []), model_file).collect() == []


def test_sample_corpus(spark, sample_dir, sample_texts, library):
    encoded_rows = queries.sampled_pieces(spark, sample_dir).toArrow().to_pylist()
    assert sorted(
        (row["doc_id"], library.decode(row["ids"])) for row in encoded_rows
    ) == sorted(sample_texts)
