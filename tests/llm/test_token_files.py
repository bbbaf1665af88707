"""Test that token IDs round-trip through storage and match the tokenizer output."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from touchtally.llm import queries, word_cache
from touchtally.llm.range_coder import CorruptBlockError, decode_block, encode_block
from touchtally.llm.token_files import read_tokens, write_tokens
from touchtally.llm.word_cache import CachedTokenizer

FRAGMENTS = [
    *"  \n\t.,'sa7é!\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000日",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def both_tokenizers(request):
    tokenizer_json = Path(queries.tokenizer_file(request.param)).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), CachedTokenizer(tokenizer_json)


def reference_token_ids(tokenizer_file, rows):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, [*encoding.ids, 0])
        for (doc_id, _), encoding in zip(rows, encodings, strict=True)
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=8,
    )
)
@settings(database=None, deadline=None, max_examples=400)
def test_cached_tokenizer_matches_uncached(both_tokenizers, texts):
    uncached, cached = both_tokenizers
    ids, offsets = cached.encode(pa.array(texts))
    expected = [uncached.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected


def test_cached_tokenizer_handles_full_cache_and_invalid_utf8(
    both_tokenizers, monkeypatch
):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 5000)
    uncached, cached = both_tokenizers
    # The second text is deliberately invalid UTF-8.
    for text in [
        generate_text(0, 500).encode(),
        b"cut \xe2\x82 off\xff, here",
        generate_text(0, 900).encode(),
    ]:
        expected = uncached.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        assert cached.encode(pa.array([text]))[0].tolist() == expected


@pytest.mark.parametrize("count", [1, 2, 511, 513, 200_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 250_000])
def test_blocks_round_trip(count, vocabulary):
    ids = np.random.default_rng(count).integers(vocabulary, size=count)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    first, second = rng.integers(32, size=(2, 100_000))

    def bits_per_group(*columns):
        return 8 * len(encode_block(np.column_stack(columns).ravel())) / len(first)

    assert bits_per_group(first * (second == 0)) < 0.7
    assert bits_per_group(first, 100 + first) < 5 + 1.7
    assert bits_per_group(first, 100 + second, 200 + (first + second) % 32) < 10 + 4.2


def test_decode_rejects_corrupt_blocks():
    block = encode_block(np.arange(2000) % 50)
    # Deliberately corrupted copies: one bit flip per block section, plus a truncated block.
    for corrupted in [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in (0, 5, 9, 25, 90)
    ] + [block[:-1]]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted)


def test_edge_case_rows_round_trip_across_shards_and_blocks(
    spark, spread_out, tmp_path, tokenizer_file
):
    rows = edge_case_rows() + [(100 + i, generate_text(i, i)) for i in range(200)]
    write_tokens(
        make_corpus(spark, rows), str(tmp_path), tokenizer_file, block_tokens=1500
    )
    stored = read_tokens(spark, str(tmp_path)).collect()
    stored.sort(key=lambda row: row.start)
    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in rows), key=lambda key: (key is None, key)
    )
    assert [row.start for row in stored] == np.cumsum(
        [0] + [row.n_tokens for row in stored[:-1]]
    ).tolist()
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in stored
    ) == to_sorted_tuples(reference_token_ids(tokenizer_file, rows))
    assert (
        spark.read.parquet(f"{tmp_path}/blocks").count()
        > spark.read.parquet(f"{tmp_path}/shards").count()
        > 4
    )


def test_empty_table(spark, tmp_path, tokenizer_file):
    write_tokens(make_corpus(spark, []), str(tmp_path), tokenizer_file)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_sample_corpus(spark, sample_dir, sample_texts, tokenizer_file):
    expected, start = [], 0
    for doc_id, ids in reference_token_ids(tokenizer_file, sorted(sample_texts)):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, sample_dir).collect()))
        == expected
    )
