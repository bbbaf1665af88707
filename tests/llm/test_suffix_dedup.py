"""Test repeated passage removal against a dictionary-based sliding-window reference."""

import hashlib
import os
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from touchtally.llm import queries
from touchtally.llm.suffix_array import longest_previous_factors, sort_suffixes
from touchtally.llm.suffix_dedup import remove_repeated_passages


def reference_passage_removal(rows, window_size, keep_first):
    """Return (doc_id, byte length, removed spans, remaining bytes) for each row."""
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0]))
    ]
    counts, first_seen = Counter(), {}
    for row in texts:
        for offset in range(len(row[1]) - window_size + 1):
            counts[window_hash := hash(row[1][offset : offset + window_size])] += 1
            if keep_first:
                first_seen.setdefault(window_hash, (row, offset))
    result = []
    for row in texts:
        doc_id, text = row
        is_removed = np.zeros(len(text), bool)
        for offset in range(len(text) - window_size + 1):
            window_hash = hash(text[offset : offset + window_size])
            if (
                first_seen[window_hash] != (row, offset)
                if keep_first
                else counts[window_hash] > 1
            ):
                is_removed[offset : offset + window_size] = True
        spans = [match.span() for match in re.finditer(b"\x01+", is_removed.tobytes())]
        result.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
            )
        )
    return sorted(result, key=repr)


def run_passage_removal(spark, rows, *args, **options):
    result = remove_repeated_passages(
        make_corpus(spark, rows), *args, **options
    ).collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )


@given(st.text("ab\x00é", min_size=8, max_size=60))
@settings(database=None, deadline=None)
def test_longest_previous_factors(text):
    data, depth = text.encode(), 6
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    assert [windows[i] for i in suffix_array] == sorted(windows)
    for i, (length, source) in enumerate(
        zip(*longest_previous_factors(suffix_array, lcp), strict=True)
    ):
        assert length == max(
            (len(os.path.commonprefix([windows[i], other])) for other in windows[:i]),
            default=0,
        )
        assert length == 0 or (
            source < i and windows[source][:length] == windows[i][:length]
        )


def test_keeps_first_occurrence_and_respects_document_boundaries(spark):
    rows = [(2, "xx abcdef yy"), (1, "-abcdef+"), (3, "abc"), (4, "def"), (5, "abcde")]
    assert [row[3] for row in run_passage_removal(spark, rows, 6)] == [
        b"-abcdef+",
        b"xx  yy",
        b"abc",
        b"def",
        b"abcde",
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_case_rows_match_reference(spark, spread_out, keep_first):
    passage = generate_text(20, 90)
    rows = [
        *edge_case_rows(),
        (30, "ab " * 900),
        (31, f"{passage} {generate_text(21)} {passage}"),
        (32, passage[:399] + "!"),
    ]
    rows += [(33, passage[:400]), (34, "é" + generate_text(6, 60_000)[130_700:131_600])]
    assert run_passage_removal(
        spark, rows, 400, keep_first
    ) == reference_passage_removal(rows, 400, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_splitting_oversized_buckets_preserves_result(spark, spread_out, keep_first):
    rng, passage = Random(1), generate_text(0, 30)
    rows = [
        (i, f"{generate_text(i, 8)}{passage[i % 7 :]}{generate_text(-i, 9)}")
        for i in range(1, 120)
    ]
    rows += [(200 + i, "".join(rng.choices("ab", [9, 1], k=300))) for i in range(20)]
    assert run_passage_removal(
        spark, rows, 48, keep_first, bucket_windows=60
    ) == reference_passage_removal(rows, 48, keep_first)


def test_empty_table(spark):
    assert run_passage_removal(spark, []) == []


def test_sample_corpus(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in reference_passage_removal(
            sample_texts, 400, False
        )
    ]
    assert to_sorted_tuples(queries.repeated_passages(spark, sample_dir)) == sorted(
        expected, key=repr
    )
