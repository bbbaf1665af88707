"""Tests that character models match the Kneser-Ney formula, classify held-out texts and reject unknown languages."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import make_corpus, edge_case_rows, generate_text
from touchtally.llm import kneser_ney, language_id, queries

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def reference_ngrams(text, order):
    symbols = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [symbols[i : i + order] for i in range(len(symbols) - order + 1)]


def reference_cross_entropy(train_texts, text, order):
    counts_by_order = [
        Counter(
            ngram
            for train_text in train_texts
            for ngram in reference_ngrams(train_text, order)
        )
    ]
    while len(counts_by_order) < order:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def prob(ngram):
        if not ngram:
            return 1 / kneser_ney.ALPHABET_SIZE
        counts = counts_by_order[len(ngram) - 1]
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        next_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not next_counts:
            return prob(ngram[1:])
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(next_counts) * prob(ngram[1:])
        ) / sum(next_counts)

    ngrams = reference_ngrams(text, order)
    return -sum(math.log2(prob(ngram)) for ngram in ngrams) / len(ngrams)


def fit_char_model(spark, train_texts, order, capacity):
    df = make_corpus(
        spark, [("all", text) for text in train_texts], "group string, text string"
    ).select("group", "text")
    return kneser_ney.estimate(kneser_ney.count_ngrams(df, order), order, capacity)[
        "all"
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_text(seed, 10 + seed % 90, lang), lang)
        for seed in range(200)
        for lang in ("en", "de")
    ]
    rows += [
        (None, None, "fr"),
        (1, "123", "es"),
        (2, generate_text(0, 50, "fi"), None),
    ]
    return language_id.fit_language_identifier(
        make_corpus(spark, rows, LABELLED_SCHEMA)
    )


@pytest.mark.parametrize("order", [2, 4])
def test_cross_entropy_matches_reference(spark, spread_out, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "SYMBOLS_PER_STEP", 17)
    train_texts = [generate_text(seed, 12) for seed in range(40)] + ["", "12, 13!"]
    texts = [generate_text(99, 20), "The 2 OTHERS... über", generate_text(1, 5, "el")]
    entropies, _ = kneser_ney.cross_entropies(
        pa.array(texts), [fit_char_model(spark, train_texts, order, 10**6)]
    )
    assert entropies[:, 0] == pytest.approx(
        [reference_cross_entropy(train_texts, text, order) for text in texts], rel=1e-5
    )


def test_pruned_model_probabilities_sum_to_one(spark):
    model = fit_char_model(spark, [generate_text(seed) for seed in range(40)], 3, 60)
    assert 10 < len(model.shares.hashes) <= 60
    assert model.shares.values.sum() + model.backoffs.values.sum() == pytest.approx(
        len(model.backoffs.hashes)
    )


def test_prunes_only_above_total_capacity_regardless_of_label_count(spark):
    rows = [(seed, generate_text(seed), "en") for seed in range(40)] + [
        (n, "ab", f"stray{n}") for n in range(20)
    ]
    ngrams = {
        (lang, ngram[i:])
        for _, text, lang in rows
        for ngram in reference_ngrams(text, 4)
        for i in range(4)
    }
    unpruned_counts = Counter(lang for lang, _ in ngrams)

    def count_stored_ngrams(capacity):
        fitted = language_id.fit_language_identifier(
            make_corpus(spark, rows, LABELLED_SCHEMA), capacity=capacity
        )
        return Counter(
            dict(
                zip(
                    fitted.languages,
                    (len(model.shares.hashes) for model in fitted.models),
                    strict=True,
                )
            )
        )

    assert count_stored_ngrams(len(ngrams)) == unpruned_counts
    assert list(unpruned_counts - count_stored_ngrams(len(ngrams) - 1)) == ["en"]


def test_identifies_known_languages_and_rejects_unknown(identifier):
    assert identifier.languages == ["de", "en"]
    for lang, is_unknown in [("en", False), ("de", False), ("fi", True), ("el", True)]:
        predictions = identifier.judge(
            pa.array(
                [generate_text(1000 + seed, 30 + seed, lang) for seed in range(100)]
            )
        ).to_pylist()
        assert all(
            row["rejected"] == is_unknown == (row["score"] < 0.5) for row in predictions
        )
        assert all(
            0 <= row["score"] <= 1 and (is_unknown or row["lang"] == lang)
            for row in predictions
        )


def test_prediction_uses_full_text(identifier):
    assert (
        identifier.judge(
            pa.array([f"{generate_text(1, 2000)} {generate_text(2, 30_000, 'de')}"])
        )[0]["lang"].as_py()
        == "de"
    )


def test_edge_case_rows(spark, spread_out, identifier):
    docs = make_corpus(spark, [*edge_case_rows(), (9, "12 + 13"), (10, "\u0301")])
    predictions = docs.select(
        "doc_id", identifier.identify("text").alias("found")
    ).collect()
    assert sorted(
        row.doc_id for row in predictions if tuple(row.found) == ("und", 0.0, True)
    ) == [1, 2, 3, 9, 10]
    accepted_df = language_id.drop_rejected(docs, identifier)
    assert accepted_df.columns == docs.columns
    assert Counter(row.doc_id for row in accepted_df.collect()) == Counter(
        [-5, 5, 5, 6, 6, None, None, 7, 2**62]
    )


def test_untrained_identifier_returns_undetermined_without_rejecting_valid_text(spark):
    identifier = language_id.fit_language_identifier(
        make_corpus(spark, [], LABELLED_SCHEMA)
    )
    assert [
        tuple(row.values())
        for row in identifier.judge(pa.array(["a", None])).to_pylist()
    ] == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]


def test_sample_corpus(spark, sample_dir, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(labels)
        and 0.25 < len(held_out) / len(predictions) < 0.42
    )
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.005 * len(held_out)
