"""Tests that PII is detected and similar non-PII text is preserved. All addresses and numbers are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from touchtally.llm import pii, queries
from touchtally.llm.boosting import fit_trees, logistic, fit_platt_scaling
from touchtally.llm.pii_examples import make_example
from touchtally.llm.pii_spans import KINDS, find_candidate_spans, find_certain_spans

FRAGMENTS = [
    *"@.-+ (1é_",
    "a",
    "b.c",
    "256",
    "007",
    "1.2.",
    "4111 1111 ",
    "11111111",
    "+49 30",
]


def reference_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def passes_luhn(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(
        pii.generate_synthetic_annotations(
            make_corpus(spark, [(n, generate_text(n)) for n in range(200)])
        )
    )


def redact_with_model(model, text):
    return model.scan(pa.array([text]))[0]["redacted"].as_py() or text


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(database=None, deadline=None, max_examples=1000)
def test_rule_based_spans_match_reference_regexes(text):
    assert find_certain_spans(text) == reference_spans(text)


def test_detects_adjacent_email_addresses():
    assert (
        find_certain_spans("a@b.c_d@e.f")
        == reference_spans("a@b.c_d@e.f")
        == [("email", 0, 5), ("email", 5, 11)]
    )


def test_trees_learn_feature_interaction_and_platt_scaling_recovers_parameters():
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(4000, 5))
    labels = (features[:, 0] > 3) != (features[:, 3] > 6)
    assert (
        (fit_trees(features[:3000], labels[:3000], 20).margins(features[3000:]) > 0)
        == labels[3000:]
    ).all()
    margins = rng.normal(0, 4, 50_000)
    outcomes = rng.random(50_000) < logistic(margins / 2 - 1)
    assert fit_platt_scaling(margins, outcomes) == pytest.approx((0.5, -1), abs=0.05)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("write to jo [at] example [dot] org today", "write to [EMAIL] today"),
        ("ask zoé.marí7@example.com now", "ask [EMAIL] now"),
        ("call (202) 555-0143 soon", "call [PHONE] soon"),
        (
            "seen 192[.]0[.]2[.]17 and 2001:db8:85a3::8a2e:7334 twice",
            "seen [IP] and [IP] twice",
        ),
        ("amex 3782 822463 10005.", "amex [CARD]."),
        ("both +1 (202) 555-0143 4111111111111111 here", "both [PHONE] [CARD] here"),
        ("paid 250 4111 1111 1111 1111 09/27 today", "paid 250 [CARD] 09/27 today"),
        ("row 17 3782 822463 10005 13 next", "row 17 [CARD] 13 next"),
        (
            "tel 020 7946 0958 020 7946 0959 020 7946 0960",
            "tel [PHONE] [PHONE] [PHONE]",
        ),
        ("row 17 020 7946 0958 13", "row 17 [PHONE] 13"),
        ("row 170 06 39 98 12 34 135", "row 170 [PHONE] 135"),
        ("row 17 06 39 98 12 34 13", "row 17 [PHONE] 13"),
        ("in 2024 4111 1111 1111 1111 2025 too", "in 2024 [CARD] 2025 too"),
        ("row 17 077009 900123 13", "row 17 [PHONE] 13"),
        ("row 17 3056 930902 5904 13 next", "row 17 [CARD] 13 next"),
        ("row 17 6205 5000 0000 0000 004 13 next", "row 17 [CARD] 13 next"),
    ],
)
def test_model_redacts_pii_missed_by_rules(model, text, expected):
    assert (
        redact_with_model(model, text)
        == expected
        != pii.redact(text, find_certain_spans(text))
    )


@pytest.mark.parametrize(
    "text",
    [
        "on 2024-03-17 10:15:00",
        "isbn 978-3-161-48410-0",
        "sum 1 250 000 units",
        "see 9807915762804491 too",
        "v 4.0.",
    ],
)
def test_hard_negatives_are_not_redacted(model, text):
    assert redact_with_model(model, text) == text


def test_every_digit_span_of_card_or_phone_length_is_a_candidate():
    lengths = [("card", size) for size in range(13, 20)] + [
        ("phone", size) for size in range(7, 16)
    ]
    expected = [
        (kind, 2 * start, 2 * (start + size) - 1)
        for kind, size in lengths
        for start in range(31 - size)
    ]
    assert sorted(find_candidate_spans(" ".join("0123456789" * 3))) == sorted(expected)


def test_detects_only_formatted_phone_number_in_numeric_table(model):
    table = " ".join(str(i % 97) for i in range(20_000))
    detected = model.scan(pa.array([f"{table} 202-555-0143 {table}"]))[0][
        "spans"
    ].as_py()
    spans = [(span["kind"], span["start"], span["end"]) for span in detected]
    assert spans == [("phone", len(table) + 1, len(table) + 13)]


def test_held_out_precision_and_recall(model):
    texts, annotations = zip(
        *(make_example(generate_text(seed, 40, "de"), seed) for seed in range(1500)),
        strict=True,
    )
    scan_results = model.scan(pa.array(texts)).to_pylist()
    indexed_spans = [
        (n, span) for n, row in enumerate(scan_results) for span in row["spans"]
    ]
    detected = {
        (n, span["kind"], span["start"], span["end"]): span for n, span in indexed_spans
    }
    expected = {(n, *span) for n, spans in enumerate(annotations) for span in spans}
    model_spans = {key for key, span in detected.items() if not span["certain"]}
    assert len(expected & detected.keys()) >= 0.96 * len(expected)
    assert len(model_spans & expected) >= 0.96 * len(model_spans) > 0.4 * len(expected)


def test_edge_case_rows(spark, spread_out, model):
    rows = [*edge_case_rows(), (20, "7" * 9000 + ".1.1.1"), (21, "a." * 9000 + "@")]
    docs = make_corpus(
        spark, [*rows, (22, f"{generate_text(0, 50_000)} 😀 a@b.example")]
    )
    expected = [(doc_id, text or "") for doc_id, text in rows] + [
        (22, f"{generate_text(0, 50_000)} 😀 [EMAIL]")
    ]
    assert to_sorted_tuples(
        pii.find_personal_data(docs, model).select("doc_id", "redacted")
    ) == sorted(expected, key=repr)


def test_empty_table(spark):
    docs = make_corpus(spark, [])
    untrained_model = pii.fit_pii_model(pii.generate_synthetic_annotations(docs))
    assert pii.find_personal_data(docs, untrained_model).collect() == []
    assert redact_with_model(untrained_model, "to a@b.example") == "to [EMAIL]"


def test_sample_corpus(spark, sample_dir, sample_texts):
    rows_by_doc_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    assert len(rows_by_doc_id) == len(sample_texts)
    for doc_id, text in sample_texts:
        spans, row = reference_spans(text), rows_by_doc_id[doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]{2}", text)
