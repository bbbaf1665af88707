"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Strict rules produce the spans marked ``certain``. Looser patterns then generate overlapping candidates, which
boosted trees score on format and context and calibrated thresholds filter. Detection is a single scan with no shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from touchtally.llm.batches import (
    Batches,
    as_bytes,
    as_strings,
    map_batches,
    make_text_udf,
)
from touchtally.llm.boosting import BoostedTrees, fit_trees, logistic, fit_platt_scaling
from touchtally.llm.documents import text_or_empty
from touchtally.llm.pii_examples import make_example
from touchtally.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_certain_spans,
    features,
)
from touchtally.storage.workspace import materialize, temporary_copies

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

CALIBRATION_FOLDS = 4
CANDIDATES_PER_CHUNK = 4096
PROSE_CHARS = 400

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_FINDINGS_TYPE = pa.list_(
    pa.struct([*_SPAN_FIELDS, ("certain", pa.bool_()), ("probability", pa.float64())])
)
_CANDIDATE_TYPE = pa.struct(
    {
        "features": pa.list_(pa.int8()),
        "label": pa.bool_(),
        "origin": pa.int64(),
        "at": pa.int32(),
    }
)
_RESULT_SCHEMA = """spans array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>,
    redacted string"""


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _select_non_overlapping_spans(
    text_length: int, certain_spans: list[Span], scores: dict[Span, float]
) -> list[Span]:
    """Greedily select non-overlapping candidates by probability, omitting those fully covered by certain spans."""
    certain_mask = np.zeros(text_length, bool)
    candidate_mask = np.zeros(text_length, bool)
    selected = []
    for _, start, end in certain_spans:
        certain_mask[start:end] = True
    for span in sorted(
        scores, key=lambda span: (-scores[span], span.start - span.end, span)
    ):
        if not candidate_mask[span.start : span.end].any():
            candidate_mask[span.start : span.end] = True
            if not certain_mask[span.start : span.end].all():
                selected.append(span)
    return selected


@dataclass(frozen=True)
class PiiModel:
    """Boosted-tree PII classifier with Platt scaling and a redaction threshold for each kind."""

    trees: BoostedTrees | None
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        return logistic(
            self.slope * self.trees.margins(feature_matrix) + self.intercept
        )

    def _accepted(self, text: str) -> dict[Span, float]:
        accepted = {}
        candidates = find_candidate_spans(text)
        while self.trees and (spans := list(islice(candidates, CANDIDATES_PER_CHUNK))):
            probs = self.probabilities(
                np.array([features(text, span) for span in spans])
            )
            meets_threshold = probs >= [self.thresholds[span.kind] for span in spans]
            accepted.update(
                compress(zip(spans, probs.tolist(), strict=True), meets_threshold)
            )
        return accepted

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's PII spans and its redacted form, which is null if there are no spans."""
        findings = [[] for _ in range(len(texts))]
        redacted = [None] * len(texts)
        matched_rows = pc.indices_nonzero(
            pc.match_substring_regex(as_bytes(texts), PREFILTER_PATTERN)
        )
        for row, text in zip(
            matched_rows.to_pylist(), as_strings(texts.take(matched_rows)), strict=True
        ):
            certain, scores = find_certain_spans(text), self._accepted(text)
            predicted = _select_non_overlapping_spans(len(text), certain, scores)
            spans = [(*span, True, 1.0) for span in certain] + [
                (*span, False, scores[span]) for span in predicted
            ]
            findings[row] = sorted(
                spans, key=lambda span: (KINDS.index(span[0]), span[1:])
            )
            redacted[row] = redact(text, certain + predicted) if spans else None
        columns = [pa.array(findings, _FINDINGS_TYPE), pa.array(redacted, pa.string())]
        return pa.StructArray.from_arrays(columns, ["spans", "redacted"])


def _sample_by_hash(df: DataFrame, sample_size: int, total_rows: int) -> DataFrame:
    """Sample about ``sample_size`` rows by the ``draw`` hash column, so the result is independent of partitioning."""
    return df.filter(
        shiftrightunsigned("draw", 11) < sample_size / max(total_rows, 1) * 2.0**53
    )


def _generate_examples(batches: Batches) -> Batches:
    for batch in batches:
        examples = map(
            make_example, as_strings(batch["prose"]), batch["draw"].to_pylist()
        )
        texts, spans = zip(*examples, strict=True)
        yield pa.record_batch(
            {
                "text": pa.array(texts),
                "spans": pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
            }
        )


def generate_synthetic_annotations(
    docs: DataFrame,
    num_examples: int = 10_000,
    seed: int = 0,
    text_column: str = "text",
) -> DataFrame:
    """Generate about ``num_examples`` annotated texts for ``fit_pii_model``, using sampled corpus words as context."""
    num_docs = docs.count()
    text = text_or_empty(text_column)
    snippets = docs.select(
        substring(text, 1, PROSE_CHARS).alias("prose"),
        xxhash64(text, lit(seed)).alias("draw"),
    )
    repeat_index = explode(
        sequence(lit(1), lit(max(1, num_examples // max(num_docs, 1))))
    )
    sampled = (
        _sample_by_hash(snippets, num_examples, num_docs)
        .distinct()
        .withColumn("use", repeat_index)
    )
    return map_batches(
        sampled.select("prose", xxhash64("draw", "use").alias("draw")),
        _generate_examples,
        ANNOTATED_SCHEMA,
    )


def _label_candidates(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for text, spans, text_hash in zip(*batch.to_pydict().values(), strict=True):
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in spans or []
                if span
            }
            rows += [
                (features(text, span), span in true_spans, text_hash, span.start)
                for span in find_candidate_spans(text)
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _CANDIDATE_TYPE))


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets ``precision`` on held-out data, or 1.0 if none does."""
    for threshold in np.arange(50, 100) / 100:
        if labels[probs >= threshold].sum() >= precision * (probs >= threshold).sum():
            return float(threshold)
    return 1.0


@temporary_copies()
def fit_pii_model(
    annotated: DataFrame, max_candidates: int = 40_000, precision: float = 0.98
) -> PiiModel:
    """Train on a sample of at most ``max_candidates`` candidates from texts with ground-truth ``spans``.

    Candidates from a quarter of the texts are held out to calibrate the probabilities and tune each kind's
    threshold to the target ``precision``. With no training candidates, the model reports only strict rule matches.
    """
    texts = annotated.select(text_or_empty("text").alias("text"), "spans").withColumn(
        "text_hash", xxhash64("text")
    )
    schema = "features array<tinyint>, label boolean, origin bigint, at int"
    candidates = materialize(
        map_batches(texts, _label_candidates, schema).withColumn("draw", xxhash64("*"))
    )
    sample = (
        _sample_by_hash(candidates, max_candidates, candidates.count())
        .orderBy("draw")
        .limit(max_candidates)
        .toArrow()
    )
    held_out = sample["origin"].to_numpy() % CALIBRATION_FOLDS == 0
    if held_out.all():
        return PiiModel(None, 1.0, 0.0, {})
    feature_matrix, labels = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1),
        sample["label"].to_numpy(),
    )
    trees = fit_trees(feature_matrix[~held_out], labels[~held_out])
    feature_matrix, labels = feature_matrix[held_out], labels[held_out]
    slope, intercept = fit_platt_scaling(
        margins := trees.margins(feature_matrix), labels
    )
    probs = logistic(slope * margins + intercept)
    kind_ids = feature_matrix[:, 0]
    thresholds = {
        kind: _threshold_for_precision(
            probs[kind_ids == i], labels[kind_ids == i], precision
        )
        for i, kind in enumerate(KINDS)
    }
    return PiiModel(trees, slope, intercept, thresholds)


def find_personal_data(
    docs: DataFrame,
    model: PiiModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, the PII ``spans`` in its full text and the ``redacted`` text.

    Each span has a ``kind``, ``start`` and ``end`` (code points, end exclusive), a ``certain`` flag and a
    ``probability``; spans are ordered by ``KINDS``, then start. Certain spans are always kept. Overlapping candidates
    are resolved by highest probability, then longest span. Null text is treated as empty, and ids may be null or
    duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    scanned = texts.withColumn(
        "found", make_text_udf(model.scan, _RESULT_SCHEMA, 1 << 22)("text")
    )
    return scanned.select(
        col("id").alias(id_column),
        "found.spans",
        coalesce("found.redacted", "text").alias("redacted"),
    )
