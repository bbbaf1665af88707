"""Language identification that selects the character model with the lowest cross-entropy and rejects poor fits."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    greatest,
    least,
    lit,
    median,
    percentile,
    pmod,
    posexplode,
    sqrt,
    substr,
    when,
    xxhash64,
)

from touchtally.llm.batches import as_strings, make_text_udf
from touchtally.llm.documents import temp_column_name
from touchtally.llm.kneser_ney import (
    TEXT_BYTES_PER_CHUNK,
    CharModel,
    count_ngrams,
    cross_entropies,
    estimate,
)
from touchtally.scale.skew import salted_join
from touchtally.storage.workspace import materialize, temporary_copies

UNDETERMINED = "und"

# Labelled texts are split into this many folds; one is held out to calibrate the rejection threshold.
CALIBRATION_FOLDS = 8
MIN_CALIBRATION_TEXTS = 5
# Fallback (typical bits per symbol, margin, scatter) for languages with too few held-out texts.
DEFAULT_CALIBRATION = 4.0, 4.0, 1.0
# An unknown language is assumed to be within this many bits per symbol, even if all known ones are further away.
MAX_NEIGHBOUR_DISTANCE = 6.0
# Text length, in symbols, at which sampling noise and style contribute equally to cross-entropy variance.
SHORT_TEXT_LENGTH = 200


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models with their ``typical`` bits per symbol and rejection tolerances.

    The tolerance above ``typical`` combines a fixed ``margin`` with a ``scatter`` term that grows for short texts.
    """

    languages: list[str]
    models: list[CharModel]
    typical: np.ndarray
    margin: np.ndarray
    scatter: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Classify a batch of texts and return the struct described in ``identify``."""
        has_letters = np.array(
            [any(map(str.isalpha, text)) for text in as_strings(texts)]
        )
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = ~has_letters
        if self.models and has_letters.any():
            bits, lengths = cross_entropies(texts.filter(has_letters), self.models)
            best = bits.argmin(axis=1)
            min_bits = bits.min(axis=1)
            tolerance = np.hypot(
                self.margin[best],
                self.scatter[best] * np.sqrt(1 + SHORT_TEXT_LENGTH / lengths),
            )
            excess_ratio = (min_bits - self.typical[best]) / tolerance
            # Adjacent symbols are strongly correlated, so scale the evidence by sqrt(length) rather than length.
            posterior = 1 / np.exp2(
                (min_bits[:, None] - bits) * np.sqrt(lengths)[:, None]
            ).sum(axis=1)
            labels[has_letters] = np.array(self.languages, object)[best]
            scores[has_letters] = posterior / (1 + np.maximum(excess_ratio, 0) ** 4)
            rejected[has_letters] = excess_ratio > 1
        columns = [pa.array(labels, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

    def identify(self, text: Column | str) -> Column:
        """Return a struct column of ``lang``, ``score`` and ``rejected`` that depends only on the full text.

        ``lang`` is the best-fitting language, with ties broken by name. ``rejected`` is true if the fit is too poor.
        ``score``, from 0 to 1, is the language's posterior probability times a goodness-of-fit factor that is 1/2
        at the rejection threshold. Null texts and texts without letters are labelled "und", score 0 and are
        rejected. If the identifier has no languages, all other texts are also "und" but are not rejected.
        """
        bc_identifier = SparkSession.active().sparkContext.broadcast(self)
        schema = "lang string, score double, rejected boolean"
        return make_text_udf(
            lambda texts: bc_identifier.value.judge(texts), schema, TEXT_BYTES_PER_CHUNK
        )(text)


def _score_texts(texts: pa.Array, models: Broadcast) -> pa.StructArray:
    bits, lengths = cross_entropies(texts, models.value)
    return pa.StructArray.from_arrays(
        [pa.array(list(bits)), pa.array(lengths)], ["bits", "symbols"]
    )


def _calibrate(
    held_out: DataFrame, models: dict[str, CharModel], false_rejections: float
) -> dict[str, tuple]:
    """Return the typical cross-entropy, margin and scatter of each language with enough held-out texts.

    The scatter alone gives a rejection rate of ``false_rejections`` on those texts. The margin is two thirds of
    the distance to the nearest other language, since an even mix of the two lies halfway. Quantiles are accurate
    to 1/100 bit.
    """
    if not models:
        return {}
    languages = list(models)
    bc_models = held_out.sparkSession.sparkContext.broadcast(list(models.values()))
    score_udf = make_text_udf(
        partial(_score_texts, models=bc_models),
        "bits array<double>, symbols bigint",
        TEXT_BYTES_PER_CHUNK,
    )
    scored = materialize(
        held_out.select("lang", score_udf("text").alias("fit"))
        .filter(col("fit.symbols") > 0)
        .select("lang", "fit.symbols", posexplode("fit.bits").alias("model", "bits"))
    )
    bc_models.unpersist()
    medians = scored.groupBy("model", "lang").agg(
        median(F.round("bits", 2)).alias("bits"), count("*").alias("texts")
    )
    is_own_lang = col("lang") == get(lit(languages), "model")
    own_bits = F.max(
        when(is_own_lang & (col("texts") >= MIN_CALIBRATION_TEXTS), col("bits"))
    )
    foreign_bits = least(
        F.min(when(~is_own_lang, col("bits"))), own_bits + MAX_NEIGHBOUR_DISTANCE
    )
    baselines = materialize(
        medians.groupBy("model")
        .agg(own_bits.alias("own"), foreign_bits.alias("foreign"))
        .dropna()
    )
    excess = F.round(
        (col("bits") - col("own")) / sqrt(1 + SHORT_TEXT_LENGTH / col("symbols")), 2
    )
    margin = greatest((col("foreign") - col("own")) * 2 / 3, lit(0.1))
    own_lang_scores = salted_join(
        scored.filter(is_own_lang), baselines, ["model"], "inner"
    )
    calibration = own_lang_scores.groupBy("lang", "own", margin).agg(
        percentile(excess, 1 - false_rejections)
    )
    return {row.lang: row[1:] for row in calibration.collect()}


@temporary_copies()
def fit_language_identifier(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    order: int = 4,
    false_rejections: float = 0.0005,
    capacity: int = 8_000_000,
) -> LanguageIdentifier:
    """Fit a language identifier on all rows with a non-null text and language, without deduplicating.

    Rejection thresholds are calibrated on a held-out fold using trial models trained on the other folds. The final
    models are then trained on all texts. Duplicate texts always fall in the same fold. ``capacity`` limits the total
    number of n-grams in the final models (see ``kneser_ney.estimate``). It applies separately to the trial models,
    as the two sets are never used together. Empty input gives an identifier with no languages.
    """
    labelled = docs.select(
        col(lang_column).alias("lang"), col(text_column).alias("text")
    ).dropna()
    is_held_out = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    # The group key is the language prefixed with its split: "T" for trial training texts, "H" for held-out texts.
    tagged = labelled.select(
        concat(when(is_held_out, "H").otherwise("T"), "lang").alias("group"), "text"
    )
    counts = materialize(count_ngrams(tagged, order))

    def fit_models(ngram_counts: DataFrame) -> dict[str, CharModel]:
        by_language = ngram_counts.withColumn("group", substr("group", lit(2)))
        return dict(sorted(estimate(by_language, order, capacity).items()))

    trial_counts = counts.filter(col("group").startswith("T"))
    calibration = _calibrate(
        labelled.filter(is_held_out), fit_models(trial_counts), false_rejections
    )
    final_models = fit_models(counts)
    params = np.array(
        [calibration.get(language, DEFAULT_CALIBRATION) for language in final_models]
    ).reshape(-1, 3)
    return LanguageIdentifier(
        list(final_models), list(final_models.values()), *params.T
    )


def drop_rejected(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Filter out rows whose text the identifier rejects, preserving all columns."""
    rejected_column = temp_column_name("rejected")
    flagged = docs.withColumn(
        rejected_column, identifier.identify(text_column)["rejected"]
    )
    return flagged.filter(~col(rejected_column)).drop(rejected_column)
