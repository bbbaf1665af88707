"""URL filtering: apply manual rules first, then association rules mined from labelled URLs."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_repeat,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from touchtally.scale.bounded import create_local_dataframe
from touchtally.scale.skew import salted_join
from touchtally.storage.workspace import materialize, temporary_copies

ALLOW, BLOCK = "allow", "block"
MINED_RULES_SCHEMA = "tokens array<string>, support bigint, confidence double, rarest string, twins array<array<string>>"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct lowercase alphanumeric tokens prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenize_part(group_index: int, prefix: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


@dataclass(frozen=True)
class ListedRule:
    """A manual allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _longest_listed_match(
    rules: Sequence[ListedRule], host: Column, path: Column
) -> Column:
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = [
        when(rule.fits(host, path), lit([rule.host + rule.path, rule.verdict]))
        for rule in ranked
    ]
    return coalesce(*matches, lit(None).cast("array<string>"))


def _build_inverted_index(rules: DataFrame) -> DataFrame:
    """Map each ``token`` to its canonical token (``stands_for``) and the ``mined`` rules in which that is rarest."""
    canonical_token = col("twins")[0]
    mined_rule = when(
        canonical_token == col("rarest"), struct("confidence", "support", "tokens")
    )
    return (
        rules.withColumn("twins", explode("twins"))
        .select(
            explode("twins").alias("token"),
            canonical_token.alias("stands_for"),
            mined_rule.alias("mined"),
        )
        .distinct()
    )


def with_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``matches``: the mined rules whose tokens, or their equivalents, all occur in the row's ``tokens``.

    Matches are reported using the row's own tokens, taking the lexicographically first of several equivalents. The
    inverted index lists a rule only under its rarest token and its equivalents, so common tokens yield no candidates.
    """
    keyed = df.withColumn("basket", xxhash64("tokens"))
    basket_tokens = keyed.select("basket", explode("tokens").alias("token"))
    candidates = (
        salted_join(
            basket_tokens, materialize(_build_inverted_index(rules)), ["token"], "inner"
        )
        .groupBy("basket")
        .agg(
            collect_set("mined").alias("all"),
            collect_set(struct("stands_for", "token")).alias("held"),
        )
        .filter(size("all") > 0)
    )

    def to_row_token(canonical_token: Column) -> Column:
        return array_min(
            F.filter("held", lambda entry: entry["stands_for"] == canonical_token)
        )["token"]

    def with_row_tokens(rule: Column) -> Column:
        return rule.withField(
            "tokens", sort_array(transform(rule["tokens"], to_row_token))
        )

    matching_rules = F.filter(
        "all", lambda rule: size(array_except(rule["tokens"], "held.stands_for")) == 0
    )
    matched = candidates.select(
        "basket", transform(matching_rules, with_row_tokens).alias("matches")
    )
    return salted_join(keyed, materialize(matched), ["basket"]).select(
        *df.columns, coalesce("matches", array()).alias("matches")
    )


def _confidence(blocked_count: Column, url_count: Column) -> Column:
    return (blocked_count + 1) / (url_count + 2)


def _build_vocabulary(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Return tokens in at least ``min_count`` blocked URLs, with total (``urls``) and blocked (``hits``) counts.

    Tokens that occur in exactly the same URLs are equivalent (``twins``); the lexicographically first is canonical.
    They produce the same rules, and each would double the itemsets of a site that builds URLs from a long template.
    """
    return (
        occurrences.groupBy("token")
        .agg(
            count("*").alias("urls"),
            count_if("blocked").alias("hits"),
            bit_xor("example").alias("extent"),
        )
        .filter(col("hits") >= min_count)
        .groupBy("urls", "hits", "extent")
        .agg(sort_array(collect_list("token")).alias("twins"))
        .select(col("twins")[0].alias("token"), "twins", "urls", "hits")
    )


def _build_baskets(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build the ``items`` of each URL: its in-vocabulary tokens, plus its label if it is blocked."""
    label = array_repeat(lit(BLOCK), col("blocked").cast("int"))
    return (
        salted_join(occurrences, vocabulary, ["token"], "inner")
        .groupBy("example", "blocked")
        .agg(concat(collect_set("token"), label).alias("items"))
        .select("items")
    )


def _mine_multi_token_rules(
    occurrences: DataFrame, vocabulary: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine the minimal token sets that reach ``min_confidence`` and occur in at least ``min_count`` blocked URLs."""
    baskets = materialize(_build_baskets(occurrences, vocabulary))
    if not (basket_count := baskets.count()):
        return create_local_dataframe(occurrences.sparkSession, [], MINED_RULES_SCHEMA)
    model = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count, minConfidence=min_confidence
    ).fit(baskets)
    blocked_count = F.round(col("support") * basket_count).cast("bigint")
    block_rules = model.associationRules.filter(col("consequent")[0] == BLOCK).select(
        array_sort("antecedent").alias("tokens"),
        blocked_count.alias("support"),
        _confidence(blocked_count, F.round(blocked_count / col("confidence"))).alias(
            "confidence"
        ),
    )
    rules = materialize(
        block_rules.filter(col("confidence") >= min_confidence)
        .withColumn("token", explode("tokens"))
        .join(vocabulary, "token")
        .groupBy(*block_rules.columns)
        .agg(
            F.min(struct("urls", "token"))["token"].alias("rarest"),
            sort_array(collect_list("twins")).alias("twins"),
        )
    )
    return (
        with_matching_rules(rules, rules).filter(size("matches") == 1).drop("matches")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.9,
    min_urls: int = 8,
) -> DataFrame:
    """Mine the minimal sets of ``tokens`` that predict a block from rows of ``url`` and ``blocked``.

    A rule's ``support`` (its blocked URL count) is at least ``min_urls``; multi-token rules must also cover the
    fraction ``min_support`` of all examples. Its ``confidence`` is at least ``min_confidence`` and is
    Laplace-smoothed, (blocked + 1) / (all + 2), since among many small token sets some look pure by chance.
    Supersets of another rule are dropped. Input rows are deduplicated by URL and label, rows with a null are
    skipped, and empty input produces no rules.

    For each token, ``twins`` lists the interchangeable tokens that occur in exactly the same examples. FP-growth
    enumerates every frequent itemset, so raise ``min_support`` if blocked and allowed URLs share dozens of tokens.
    """
    with temporary_copies() as keep:
        deduplicated = labelled_urls.select("url", "blocked").dropna().distinct()
        example_id = xxhash64("url", "blocked").alias("example")
        examples = materialize(
            deduplicated.select(
                example_id, "blocked", tokenize_url(col("url")).alias("tokens")
            )
        )
        min_count = max(min_urls, ceil(min_support * examples.count()))
        occurrences = examples.select(
            "example", "blocked", explode("tokens").alias("token")
        )
        vocabulary = materialize(_build_vocabulary(occurrences, min_urls))
        confidence = _confidence(col("hits"), col("urls"))
        single_token_rules = vocabulary.filter(confidence >= min_confidence).select(
            array("token").alias("tokens"),
            col("hits").alias("support"),
            confidence.alias("confidence"),
            col("token").alias("rarest"),
            array("twins").alias("twins"),
        )
        # A token that is a rule by itself cannot be part of another minimal rule, so exclude it from FP-growth.
        candidates = vocabulary.filter(
            (confidence < min_confidence) & (col("hits") >= min_count)
        )
        return keep(
            single_token_rules.unionByName(
                _mine_multi_token_rules(
                    occurrences, candidates, min_count, min_confidence
                )
            )
        )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each input row's id, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    The longest matching listed ``rule`` takes precedence; ties prefer the longer host, then a block. If none
    matches, a URL is blocked when it matches any mined rule, and the highest-confidence one is reported. A null
    URL or one without ``://`` has an empty host and path and is allowed. Ids may be null or duplicated, other
    columns are ignored, and empty input produces an empty result.
    """
    url = col(url_column)
    url_parts = (
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        tokenize_url(url).alias("tokens"),
    )
    parsed = pages.select(col(id_column).alias("id"), *url_parts)
    with_matches = with_matching_rules(parsed, mined_rules).withColumns(
        {
            "listed": _longest_listed_match(listed_rules, col("host"), col("path")),
            "best": array_max("matches"),
        }
    )
    return with_matches.select(
        col("id").alias(id_column),
        "host",
        "path",
        col("listed")[0].alias("rule"),
        coalesce(
            col("listed")[1], when(col("best").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        array_join("best.tokens", " ").alias("mined_rule"),
        "best.confidence",
    )
