"""Tests for source mixing: min-cost flow optimality, weighted targets, and sampling documents to meet the targets."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpora import make_corpus, to_sorted_tuples
from touchtally.llm import mixing, queries
from touchtally.scale.bounded import create_local_dataframe

SIZED_DOCS_SCHEMA = "doc_id bigint, sources array<string>, words bigint"


def build_mix_plan(spark, docs, weights, **options):
    weights = create_local_dataframe(
        spark, weights.items(), "source string, weight double"
    )
    return mixing.plan_mix(docs, weights, col("words"), col("sources"), **options)


def reference_targets(sizes):
    weights = {
        name: i % 3 + 1
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in weights.keys() - capped
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in weights.keys() - capped
            if weights[name] * per_weight > 3 * sizes[name]
        }
        if not over_cap:
            return {
                name: weight * per_weight for name, weight in weights.items()
            } | capped
        capped |= over_cap


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = Random(seed)
    pattern_sources = [["a"], ["a", "b"], ["b", "c"], ["c"]]
    rng.shuffle(pattern_sources)
    sizes = rng.choices([1, 2, 4], k=4)
    quotas = {source: rng.randint(0, 7) for source in "abc"}

    def score_flow(flow):
        used = sum(flow, Counter())
        feasible = all(words <= 2 * sizes[pattern] for pattern, words in used.items())
        return (
            feasible,
            used.total(),
            -sum(
                words * (words + 1) / sizes[pattern] for pattern, words in used.items()
            ),
        )

    def enumerate_allocations(source):
        patterns = [i for i, sources in enumerate(pattern_sources) if source in sources]
        amounts = (
            pair for pair in product(range(8), repeat=2) if sum(pair) <= quotas[source]
        )
        return [Counter(dict(zip(patterns, pair, strict=True))) for pair in amounts]

    flow = mixing.solve_min_cost_flow(sizes, pattern_sources, quotas, 2)
    assert all(flow[source].total() <= quota for source, quota in quotas.items())
    assert score_flow(flow.values()) == max(
        map(score_flow, product(*map(enumerate_allocations, "abc")))
    )


def test_shared_documents_reduce_upsampling_of_small_source(spark, spread_out):
    rows = [(i, ["web"], 10) for i in range(3000)] + [
        (-1 - i, ["books"], 10) for i in range(100)
    ]
    rows += [(5000 + i, ["web", "books", "web"], 10) for i in range(900)]
    docs = make_corpus(spark, rows, SIZED_DOCS_SCHEMA)
    mix = build_mix_plan(spark, docs, {"web": 1, "books": 1})
    assert to_sorted_tuples(mix.routes) == sorted(
        [
            (["books"], "books", 2000),
            (["books", "web"], "books", 18_000),
            (["web"], "web", 20_000),
        ],
        key=repr,
    )
    sampled_df = mix.draw(docs)
    copy_counts = Counter(row.doc_id for row in sampled_df.select("doc_id").collect())
    assert sampled_df.columns == docs.columns
    assert Counter(copy_counts.values()) == {1: 2000, 2: 1000}
    assert to_sorted_tuples(
        build_mix_plan(spark, docs.coalesce(1), {"web": 1, "books": 1}).draw(docs)
    ) == to_sorted_tuples(sampled_df)


def test_edge_case_rows(spark):
    rows = [
        (1, None, 10),
        (2, [], 10),
        (3, [None], 10),
        (4, ["tiny"], 2),
        (4, ["tiny"], 2),
        (None, ["tiny"], 1),
    ]
    rows += [(5, ["blank"], None), (6, ["blank"], 0), (7, ["unweighted"], 40)]
    docs = make_corpus(spark, rows, SIZED_DOCS_SCHEMA)
    mix = build_mix_plan(spark, docs, {None: 1, "tiny": 5, "blank": 1, "absent": 9})
    assert dict(mix.targets.select("source", "target").collect()) == {
        None: 60,
        "tiny": 15,
        "blank": 0,
        "unweighted": 0,
    }
    expected_copies = [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 3),
        (4, 3),
        (5, 0),
        (6, 0),
        (7, 0),
        (None, 3),
    ]
    assert (
        to_sorted_tuples(mix.with_copies(docs).select("doc_id", "copies"))
        == expected_copies
    )


@pytest.mark.parametrize(
    ("wanted", "nearest"), [(900, 900), (1500, 1000), (2800, 3000), (3450, 3450)]
)
def test_samples_nearest_feasible_total_with_skewed_document_sizes(
    spark, wanted, nearest
):
    docs = make_corpus(
        spark,
        [(i, ["web"], 1) for i in range(1000)] + [(-1, ["web"], 3000)],
        SIZED_DOCS_SCHEMA,
    )
    assert (
        build_mix_plan(spark, docs, {"web": 1}, share=wanted / 4000)
        .draw(docs)
        .agg(F.sum("words"))
        .first()[0]
        == nearest
    )


def test_empty_table(spark):
    docs = make_corpus(spark, [], SIZED_DOCS_SCHEMA)
    assert build_mix_plan(spark, docs, {"web": 1}).draw(docs).collect() == []


def check_source_mix(spark, data_dir, documents):
    sizes = defaultdict(int)
    sampled_words = defaultdict(int)
    for row in documents:
        sizes[row["source"]] += len((row["text"] or "").encode().split())
    source_by_doc_id = {row["doc_id"]: row["source"] for row in documents}
    targets = reference_targets(sizes)
    actual_rows = queries.source_mix(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual_rows) == sorted(source_by_doc_id)
    for row in actual_rows:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=0.01)


def test_sample_corpus(spark, sample_dir, sample_documents):
    check_source_mix(spark, sample_dir, sample_documents)


def test_skewed_sources_with_cascading_target_caps(spark, tmp_path):
    counts = {"a": 3000, "B": 4, "c": 380, "é": 900, None: 500, "empty": 3}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, None if name == "empty" else "w\n" * (i % 50), name)
        for i, name in enumerate(sources)
    ]
    docs = create_local_dataframe(
        spark,
        [*rows, (-1, "w " * 60_000, "a")],
        "doc_id bigint, text string, source string",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    check_source_mix(spark, str(tmp_path), docs.collect())
