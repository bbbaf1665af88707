"""Tests that M-tree search returns exactly the same results as brute-force search."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import make_corpus
from touchtally.definitions import load_definition
from touchtally.llm import mtree, queries, top_k

WHOLE = "vec_id bigint, embedding array<int>"
REAL = "vec_id bigint, embedding array<double>"


def reference_top_k(rows, query_rows, k):
    result = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(result)


def search(spark, rows, query_rows, k, schema=WHOLE, **options):
    result_df = top_k.top_k_inner_products(
        make_corpus(spark, rows, schema),
        make_corpus(spark, query_rows, schema),
        k,
        **options,
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize(
    ("width", "spread"), [(2, 3), (3, 1000), (5, 10**5), (24, 10**8)]
)
def test_deep_trees_with_ties_duplicates_and_varying_norms(
    spark, spread_out, width, spread
):
    vectors = (
        np.random.default_rng(width).integers(-spread, spread, (700, width)).tolist()
    )
    rows = list(enumerate(vectors + vectors[:1] * 300 + [[0] * width]))
    options = {"page_size": 4, "shard_rows": 400, "block_rows": 8}
    assert search(spark, rows, rows[::20], 7, **options) == reference_top_k(
        rows, rows[::20], 7
    )


def clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 16))
    points = 1000 * centroids[rng.integers(60, size=8000)] + rng.normal(
        0, 40, (8000, 16)
    )
    return (1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(int)


def test_covering_radii_prune_most_shards(spark, monkeypatch):
    def search_spy(pages, visits, **options):
        visit_ratios.append(
            visits.count() / len(query_rows) / pages.select("shard").distinct().count()
        )
        return original_search(pages, visits, **options)

    rows = list(enumerate(clustered_vectors().tolist()))
    visit_ratios = []
    original_search = top_k._search
    query_rows = rows[::400]
    monkeypatch.setattr(top_k, "_search", search_spy)
    assert search(spark, rows, query_rows, 3, shard_rows=80) == reference_top_k(
        rows, query_rows, 3
    )
    assert sum(visit_ratios) < 0.15


def test_stored_bounds_prune_most_inner_products_on_clustered_data():
    vectors = clustered_vectors()
    table = pa.table(
        {
            "shard": np.zeros(8000, np.int32),
            "id": np.arange(8000),
            "vector": list(vectors),
        }
    )
    tree = mtree.MTree(mtree.build_pages(table, 16))
    query_table = table.slice(0, 50).append_column("floor", pa.nulls(50, pa.float64()))
    scores = tree.search(query_table, 3, False)["score"].to_numpy().reshape(50, 3)
    assert (scores == -np.sort(-vectors[:50] @ vectors.T)[:, :3]).all()
    assert tree.computed < 0.15 * 50 * 8000


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1.5, 2.0]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (4, [-1.0, 0.5, 9.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("-inf")]),
        (None, [9.0, 9.0]),
    ]
    rows = valid_rows + invalid_rows
    assert search(spark, rows, rows, 9, REAL) == reference_top_k(
        valid_rows, dict(valid_rows).items(), 9
    )


def test_no_queries_or_candidates_returns_empty(spark):
    rows = [(1, [1, 2])]
    assert (
        search(spark, rows, [], 5)
        == search(spark, [], rows, 5)
        == search(spark, rows, rows, 5)
        == []
    )


def test_sample_vectors(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(
            load_definition("top_inner_products")
        ).to_arrow_table()
    actual = queries.top_inner_products(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
