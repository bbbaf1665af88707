"""Tests that tree-merge deduplication produces the same groups as grouping by text."""

import hashlib

import duckdb
import pytest
from pyspark.sql.functions import coalesce, lit, lower, sha2, xxhash64

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from touchtally.definitions import load_definition
from touchtally.llm import bloom, exact_dedup, queries
from touchtally.llm.__main__ import main


def reference_duplicate_groups(rows, choose):
    result = []
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        result.append(
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                hashlib.sha256((text or "").encode()).hexdigest(),
            )
        )
    return sorted(result, key=repr)


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 8)]
)
def test_deduplicates_edge_cases_across_merge_rounds(
    spark, spread_out, monkeypatch, keep, choose, fan_in
):
    monkeypatch.setattr(exact_dedup, "SEGMENT_ENTRIES", 4)
    rows = edge_case_rows() + [
        (100 + i, generate_text(i % 3 and i % 70, 5)) for i in range(300)
    ]
    rows += [(50, "Text"), (51, "text"), (52, "text ")]
    docs = make_corpus(spark, rows).repartition(19)
    expected = reference_duplicate_groups(rows, choose)
    assert (
        to_sorted_tuples(exact_dedup.exact_duplicate_groups(docs, keep, fan_in=fan_in))
        == expected
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs, keep, fan_in=fan_in)
    assert deduplicated_df.columns == docs.columns
    digests_df = deduplicated_df.select("doc_id", sha2(coalesce("text", lit("")), 256))
    assert to_sorted_tuples(digests_df) == sorted(
        {(row[1], row[4]) for row in expected}, key=repr
    )


def test_resolves_digest_collisions_in_every_merge(spark, monkeypatch):
    original = exact_dedup.text_signature
    monkeypatch.setattr(
        exact_dedup,
        "text_signature",
        lambda text: original(text).withField("digest", lit(bytes(32))),
    )
    docs = make_corpus(spark, [(i, "abc"[i % 3]) for i in range(30)])
    groups_df = exact_dedup.exact_duplicate_groups(
        docs, fan_in=2, compare_texts=False
    ).select("keep_id", "group_size")
    assert set(to_sorted_tuples(groups_df)) == {(0, 10), (1, 10), (2, 10)}


def test_text_comparison_raises_on_full_signature_collision(spark, monkeypatch):
    original = exact_dedup.text_signature
    monkeypatch.setattr(
        exact_dedup, "text_signature", lambda text: original(lower(text))
    )
    with pytest.raises(ValueError, match="different texts"):
        exact_dedup.exact_duplicate_groups(make_corpus(spark, [(1, "a"), (2, "A")]))


@pytest.mark.parametrize(("max_words", "most_passed"), [(1 << 21, 1100), (4, 50_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, most_passed
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    members_df = spark.range(1000).select(xxhash64("id").alias("hash"))
    filtered_df = spark.range(50_000).filter(
        bloom.might_contain(xxhash64("id"), members_df)
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1000
        and filtered_df.count() <= most_passed
    )


def test_empty_table(spark):
    assert exact_dedup.exact_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_sample_corpus(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            load_definition("exact_duplicate_groups")
        ).to_arrow_table()
    assert_same_rows(queries.exact_duplicate_groups(spark, sample_dir), expected)


def test_cli_writes_duplicate_groups(spark, tmp_path):
    make_corpus(spark, [(1, "a"), (2, "a")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["exact_duplicate_groups", str(tmp_path), f"{tmp_path}/groups"])
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/groups").select("doc_id", "kept")
    ) == [(1, False), (2, True)]
