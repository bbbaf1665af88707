"""Test SimHash duplicate groups against a brute-force pairwise reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    make_corpus,
    edge_case_rows,
    generate_text,
    to_sorted_tuples,
)
from touchtally.llm import queries, simhash
from touchtally.llm.components import connected_components
from touchtally.scale.bounded import create_local_dataframe


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(values, radius):
    groups = []
    for value in set(values):
        adjacent = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= radius for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return {value: group for group in groups for value in group}


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components([value for _, value in fingerprints], 4)

    def get_group_id(value):
        return min(
            {doc_id for doc_id, other in fingerprints if other in components[value]}
            - {None},
            default=None,
        )

    return sorted(
        (
            (doc_id, f"{value:016x}", get_group_id(value))
            for doc_id, value in fingerprints
        ),
        key=repr,
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_every_difference_within_radius_is_disjoint_from_some_mask(radius):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    assert np.logical_or.reduce(
        [differences & mask == 0 for mask in simhash.covering_masks(radius)]
    ).all()


def test_second_level_masks_bound_bucket_size():
    masks = [
        mask | extra
        for mask in simhash.covering_masks(4)
        for extra in simhash.covering_masks(4, ~mask)
    ]
    assert min(mask.bit_count() for mask in masks) >= 64 - 17


@pytest.mark.parametrize("bucket_size", [2048, 3])
def test_dense_clusters_and_long_chains_match_reference(spark, spread_out, bucket_size):
    rng = Random(0)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(63), num_bits))

    centre = rng.getrandbits(63)
    chain = [rng.getrandbits(63)]
    for step in range(150):
        chain.append(flip_bits(chain[-1], 5 if step % 50 == 49 else 4))
    values = {flip_bits(centre, rng.randint(1, 6)) for _ in range(400)} | set(chain)
    df = create_local_dataframe(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    expected = {
        value: min(group)
        for value, group in reference_components(values, 4).items()
        if value != min(group)
    }
    assert (
        dict(simhash.fingerprint_components(df, 4, bucket_size).collect()) == expected
    )


def test_connected_components_of_sorted_path_and_star_graphs(spark, spread_out):
    edges = [(node, node + 1) for node in range(300)] + [
        (5000, node) for node in range(1000, 1500)
    ]
    edges += [(9, 9), (-1, -1)]
    actual = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    expected = [(node, 0) for node in range(1, 301)] + [
        (node, 1000) for node in [*range(1001, 1500), 5000]
    ]
    assert sorted(map(tuple, actual)) == expected


def test_groups_and_deduplicates_edge_case_rows(spark, spread_out):
    long_text = generate_text(9, 3000)
    rows = [
        *edge_case_rows(),
        (20, long_text),
        (21, long_text.upper() + " more"),
        (22, "Two  words"),
        (23, "two\nWORDS"),
    ]
    rows += [(24, "É"), (25, "é")] + [(100 + i, generate_text(7)) for i in range(60)]
    docs_df = make_corpus(spark, rows)
    assert to_sorted_tuples(
        simhash.near_duplicate_groups(docs_df)
    ) == reference_duplicate_groups(rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df.select("doc_id")) == sorted(
        zip([-5, 1, 4, 5, 6, 6, None, 7, 8, 20, 22, 24, 25, 100]), key=repr
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_sample_corpus(spark, sample_dir, sample_texts):
    assert to_sorted_tuples(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == reference_duplicate_groups(sample_texts)
