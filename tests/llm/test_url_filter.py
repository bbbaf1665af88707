"""Test that listed rules take precedence and mined rules match a brute-force search. All URLs are synthetic."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpora import make_corpus, to_sorted_tuples
from touchtally.llm import queries, url_filter

LABELLED = "url string, blocked boolean"
PAGES = "page_id bigint, url string"


def generate_labelled_urls(seed, count):
    """Generate URLs where one host and one section of another host are blocked, with 2% label noise."""
    rng, rows = Random(seed), []
    for i in range(count):
        host = rng.choice(["lucky", "news", "shop", "wiki"])
        section = rng.choice(["games", "help", "deals"])
        blocked = host == "lucky" or (host, section) == ("shop", "games")
        url = f"https://{host}.{rng.choice(['test', 'invalid'])}/{section}/p{seed}x{i}"
        rows.append((url, blocked != (rng.random() < 0.02)))
    return rows


def reference_rules(rows, min_support, min_confidence):
    totals, support = Counter(), Counter()
    for url, blocked in set(rows):
        host, _, path = url.partition("://")[2].partition("/")
        tokens = [f"host:{word}" for word in host.split(".")] + [
            f"path:{word}" for word in path.split("/")
        ]
        for itemset in (
            frozenset(subset)
            for size in range(1, 5)
            for subset in combinations(tokens, size)
        ):
            totals[itemset] += 1
            support[itemset] += blocked
    rules = [
        rule
        for rule in totals
        if support[rule] >= min_support
        and (support[rule] + 1) / (totals[rule] + 2) >= min_confidence
    ]
    return sorted(
        (sorted(rule), support[rule])
        for rule in rules
        if not any(other < rule for other in rules)
    )


@pytest.fixture(scope="module")
def mined(spark):
    rows = (
        generate_labelled_urls(0, 900)
        + [(None, True), ("https://news.test/", None)]
        + generate_labelled_urls(0, 1) * 500
    )
    return url_filter.mine_rules(make_corpus(spark, rows, LABELLED))


def test_mines_minimal_rules_meeting_support_and_confidence(mined):
    actual = sorted((row.tokens, row.support) for row in mined.collect())
    assert actual == reference_rules(generate_labelled_urls(0, 900), 8, 0.9)
    assert [tokens for tokens, _ in actual] == [
        ["host:lucky"],
        ["host:shop", "path:games"],
    ]


def test_held_out_accuracy(spark, spread_out, mined):
    rows = generate_labelled_urls(1, 600)
    actual = url_filter.classify_urls(
        make_corpus(spark, [(n, url) for n, (url, _) in enumerate(rows)], PAGES), mined
    ).collect()
    assert len(actual) == 600
    assert (
        sum((row.verdict == "block") == rows[row.page_id][1] for row in actual)
        >= 0.96 * 600
    )


def test_listed_rules_and_edge_case_urls(spark, mined):
    cases = {
        "http://LUCKY.Example.ORG/fr/1?x=/es/#y": (
            "lucky.example.org",
            "/fr/1",
            "org/",
            "allow",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
        "x://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "http://lucky.com:80/fr/": ("lucky.com:80", "/fr/", None, "block"),
        "http://a.com/de/\n"
        + "x/" * 20_000: ("a.com", "/de/\n" + "x/" * 20_000, "com/de/", "block"),
        "lucky.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_corpus(spark, [(None, url) for url in cases] * 2, PAGES)
    result_df = url_filter.classify_urls(pages_df, mined, queries.LISTED_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert to_sorted_tuples(result_df) == sorted([*cases.values()] * 2, key=repr)


def test_long_shared_template_yields_one_rule(spark):
    template = "/".join(f"part{i}" for i in range(300))
    rows = [(f"http://a.test/{template}/{n}", True) for n in range(20)]
    rows += [(f"http://a.test/{n}", False) for n in range(20)]
    assert [
        row.tokens
        for row in url_filter.mine_rules(make_corpus(spark, rows, LABELLED)).collect()
    ] == [["path:part0"]]


def test_always_cooccurring_tokens_match_independently(spark):
    blocked = ["cheap-pills.test/help", "big-shop.test/card-games"]
    allowed = ["big-shop.test/help", "news.test/card-games"]
    rows = [
        (f"http://{site}/{n}", site in blocked)
        for site in blocked + allowed
        for n in range(20)
    ]
    cases = [
        ("cheap-pills.test", "block", "host:cheap"),
        ("pills.test", "block", "host:pills"),
        ("shop.test/games", "block", "host:shop path:games"),
        ("big.test/games", "block", "host:big path:games"),
        ("shop.test/card", "block", "host:shop path:card"),
        ("big-shop.test", "allow", None),
        ("news.test/games", "allow", None),
    ]
    pages_df = make_corpus(
        spark, [(n, f"http://{case[0]}") for n, case in enumerate(cases)], PAGES
    )
    result_df = url_filter.classify_urls(
        pages_df, url_filter.mine_rules(make_corpus(spark, rows, LABELLED))
    )
    assert to_sorted_tuples(result_df.select("page_id", "verdict", "mined_rule")) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]


def test_template_with_optional_segments_yields_one_rule_per_segment(spark):
    segments = [f"part{i}" for i in range(60)]
    rows = [
        (
            f"http://a.test/{'/'.join(segment for segment in segments if segment != omitted)}",
            True,
        )
        for omitted in segments
    ]
    rows += [(f"http://a.test/{n}", False) for n in range(60)]
    rules_df = url_filter.mine_rules(make_corpus(spark, rows, LABELLED)).select(
        "tokens", "support"
    )
    assert to_sorted_tuples(rules_df) == to_sorted_tuples(
        ([f"path:{segment}"], 59) for segment in segments
    )


def test_mines_rule_for_small_blocked_site_despite_class_imbalance(spark):
    sites = [("lucky", 8, True), ("rare", 7, True), ("news", 12_000, False)]
    rows = [
        (f"http://{host}.test/{n}", blocked)
        for host, count, blocked in sites
        for n in range(count)
    ]
    rules_df = url_filter.mine_rules(make_corpus(spark, rows, LABELLED))
    assert to_sorted_tuples(rules_df.select("tokens", "support", "confidence")) == [
        (["host:lucky"], 8, 0.9)
    ]
    assert (
        url_filter.classify_urls(
            make_corpus(spark, [(1, "http://lucky.test/new")], PAGES), rules_df
        )
        .first()
        .verdict
        == "block"
    )


def test_empty_tables(spark):
    empty_rules_df = url_filter.mine_rules(make_corpus(spark, [], LABELLED))
    assert (
        url_filter.classify_urls(
            make_corpus(spark, [], PAGES), empty_rules_df
        ).collect()
        == []
    )
    assert (
        url_filter.classify_urls(
            make_corpus(spark, [(1, "http://a.test")], PAGES), empty_rules_df
        )
        .first()
        .verdict
        == "allow"
    )


def test_url_verdicts_mines_rules_from_document_labels(spark, tmp_path):
    hosts = ["lucky", "news", "junk"]
    pages = [
        (n, f"http://{hosts[n % 3]}.test/{n}{'.html' if n % 2 else ''}")
        for n in range(120)
    ]
    labels = [(n, int(n % 3 != 2), int(n % 3 == 0)) for n in range(60)]
    make_corpus(spark, pages, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    make_corpus(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result_df = queries.url_verdicts(spark, str(tmp_path)).select("page_id", "verdict")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (n, "allow" if n % 3 == 1 else "block") for n in range(120)
    )
