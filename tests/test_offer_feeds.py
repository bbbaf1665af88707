"""Tests for snapshot/append feed classification and the offer reports."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import contact, day, make_dataframe, make_offer
from tests.comparison import assert_matches_sql, collect_sorted_rows
from touchtally.definitions import load_definition
from touchtally.operators import offers, partitions
from touchtally.period import ANALYSIS_DATE, Period
from touchtally.plans.feed_check import ADVICE, diagnose_feeds, load_current_offers
from touchtally.sources.tables import read_table


def _write_daily_partition(feed_dir, day_offset, client_ids):
    partition_dir = feed_dir / f"effectDate={day(day_offset)}"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"CLNT_ID": client_ids, "OFFR_ID": ["x"] * len(client_ids)}),
        partition_dir / "part.parquet",
    )


def test_feeds_are_classified_from_two_daily_partitions(spark, tmp_path):
    clients_by_feed = {
        "grows": (["a", None], ["a", None, "b", "b"]),
        "moves": (["a"], ["b"]),
        "shrinks": (["a", "b"], ["a"]),
    }
    for feed, (old_clients, new_clients) in clients_by_feed.items():
        _write_daily_partition(tmp_path / feed, 0, old_clients)
        _write_daily_partition(tmp_path / feed, 1, new_clients)
    # A deliberately corrupt file in another date partition fails the test if it is read.
    corrupt_partition = tmp_path / "feed=stale" / f"effectDate={day(-5)}"
    corrupt_partition.mkdir(parents=True)
    (corrupt_partition / "part.parquet").write_text("not Parquet")

    assert collect_sorted_rows(
        diagnose_feeds(spark, str(tmp_path), day(1), day(0))
    ) == [
        ("grows", 4, 2, 2, 1, 0, "SNAPSHOT", ADVICE["SNAPSHOT"]),
        ("moves", 1, 1, 0, 1, 1, "APPEND", ADVICE["APPEND"]),
        ("shrinks", 1, 2, 1, 0, 1, "INCONCLUSIVE", ADVICE["INCONCLUSIVE"]),
        ("stale", 0, 0, 0, 0, 0, "APPEND", ADVICE["APPEND"]),
    ]


def test_diagnostic_supports_single_feed_root_with_custom_keys(spark, tmp_path):
    _write_daily_partition(tmp_path / "only", 0, [1, 2])
    _write_daily_partition(tmp_path / "only", 1, [2, 3])
    finding = diagnose_feeds(
        spark, f"{tmp_path}/only/", day(1), day(0), "clnt_id bigint"
    ).first()
    assert (finding.feed, finding.overlap, finding.verdict) == ("only", 1, "SNAPSHOT")


def test_diagnostic_handles_special_characters_in_feed_names(spark, tmp_path):
    for dir_name in ("feed=a%2Fb", "c +é"):
        _write_daily_partition(tmp_path / dir_name, 1, ["x"])
    findings = diagnose_feeds(spark, str(tmp_path), day(1), day(0))
    assert collect_sorted_rows(findings.select("feed", "rows_new")) == [
        ("a/b", 1),
        ("c +é", 1),
    ]


def test_partition_overlap_matches_sql_definition(spark, messy_dir):
    period = Period.days_to(ANALYSIS_DATE, 1)
    offer_partitions = read_table(spark, messy_dir, "offer_partitions")
    result = partitions.partition_overlap(offer_partitions, period.end, period.start)
    assert_matches_sql(result, load_definition("partition_overlap"), messy_dir)


def test_inconclusive_feeds_are_reported_and_not_loaded(spark, caplog):
    rows = [
        make_offer(on=0, feed="still"),
        make_offer(on=1, feed="still"),
        make_offer(on=0, feed="log"),
    ]
    with caplog.at_level(logging.WARNING):
        current_offers = load_current_offers(
            make_dataframe(spark, rows, "offer_partitions"), day(1)
        )
    assert (
        collect_sorted_rows(current_offers.inconclusive_feeds) == [("still",)]
        and "still" in caplog.text
    )
    assert collect_sorted_rows(current_offers.rows.select("feed", "verdict")) == [
        ("log", "APPEND")
    ]


def test_load_current_offers_handles_thousands_of_feeds(spark):
    offer_partitions = make_dataframe(
        spark,
        [make_offer(on=1, feed=f"feed{i}") for i in range(10_500)],
        "offer_partitions",
    )
    assert load_current_offers(offer_partitions, day(1)).rows.count() == 10_500


def test_status_period_ends_on_missing_offer_but_not_on_missing_snapshot(spark):
    rows = [
        make_offer("a", 0),
        make_offer("a", 2),
        make_offer("b", 3),
        make_offer("a", 4),
        make_offer("a", 5, "EXPIRED"),
    ]
    history = offers.offer_status_history(
        make_dataframe(spark, rows, "offer_partitions")
    ).filter("clnt_id = 'a'")
    assert collect_sorted_rows(history.drop("clnt_id", "offr_id")) == [
        ("ELIGIBLE", day(0), day(3), 2),
        ("ELIGIBLE", day(4), day(5), 1),
        ("EXPIRED", day(5), None, 1),
    ]


def test_as_of_join_uses_latest_snapshot_even_if_client_is_absent(spark):
    snapshots = make_dataframe(
        spark,
        [
            make_offer("a", 1),
            make_offer("a", 1),
            make_offer("b", 3),
            make_offer("a", 9),
        ],
        "offer_partitions",
    )
    contacts = make_dataframe(spark, [contact("a", offset) for offset in (0, 2, 3)])
    result = offers.offer_status_at_contact(contacts, snapshots, Period(day(0), day(5)))
    assert [row[4:] for row in collect_sorted_rows(result)] == [
        (None, 0, None),
        (day(1), 1, "ELIGIBLE"),
        (day(3), 0, None),
    ]


def test_offer_reappearing_after_gap_is_classified_as_dropped_not_changed(spark):
    rows = [
        make_offer("a", 0),
        make_offer("a", 1),
        make_offer("a", 2, "ACCEPTED"),
        make_offer("b", 0),
        make_offer("b", 2, "ACCEPTED"),
    ]
    history = offers.offer_status_history(
        make_dataframe(spark, rows, "offer_partitions")
    )
    assert collect_sorted_rows(offers.offer_status_transitions(history)) == [
        ("ACCEPTED", "open", None, 2, 1.0, 100.0),
        ("ELIGIBLE", "changed", "ACCEPTED", 1, 2.0, 50.0),
        ("ELIGIBLE", "dropped", None, 1, 1.0, 50.0),
    ]


def test_contact_is_a_breach_while_client_is_suppressed_for_any_campaign(spark):
    suppressions = make_dataframe(
        spark,
        [make_offer("a", 1, "BLOCKED"), make_offer("b", 4, "BLOCKED")],
        "offer_partitions",
    )
    contacts = make_dataframe(
        spark,
        [
            *[contact("a", offset) for offset in (0, 1, 3, 4)],
            contact("a", 1, campaign_id="other"),
        ],
    )
    result = offers.suppression_breaches(contacts, suppressions, Period(day(0), day(5)))
    assert collect_sorted_rows(result) == [
        ("other", 1, 1, 0, 1, day(1)),
        ("spring", 3, 2, 2, 1, day(3)),
    ]
