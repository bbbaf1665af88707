"""Test that sketch estimates match exact results within their error bounds."""

from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from tests.builders import contact, day, make_dataframe
from tests.comparison import run_sql
from touchtally.catalog import discover_queries
from touchtally.definitions import load_definition
from touchtally.sketches import clients, queries, reach, turnover


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_root, messy_dir):
    return messy_dir if request.param == "messy" else str(data_root / "sf0.01")


def test_approx_reach_is_within_tolerance_at_every_rollup_level(
    spark, folder, tmp_path
):
    audiences = defaultdict(list)
    for row in run_sql(load_definition("known_client_deployments"), folder).to_pylist():
        dimensions = (
            f"{row['deployment_date']:%Y-%m}",
            row["campaign_id"],
            row["channel"],
        )
        for grouping_id, group_key in enumerate(
            product(*[(value, None) for value in dimensions])
        ):
            audiences[grouping_id, *group_key].append(row["client_id"])

    estimates = queries.approx_reach_rollup(
        spark, folder, output_dir=str(tmp_path)
    ).collect()
    assert len(estimates) == len(audiences)
    for *key, deployment_count, estimate in estimates:
        audience = audiences[tuple(key)]
        assert deployment_count == len(audience)
        assert estimate == pytest.approx(len(set(audience)), rel=0.03, abs=1)
    assert spark.read.parquet(f"{tmp_path}/reach_sketches").count() == sum(
        key[0] == 0 for key in audiences
    )


def test_approx_overlap_is_within_tolerance_for_every_date_pair(spark, folder):
    keys_by_partition = defaultdict(set)
    for row in run_sql("FROM offer_partitions", folder).to_pylist():
        keys_by_partition[row["feed"], row["effect_date"]].add(
            (row["clnt_id"], row["offr_id"])
        )

    estimates = queries.approx_partition_overlap(spark, folder).collect()
    assert len(estimates) == sum(
        left[0] == right[0] for left, right in combinations(keys_by_partition, 2)
    )
    for feed, old_date, new_date, old_count, new_count, overlap in estimates:
        old_keys = keys_by_partition[feed, old_date]
        new_keys = keys_by_partition[feed, new_date]
        assert (old_count, new_count) == pytest.approx(
            (len(old_keys), len(new_keys)), rel=0.05
        )
        assert overlap == pytest.approx(
            len(old_keys & new_keys), abs=0.05 * len(old_keys | new_keys)
        )


def test_approx_quantiles_are_within_rank_error(spark, folder):
    exact_pdf = (
        run_sql(load_definition("client_engagement"), folder)
        .to_pandas()
        .dropna(subset="client_id")
    )
    estimates = queries.approx_client_quantiles(spark, folder).collect()
    assert len(estimates) == 21
    for metric, percentile, count, value in estimates:
        values = exact_pdf[metric].fillna(0)
        assert count == len(values)
        assert (values < value).sum() <= (percentile + 0.1) / 100 * count + 1
        assert (values <= value).sum() >= (percentile - 0.1) / 100 * count - 1


def test_approx_most_contacted_finds_all_heavy_hitters(spark, folder):
    exact_counts = Counter(
        run_sql(load_definition("recent_deployments"), folder)["client_id"].to_pylist()
    )
    estimates = {
        row.client_id: row
        for row in queries.approx_most_contacted(spark, folder).collect()
    }
    assert {
        client
        for client, count in exact_counts.items()
        if count * 1000 >= exact_counts.total()
    } <= set(estimates)
    for client, row in estimates.items():
        assert row.total_rows == exact_counts.total()
        assert (
            0
            <= row.approx_contacts - exact_counts[client]
            <= 0.00035 * exact_counts.total()
        )


def test_error_bounds_hold_when_sketches_reach_capacity(spark):
    row_id = col("id")
    client_id = when(row_id % 1000 == 0, "rare").when(
        row_id % 3 > 0, row_id.cast("string")
    )
    default_columns = {name: lit(value) for name, value in contact().items()}
    df = spark.range(0, 600_000, 1, 12).withColumns(
        default_columns | {"client_id": client_id}
    )
    df = make_dataframe(spark, []).unionByName(df, allowMissingColumns=True)
    assert {
        row.client_id for row in clients.find_most_contacted_clients(df).collect()
    } == {"rare", None}
    assert reach.rollup_reach_sketches(
        reach.build_reach_sketches(df)
    ).first().approx_clients == pytest.approx(399_601, rel=0.03)

    offers_df = spark.range(600_000).select(
        lit("feed").alias("feed"),
        when(row_id < 300_000, day(0)).otherwise(day(1)).alias("effect_date"),
        (row_id % 500_000).alias("key"),
    )
    sketches_df = turnover.build_daily_sketches(offers_df, ["key"])
    assert sketches_df.agg(F.max(length("keys"))).first()[0] < 140_000
    assert turnover.estimate_daily_overlaps(sketches_df).first()[3:] == pytest.approx(
        (300_000, 300_000, 100_000), rel=0.05
    )


def test_empty_input_returns_no_estimates(spark, empty_dir):
    assert all(
        query(spark, empty_dir).collect() == []
        for query in discover_queries(queries).values()
    )
