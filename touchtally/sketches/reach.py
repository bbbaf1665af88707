"""Distinct client estimates for any subtotal, from stored, mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from touchtally.functions.dates import month_start, year_month
from touchtally.operators.timeline import filter_known_clients

DIMENSIONS = ["year_month", "campaign_id", "channel"]

# 2**14 registers: 16 KiB at most and a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def build_reach_sketches(deployments: DataFrame) -> DataFrame:
    """Return the deployment count and an HLL sketch of client IDs per month, campaign and channel."""
    # Hash the ID first because the sketch ignores empty strings.
    client_sketch = hll_sketch_agg(xxhash64("client_id"), HLL_LG_CONFIG_K)
    return (
        filter_known_clients(deployments)
        .groupBy(month_start().alias("month"), "campaign_id", "channel")
        .agg(count("*").alias("deployments"), client_sketch.alias("clients"))
        .withColumn("year_month", year_month("month"))
        .select(*DIMENSIONS, "deployments", "clients")
    )


def rollup_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up ``build_reach_sketches`` output into deployments and estimated clients for all eight grouping sets.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for campaign and 1 for channel.
    """
    subtotals = sketches.cube(*DIMENSIONS).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("deployments").alias("deployments"),
        hll_sketch_estimate(hll_union_agg("clients")).alias("approx_clients"),
    )
    return subtotals.select(
        "rollup_level", *DIMENSIONS, "deployments", "approx_clients"
    )
