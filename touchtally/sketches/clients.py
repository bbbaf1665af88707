"""Client distribution estimates: percentiles, and heavy hitters by share of contacts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from touchtally.functions.exact import to_money_or_zero
from touchtally.operators.engagement import aggregate_by_client
from touchtally.operators.timeline import filter_known_clients

PERCENTILES = (10, 25, 50, 75, 90, 95, 99)

# The relative rank error of an estimated percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

# Per-task sketches are first merged in this many groups, so that no single task receives them all.
MERGE_GROUPS = 256


def estimate_client_quantiles(
    deployments: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of contacts, revenue and lifetime across all clients, without a global sort."""
    metrics = {
        "total_contacts": col("contacts"),
        "total_revenue": to_money_or_zero("cents"),
        "customer_lifetime_days": datediff("last_contact_date", "first_contact_date"),
    }
    fractions = [pct / 100 for pct in percentiles]
    estimates = aggregate_by_client(filter_known_clients(deployments)).agg(
        count("*").alias("clients"),
        *[
            percentile_approx(value.cast("double"), fractions, RANK_ACCURACY).alias(
                name
            )
            for name, value in metrics.items()
        ],
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return (
        estimates.unpivot("clients", list(metrics), "metric", "values")
        .select("metric", "clients", by_percentile.alias("pct", "approx_value"))
        .select("metric", "pct", "clients", "approx_value")
    )


def find_most_contacted_clients(
    deployments: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the client IDs, including null, that account for at least ``min_share`` of all rows.

    A frequent-items sketch finds them in one scan, without shuffling by client. It overestimates counts
    by at most 0.35 * ``min_share`` of all rows, so IDs down to 0.65 * ``min_share`` may also be returned.
    """
    max_tracked = math.ceil(10 / min_share)
    k = math.ceil(2 / min_share)
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        deployments.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(client_id, {max_tracked})").alias("sketch"),
            count("*").alias("n"),
        )
        # Group by a constant so that empty input, which has no sketch to read, produces no rows.
        .groupBy(lit(True))
        .agg(top_k.alias("top"), F.sum("n").alias("total_rows"))
        .select(inline("top").alias("client_id", "approx_contacts"), "total_rows")
        .filter(col("approx_contacts") / col("total_rows") >= min_share)
    )
