"""Exact percentiles of low-cardinality integer columns, such as delays in days or hours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``count``, each ``p<n>_<column>`` (not interpolated) and ``max_<column>`` per group, ignoring nulls.

    Percentiles are computed from a histogram, so a group's task processes only one row per distinct value.
    """
    window = Window.partitionBy(*keys)

    def build_percentile(pct: int) -> Column:
        return F.min(
            when(col("reached") * 100 >= col("count") * pct, col(column))
        ).alias(f"p{pct}_{column}")

    return (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("rows"))
        .withColumns(
            {
                "reached": F.sum("rows").over(window.orderBy(column)),
                "count": F.sum("rows").over(window),
            }
        )
        .groupBy(*keys, "count")
        .agg(*map(build_percentile, percentiles), F.max(column).alias(f"max_{column}"))
    )
