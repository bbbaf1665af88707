"""Exact row numbering for data that is too large to sort in a single task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from touchtally.scale.skew import HeavyKeys
from touchtally.storage.workspace import materialize


def with_ordered_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    heavy_keys: HeavyKeys | None = None,
) -> DataFrame:
    """Add a ``slice`` column that range-partitions the groups in ``heavy_keys`` by ``order``.

    A row's position in its group is then its position in its slice plus the sizes of the preceding
    slices. Non-skewed groups form a single slice and add no overhead.
    """
    single_slice_df = df.withColumn("slice", lit(0))
    if heavy_keys is None:
        heavy_keys = HeavyKeys.find(df, group_cols)
    if not heavy_keys:
        return single_slice_df
    sliced_df = (
        df.filter(heavy_keys.matches())
        .withColumn("_salt", heavy_keys.salt(df))
        .repartitionByRange(heavy_keys.salts, *group_cols, *order, "_salt")
        .withColumn("slice", spark_partition_id())
        .drop("_salt")
    )
    # Spark picks new range bounds each time it plans the query, so the slices must be materialized.
    return single_slice_df.filter(~heavy_keys.matches()).unionByName(
        materialize(sliced_df)
    )


def with_global_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add each row's 1-based ``position`` in a total ``order``, and the total row count as ``positions``.

    Range partitions are sorted in parallel; only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = np.zeros(partition_stats[-1][0] + 1 if partition_stats else 1, np.int64)
    total_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_id
        total_rows += row_count
    return sorted_df.select(
        *df.columns,
        (col("_id") + get(lit(offsets), "_range")).alias("position"),
        lit(total_rows).cast("bigint").alias("positions"),
    )
