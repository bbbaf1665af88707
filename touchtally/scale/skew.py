"""Joins and windows for skewed data, where a few heavy keys account for a large share of all rows.

Aggregations need no skew handling, because they combine on the map side. Here a sample of the key
columns identifies the heavy keys, and only their rows are pre-aggregated or salted across many tasks.
The set of detected keys affects how the work is partitioned, never the result.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# A key with about this many rows or more is spread over several tasks.
HEAVY_KEY_ROWS_SETTING = "spark.touchtally.heavyKeyRows"
DEFAULT_HEAVY_KEY_ROWS = 100_000

# A key outside the top 4096 has under 1/4096 of the rows and is treated as non-skewed.
MAX_HEAVY_KEYS = 4096
SAMPLES_PER_HEAVY_KEY = 100
MIN_SALTS = 64

# Sentinel key index shared by all rows, used to count the total rows in a sample.
_ALL_ROWS = -1


def _get_heavy_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HEAVY_KEY_ROWS_SETTING, str(DEFAULT_HEAVY_KEY_ROWS))
    )


def _is_single_string_column(df: DataFrame, columns: Sequence[str]) -> bool:
    return [dtype for _, dtype in df.select(*columns).dtypes] == ["string"]


def _encode_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> Column:
    """Build an array with one struct per key: its index (``key``), ``text`` if a single string column, and ``hash``."""

    def encode_key(index: int, columns: Sequence[str]) -> Column:
        text = (
            col(columns[0])
            if _is_single_string_column(df, columns)
            else lit(None).cast("string")
        )
        return struct(
            lit(index).alias("key"),
            text.alias("text"),
            xxhash64(*columns).alias("hash"),
        )

    return array(*[encode_key(index, columns) for index, columns in enumerate(keys)])


@dataclass(frozen=True)
class HeavyKeys:
    """Key values that are too frequent for one task, stored as strings for a single string column, else as hashes.

    ``total_rows`` is the sample-based row count estimate; 0 if no sample was taken or it is below the heavy threshold.
    """

    columns: Sequence[str]
    values: Sequence[int | str | None]
    is_text: bool
    salts: int
    total_rows: int = 0

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> HeavyKeys:
        """Detect heavy keys from a small random sample of the key columns."""
        return cls.find_each(df, columns)[0]

    @classmethod
    def find_each(cls, df: DataFrame, *keys: Sequence[str]) -> list[HeavyKeys]:
        """Detect heavy keys for several sets of key columns from a single sample."""
        threshold = _get_heavy_key_threshold(df)
        fraction = min(1.0, SAMPLES_PER_HEAVY_KEY / threshold)
        sample_df = df.select(*sorted(set().union(*keys))).sample(fraction, seed=0)
        all_rows_key = expr(
            f"struct({_ALL_ROWS} AS key, string(NULL) AS text, 0L AS hash)"
        )
        encoded_df = sample_df.select(
            inline(array_append(_encode_keys(df, keys), all_rows_key))
        )
        counts = encoded_df.groupBy("key", "text", "hash").count()
        return cls._heaviest(
            df, keys, counts.filter(col("count") >= threshold * fraction), fraction
        )

    @classmethod
    def among(cls, counts: DataFrame, columns: Sequence[str]) -> HeavyKeys:
        """Detect heavy keys from a DataFrame with a precomputed ``count`` per key."""
        heavy = counts.filter(col("count") >= _get_heavy_key_threshold(counts))
        return cls._heaviest(
            counts,
            [columns],
            heavy.select(inline(_encode_keys(counts, [columns])), "count"),
        )[0]

    @classmethod
    def _heaviest(
        cls,
        df: DataFrame,
        keys: Sequence[Sequence[str]],
        counts: DataFrame,
        fraction: float = 1.0,
    ) -> list[HeavyKeys]:
        top_counts = counts.orderBy(desc("count")).take(MAX_HEAVY_KEYS + 1)
        heavy_counts = [row for row in top_counts if row.key != _ALL_ROWS][
            :MAX_HEAVY_KEYS
        ]
        total_rows = round(
            sum(row["count"] for row in top_counts if row.key == _ALL_ROWS) / fraction
        )
        num_salts = max(
            MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )

        def build_heavy_keys(index: int, columns: Sequence[str]) -> HeavyKeys:
            is_text = _is_single_string_column(df, columns)
            values = [
                row.text if is_text else row.hash
                for row in heavy_counts
                if row.key == index
            ]
            return cls(columns, values, is_text, num_salts, total_rows)

        return [build_heavy_keys(index, columns) for index, columns in enumerate(keys)]

    def __bool__(self) -> bool:
        return bool(self.values)

    def matches(self) -> Column:
        """Return a never-null predicate for rows with a heavy key. String keys support predicate pushdown."""
        if not self.is_text:
            return xxhash64(*self.columns).isin(list(self.values))
        key = col(self.columns[0])
        is_heavy = key.isin([value for value in self.values if value is not None])
        return (
            key.isNull() | is_heavy
            if None in self.values
            else key.isNotNull() & is_heavy
        )

    def salt(self, df: DataFrame) -> Column:
        """Return a salt for each row: 0 for non-skewed keys, a hash bucket for heavy keys.

        The hash includes the input partition ID so that exact duplicates are distributed too. It does
        not depend on row order, so a retried task sends every row to the same partition.
        """
        bucket = pmod(F.hash(spark_partition_id(), *df.columns), lit(self.salts))
        return when(self.matches(), bucket).otherwise(0)

    def every_salt(self) -> Column:
        """Return an array of all possible salts for the row's key."""
        return sequence(lit(0), when(self.matches(), self.salts - 1).otherwise(0))


def combine_heavy(
    df: DataFrame,
    keys: Sequence[str],
    measures: Collection[str],
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Pre-aggregate heavy-key rows by summing ``measures``, grouped by all other columns. Other rows are unchanged.

    This bounds the rows that a window over ``keys`` brings into one task. Grouping all rows would do
    that too, but would add a second shuffle for non-skewed keys, whose rows barely aggregate.
    Pass ``heavy`` to skip detection when the heavy keys are already known.
    """
    if heavy is None:
        heavy = HeavyKeys.find(df, keys)
    if not heavy:
        return df
    group_cols = [name for name in df.columns if name not in measures]
    agg_df = (
        df.filter(heavy.matches())
        .groupBy(*group_cols)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    return df.filter(~heavy.matches()).unionByName(agg_df)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    heavy: HeavyKeys | None = None,
    spread_by: Sequence[str] = ("*",),
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` of any size that has few rows per key, salting the heavy keys.

    Pass ``heavy`` to skip detection when the heavy keys are already known or cheaper to find in another table.
    ``spread_by`` lists the columns that are hashed to compute the salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched lookup rows of heavy keys"
        )
    if heavy is None:
        heavy = HeavyKeys.find(df, on)
    if not heavy:
        return df.join(lookup_df, list(on), how)
    salted_df = df.withColumn("_salt", heavy.salt(df.select(*spread_by)))
    replicated_df = lookup_df.withColumn("_salt", explode(heavy.every_salt()))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``.

    No salting is needed: Spark also applies the limit on the map side, so each task shuffles one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def flag_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that marks the first row of each key in ``order``, keeping all rows.

    Heavy keys are ranked in two stages: within each salt, then across the first rows of all salts.
    """

    def is_first(*partition_cols: str) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
            == 1
        )

    heavy = HeavyKeys.find(df, keys)
    if not heavy:
        return df.withColumn(flag_col, is_first(*keys))
    salted_df = df.withColumn("_salt", heavy.salt(df)).withColumn(
        flag_col, is_first(*keys, "_salt")
    )
    is_candidate = heavy.matches() & col(flag_col)
    reranked_df = salted_df.filter(is_candidate).withColumn(flag_col, is_first(*keys))
    return salted_df.filter(~is_candidate).unionByName(reranked_df).drop("_salt")
