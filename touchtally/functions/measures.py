"""The additive measures from which the reports are derived.

``aggregate_measures`` reduces deployments to sums and counts per group, and ``roll_up_measures`` rolls
them up to a coarser grain. Rates, means and standard deviations are computed last, so every step uses
map-side aggregation and a very large group costs no more to shuffle than a small one. Catalyst prunes
the measures that a report does not use, along with their source columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    raise_error,
    sqrt,
    when,
    zeroifnull,
)

from touchtally.functions.exact import Operand, ratio, sample_stddev, to_cents
from touchtally.functions.keys import fingerprint

OUTCOMES = ("response", "conversion")

_SHORT_CENTS = "cast(bigint(cents) AS decimal(13, 0))"

# SQL expressions for a single deployment's contribution to each measure.
MEASURES = {
    "contacts": "1",
    "identified_contacts": "int(tactic_id IS NOT NULL)",
    # Invalid flags such as 2 or -1 are included in the flag sums as is, but are not counted as outcomes.
    "responses": "int(response_flag <=> 1)",
    "response_sum": "response_flag",
    "response_values": "int(response_flag IS NOT NULL)",
    "conversions": "int(conversion_flag <=> 1)",
    "conversion_sum": "conversion_flag",
    "conversion_values": "int(conversion_flag IS NOT NULL)",
    "cents": "cents",
    "revenue_values": "int(cents IS NOT NULL)",
    # Most contacts have no revenue; skip them to avoid slow decimal arithmetic.
    "cents_squared": f"if(cents != 0 AND abs(cents) < 1e13, {_SHORT_CENTS} * {_SHORT_CENTS}, NULL)",
    "huge_cents_squared": "if(abs(cents) >= 1e13, cents * cents, NULL)",
}


def days_to(outcome: str) -> Column:
    """Return the days from a contact to its response or conversion; null unless the outcome flag is 1."""
    return when(
        col(f"{outcome}_flag") == 1, datediff(f"{outcome}_date", "deployment_date")
    )


def with_measures(deployments: DataFrame) -> DataFrame:
    """Add the row-level measure columns to each deployment."""
    measures = {name: expr(expression) for name, expression in MEASURES.items()}
    return deployments.withColumn("cents", to_cents("revenue")).withColumns(measures)


def aggregate_measures(
    deployments: DataFrame, keys: Sequence[Operand], *extra_aggs: Column
) -> DataFrame:
    """Group deployments by ``keys`` and compute every additive measure plus any ``extra_aggs``."""
    return roll_up_measures(with_measures(deployments), keys, *extra_aggs)


def aggregate_with_distinct(
    deployments: DataFrame,
    keys: Sequence[str],
    distinct_columns: Mapping[str, str],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate measures and exact distinct counts for groups with wide keys.

    ``distinct_columns`` maps each output name to the column to count. A single aggregation would shuffle
    every id with the grouping keys and all partial sums. Shuffling it with only a hash of the keys halves
    the work. On a hash collision, the query fails rather than returning incorrect counts.
    """
    group_hash = fingerprint(keys).alias("_group")
    counts = [
        count_distinct(column).alias(name) for name, column in distinct_columns.items()
    ]
    sums = aggregate_measures(deployments, keys, *extra_aggs).select("*", group_hash)
    is_unique = count("*").over(Window.partitionBy("_group")) == 1
    join_key = when(is_unique, col("_group")).otherwise(
        raise_error("two groups share a fingerprint")
    )
    return (
        sums.withColumn("_group", join_key)
        .join(deployments.groupBy(group_hash).agg(*counts), "_group")
        .drop("_group")
    )


def roll_up_measures(
    measures: DataFrame, keys: Sequence[Operand], *extra_aggs: Column
) -> DataFrame:
    """Sum existing measure columns to the coarser grain given by ``keys``."""
    return measures.groupBy(*keys).agg(
        *[expr(f"sum({name}) AS {name}") for name in MEASURES], *extra_aggs
    )


def roll_up_with_reach(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up measures and add ``unique_clients``, the exact number of distinct non-null clients.

    If the input is already partitioned by client, only the final sums are shuffled.
    """
    per_client = roll_up_measures(measures, ["client_id", *keys])
    return roll_up_measures(
        per_client, keys, count("client_id").alias("unique_clients")
    )


def unique_clients() -> Column:
    """Return an aggregate expression that counts distinct non-null clients."""
    return count_distinct("client_id").alias("unique_clients")


def mean_cents() -> Column:
    """Return a group's mean revenue in cents. Equal fractions give equal values, so it is safe to rank by."""
    return ratio("cents", "revenue_values")


def stddev_cents() -> Column:
    """Return the sample standard deviation of a group's revenue in cents, using exact sums unless they overflow."""
    n = col("revenue_values")
    squares = zeroifnull("cents_squared")
    large_squares = col("huge_cents_squared")
    exact = when(large_squares.isNull(), sample_stddev(n, "cents", squares))
    return coalesce(
        exact,
        sqrt(
            ratio(
                F.abs(
                    squares + zeroifnull(large_squares) - col("cents") * mean_cents()
                ),
                n - 1,
            )
        ),
    )
