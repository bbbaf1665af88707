"""Compact hash keys for composite keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, xxhash64


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Null indicators are included because Spark's hash skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))
