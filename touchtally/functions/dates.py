"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    month,
    sequence,
    substring,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

from touchtally.functions.exact import Operand, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def year_month(date_col: Operand = "deployment_date") -> Column:
    """Format a date as yyyy-MM."""
    return substring(as_column(date_col).cast("string"), 1, len("yyyy-MM"))


def month_start(date_col: Operand = "deployment_date") -> Column:
    """Truncate a date to the first of the month, a cheaper grouping key than the yyyy-MM string."""
    return trunc(date_col, "month")


def month_sequence(start: Operand, end: Operand) -> Column:
    """Return an array with the first day of each month from ``start`` to ``end``, including both months."""
    return sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))


def calendar_months_between(end: Operand, start: Operand) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def utc_date(timestamp_col: Operand) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def hours_between(end: Operand, start: Operand) -> Column:
    """Return the fractional hours from the ``start`` timestamp to the ``end`` timestamp."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR
