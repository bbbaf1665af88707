"""Deterministic arithmetic whose results do not depend on partitioning.

Monetary amounts are summed as whole cents, and each rounded value comes from a single division of two integers.
Exact ties are therefore rounded away from zero on every run and on every cluster.

Cents are stored as doubles, so sums are exact up to 2**53 (90 trillion currency units). Larger sums keep the
16-digit precision of the inputs, so an extreme outlier shows up in the totals instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    rint,
    sqrt,
    try_divide,
    try_multiply,
    try_subtract,
    zeroifnull,
)

Operand = Column | str


def as_column(operand: Operand) -> Column:
    """Return a Column for a column or column name."""
    return col(operand) if isinstance(operand, str) else operand


def to_wide_decimal(value: Operand) -> Column:
    """Cast an integer to decimal(38, 0) for products that would overflow a bigint; null beyond 38 digits."""
    return as_column(value).try_cast("decimal(38, 0)")


def to_cents(amount: Operand) -> Column:
    """Convert a monetary amount to whole cents."""
    return rint(as_column(amount) * 100)


def to_money(cents: Operand) -> Column:
    """Convert cents to a monetary amount, preserving nulls."""
    return as_column(cents) / 100


def to_money_or_zero(cents: Operand) -> Column:
    """Convert cents to a monetary amount, treating null as 0."""
    return to_money(zeroifnull(cents))


def ratio(numerator: Operand, denominator: Operand) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def percent(part: Operand, total: Operand) -> Column:
    """Return the unrounded percentage, or null if the total is 0."""
    return ratio(as_column(part) * 100, total)


def rounded_divide(numerator: Operand, denominator: Operand) -> Column:
    """Divide two integers and round half away from zero to a whole number; null if the denominator is 0.

    For numerators below 2**52, floating-point division produces a tie if and only if the exact quotient is a tie.
    """
    return F.round(ratio(numerator, denominator))


def rounded_ratio(numerator: Operand, denominator: Operand, digits: int) -> Column:
    """Divide two integers and round half away from zero to ``digits`` decimal places."""
    return rounded_divide(as_column(numerator) * 10**digits, denominator) / 10**digits


def rounded_percent(part: Operand, total: Operand) -> Column:
    """Compute a percentage from two integers, rounded half away from zero to two decimal places."""
    return rounded_divide(as_column(part) * 10_000, total) / 100


def rounded_money(cents: Operand, divisor: Operand) -> Column:
    """Divide cents by ``divisor`` and return a monetary amount, rounded half away from zero to the cent."""
    return to_money(rounded_divide(cents, divisor))


def sample_stddev(count: Operand, total: Operand, sum_of_squares: Operand) -> Column:
    """Compute the sample standard deviation from exact integer sums; null below two values or beyond 38 digits."""
    n = to_wide_decimal(count)
    decimal_total = to_wide_decimal(total)
    numerator = try_subtract(
        try_multiply(n, sum_of_squares), try_multiply(decimal_total, decimal_total)
    )
    return sqrt(ratio(numerator.cast("double"), n * (n - 1)))
