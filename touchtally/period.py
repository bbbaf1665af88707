"""The date range covered by an analysis."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Default as-of date for the named queries.
ANALYSIS_DATE = date(2026, 1, 20)

# The table-based reports look back by calendar months, the file-based ones by a fixed number of days.
LOOKBACK_MONTHS = 18
LOOKBACK_DAYS = 548


def add_months(base_date: date, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of a shorter month."""
    year, month_index = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    month = month_index + 1
    return date(year, month, min(base_date.day, calendar.monthrange(year, month)[1]))


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def months_to(cls, end: date, months: int = LOOKBACK_MONTHS) -> Period:
        """Create a period that starts ``months`` calendar months before ``end``."""
        return cls(add_months(end, -months), end)

    @classmethod
    def days_to(cls, end: date, days: int = LOOKBACK_DAYS) -> Period:
        """Create a period that starts ``days`` days before ``end``."""
        return cls(end - timedelta(days), end)

    def contains(self, column: str = "deployment_date") -> Column:
        """Return a predicate for whether a date column is within the period; null for a null date."""
        return col(column).between(self.start, self.end)

    def select(self, deployments: DataFrame) -> DataFrame:
        """Filter deployments to the period, pruning partitions if the table is partitioned by month."""
        if "year_month" in deployments.columns:
            partition_filter = col("year_month").between(
                f"{self.start:%Y-%m}", f"{self.end:%Y-%m}"
            )
            deployments = deployments.filter(partition_filter)
        return deployments.filter(self.contains())
