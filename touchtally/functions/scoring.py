"""Business rules applied to aggregated measures: engagement score, client segment and confidence level."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, least, lit, when, zeroifnull

from touchtally.functions.exact import (
    Operand,
    as_column,
    rounded_divide,
    rounded_percent,
    to_money,
)

# Engagement score weights in percent, and the revenue per contact at which the revenue score is capped.
RESPONSE_WEIGHT = 30
CONVERSION_WEIGHT = 50
REVENUE_WEIGHT = 20
MAX_SCORE_REVENUE = 100

# Minimum sample sizes for high and medium confidence.
HIGH_CONFIDENCE_ROWS = 1000
MEDIUM_CONFIDENCE_ROWS = 100


@dataclass(frozen=True)
class SegmentRules:
    """Minimum thresholds for the client segments. Rates are in percent."""

    high_value_conversion_rate: float = 10
    high_value_revenue: float = 1000
    medium_value_conversion_rate: float = 5
    medium_value_revenue: float = 500
    engaged_response_rate: float = 20
    over_contacted_contacts: int = 10


STANDARD_RULES = SegmentRules()


def engagement_score(null_revenue_as_zero: bool = False) -> Column:
    """Compute a client's engagement score (0 to 100) from its rounded rates and revenue per contact.

    To match the existing reports, a client with no recorded revenue gets the maximum revenue score
    unless ``null_revenue_as_zero`` is set.
    """
    cents = zeroifnull("cents") if null_revenue_as_zero else col("cents")
    response = rounded_divide(col("response_sum") * 10_000, "contacts")
    conversion = rounded_divide(col("conversion_sum") * 10_000, "contacts")
    revenue = least(rounded_divide(cents, "contacts"), lit(MAX_SCORE_REVENUE * 100))
    weighted_sum = (
        response * RESPONSE_WEIGHT
        + conversion * CONVERSION_WEIGHT
        + revenue * REVENUE_WEIGHT
    )
    return rounded_divide(weighted_sum, lit(100)) / 100


def client_segment(rules: SegmentRules = STANDARD_RULES) -> Column:
    """Return the first segment whose thresholds a client meets. A null metric never meets a threshold."""
    response_rate = rounded_percent("response_sum", "contacts")
    conversion_rate = rounded_percent("conversion_sum", "contacts")
    revenue = to_money("cents")
    is_high_value = (conversion_rate >= rules.high_value_conversion_rate) & (
        revenue >= rules.high_value_revenue
    )
    is_medium_value = (conversion_rate >= rules.medium_value_conversion_rate) | (
        revenue >= rules.medium_value_revenue
    )
    return (
        when(is_high_value, "High Value")
        .when(is_medium_value, "Medium Value")
        .when(response_rate >= rules.engaged_response_rate, "Engaged Non-Converter")
        .when(col("contacts") >= rules.over_contacted_contacts, "Over-Contacted")
        .otherwise("Low Engagement")
    )


def confidence_level(sample_size: Operand) -> Column:
    """Return 'High', 'Medium' or 'Low' based on the sample size."""
    row_count = as_column(sample_size)
    return (
        when(row_count >= HIGH_CONFIDENCE_ROWS, "High")
        .when(row_count >= MEDIUM_CONFIDENCE_ROWS, "Medium")
        .otherwise("Low")
    )
