"""Monthly performance per channel and conversion projections for recent months."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
)

from touchtally.functions.dates import month_start, year_month
from touchtally.functions.exact import percent, ratio, rounded_percent, to_money
from touchtally.functions.measures import days_to, aggregate_measures, unique_clients


def _aggregate_channel_months(deployments: DataFrame) -> DataFrame:
    monthly_totals = aggregate_measures(
        deployments, [month_start().alias("month"), "channel"], unique_clients()
    )
    return monthly_totals.withColumn("year_month", year_month("month"))


def monthly_trends(deployments: DataFrame) -> DataFrame:
    """Return volume, reach, percentage rates and revenue, with growth over the channel's previous active month."""
    prev_month_contacts = lag("contacts").over(
        Window.partitionBy("channel").orderBy("month")
    )
    growth = rounded_percent(
        col("contacts") - col("prev_month_deployments"), "prev_month_deployments"
    )
    return (
        _aggregate_channel_months(deployments)
        .withColumn("prev_month_deployments", prev_month_contacts)
        .select(
            "year_month",
            "channel",
            col("contacts").alias("deployments"),
            "unique_clients",
            rounded_percent("response_sum", "contacts").alias("response_rate"),
            rounded_percent("conversion_sum", "contacts").alias("conversion_rate"),
            to_money("cents").alias("total_revenue"),
            "prev_month_deployments",
            growth.alias("deployment_growth_pct"),
        )
    )


def monthly_trends_raw(deployments: DataFrame) -> DataFrame:
    """Return the count of rows with a tactic id, reach, mean outcome flags as unrounded fractions, and revenue."""
    return _aggregate_channel_months(deployments).select(
        "year_month",
        "channel",
        col("identified_contacts").alias("deployments"),
        "unique_clients",
        ratio("response_sum", "response_values").alias("response_rate"),
        ratio("conversion_sum", "conversion_values").alias("conversion_rate"),
        to_money("cents").alias("total_revenue"),
    )


def projected_conversions(
    deployments: DataFrame, as_of: date, settling_days: int = 90
) -> DataFrame:
    """Return conversions observed up to ``as_of`` and projected final conversions, per month and channel.

    Conversion lag understates recent months. Mature contacts (at least ``settling_days`` old) give each
    channel's cumulative distribution of days to conversion; ``maturity`` is that distribution evaluated at
    each contact's age and averaged over the month. Only conversions dated 0 to ``settling_days`` after
    their contact count. A channel with no conversions from mature contacts gets no projection.
    """
    age = least(datediff(lit(as_of), "deployment_date"), lit(settling_days))
    delay = when(days_to("conversion").between(0, age), days_to("conversion"))
    counts = deployments.groupBy(
        "channel", month_start().alias("month"), age.alias("age"), delay.alias("delay")
    ).count()

    # Key contacts by age and mature conversions by delay, so one running sum gives the CDF at each contact's age.
    row_count, zero = col("count"), lit(0)
    conversions = when(col("delay").isNotNull(), row_count).otherwise(zero)
    mature_conversions = when(col("age") == settling_days, conversions).otherwise(zero)
    entries = [
        struct("age", row_count, conversions, zero),
        struct("delay", zero, zero, mature_conversions),
    ]
    entry_schema = (
        "struct<days: int, contacts: bigint, conversions: bigint, settled: bigint>"
    )
    channel_window = Window.partitionBy("channel")
    delay_cdf = ratio(
        F.sum("settled").over(channel_window.orderBy("days")),
        F.sum("settled").over(channel_window),
    )
    return (
        counts.select(
            "channel",
            "month",
            inline(array(*[entry.cast(entry_schema) for entry in entries])),
        )
        .withColumn("arrived", delay_cdf)
        .groupBy(year_month("month").alias("year_month"), "channel")
        .agg(
            F.sum("contacts").alias("deployments"),
            F.sum("conversions").alias("conversions"),
            ratio(F.sum(col("contacts") * col("arrived")), F.sum("contacts")).alias(
                "maturity"
            ),
        )
        .withColumn("projected_conversions", ratio("conversions", "maturity"))
        .withColumn(
            "projected_conversion_rate", percent("projected_conversions", "deployments")
        )
    )
