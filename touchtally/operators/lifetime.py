"""Client lifetime metrics: revenue by cohort and time to first conversion."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    first,
    lead,
    lit,
    product,
    sequence,
    struct,
    when,
)

from touchtally.functions.dates import month_start, calendar_months_between, year_month
from touchtally.functions.exact import to_money_or_zero
from touchtally.functions.measures import roll_up_measures, aggregate_measures
from touchtally.operators.timeline import filter_known_clients


def cohort_lifetime_value(deployments: DataFrame, as_of: date) -> DataFrame:
    """Compute cumulative revenue per client for each first-contact month cohort, monthly through ``as_of``."""
    client_months = aggregate_measures(
        filter_known_clients(deployments), ["client_id", month_start().alias("month")]
    )
    active_months = roll_up_measures(
        client_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("client_id"))
        ),
        ["cohort", calendar_months_between("month", "cohort").alias("age")],
        count("*").alias("contacted"),
        count_if(col("conversions") > 0).alias("converting"),
    )
    cohort_window = Window.partitionBy("cohort").orderBy("age")
    # Forward-fill each active month across the inactive months that follow it.
    fill_end = coalesce(
        lead("age").over(cohort_window) - 1,
        calendar_months_between(lit(as_of), "cohort"),
    )
    curves = active_months.withColumns(
        {
            "cohort_clients": first("contacted").over(cohort_window),
            "cents_so_far": F.sum("cents").over(cohort_window),
            "covered": sequence("age", fill_end),
        }
    )

    def zero_if_inactive(measure: str) -> Column:
        return when(col("months_since") == col("age"), col(measure)).otherwise(0)

    return curves.withColumn("months_since", explode("covered")).select(
        year_month("cohort").alias("cohort_month"),
        "months_since",
        "cohort_clients",
        zero_if_inactive("contacted").alias("contacted_clients"),
        zero_if_inactive("converting").alias("converting_clients"),
        to_money_or_zero(zero_if_inactive("cents")).alias("revenue"),
        (to_money_or_zero("cents_so_far") / col("cohort_clients")).alias(
            "lifetime_value"
        ),
    )


def _get_survival_durations(deployments: DataFrame, as_of: date) -> DataFrame:
    """Return each client's initial segment and days to first conversion, right-censored at ``as_of``."""
    is_observed_conversion = (col("conversion_flag") == 1) & (
        col("conversion_date") <= as_of
    )
    contact_sort_key = struct(
        "deployment_date", col("segment").isNull().alias("is_unknown"), "segment"
    )
    clients = deployments.groupBy("client_id").agg(
        F.min(contact_sort_key).alias("opening"),
        # The set is bounded to one entry per calendar day, regardless of the client's row count.
        collect_set(when(is_observed_conversion, col("conversion_date"))).alias(
            "conversion_dates"
        ),
    )
    first_contact_date = col("opening.deployment_date")
    first_conversion_date = array_min(
        F.filter("conversion_dates", lambda day: day >= first_contact_date)
    )
    return clients.withColumn("converted_on", first_conversion_date).select(
        "opening.segment",
        datediff(coalesce("converted_on", lit(as_of)), first_contact_date).alias(
            "duration_days"
        ),
        "converted_on",
    )


def first_conversion_survival(deployments: DataFrame, as_of: date) -> DataFrame:
    """Compute Kaplan-Meier curves per marketing segment: the share of clients not yet converted after n days."""
    event_counts = (
        _get_survival_durations(filter_known_clients(deployments), as_of)
        .groupBy("segment", "duration_days")
        .agg(count("converted_on").alias("converted"), count("*").alias("ended"))
    )
    segment_window = Window.partitionBy("segment")
    at_risk = F.sum("ended").over(segment_window.orderBy(desc("duration_days")))
    survival = product(1 - col("converted") / col("at_risk")).over(
        segment_window.orderBy("duration_days")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "segment",
        "duration_days",
        "at_risk",
        "converted",
        (col("ended") - col("converted")).alias("censored"),
        survival.alias("survival"),
    )
