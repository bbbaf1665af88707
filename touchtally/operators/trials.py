"""Incremental return of an additional contact, estimated from randomized holdout trials."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, sqrt, unix_date, when, zeroifnull

from touchtally.functions.exact import to_cents, to_money
from touchtally.operators.frequency import MIN_CHANNEL_SAMPLE
from touchtally.operators.timeline import (
    FREQUENCY_DAYS,
    rolling_contact_count,
    filter_known_clients,
)
from touchtally.scale.skew import combine_heavy

ARMS = ("sent", "withheld")


def aggregate_trials(assignments: DataFrame) -> DataFrame:
    """Aggregate each arm's valid trials, conversions and revenue in cents per client, day and channel."""
    is_valid = col("arm").isin(*ARMS) & col("conversion_flag").isin(0, 1)
    trials = (
        assignments.dropna(subset=["client_id", "assigned_date"])
        .filter(is_valid)
        .distinct()
    )
    metrics = {
        "": lit(1),
        "_conversions": col("conversion_flag"),
        "_cents": zeroifnull(to_cents("revenue")),
    }
    sums = [
        F.sum(when(col("arm") == arm, metrics[suffix])).alias(arm + suffix)
        for arm in ARMS
        for suffix in metrics
    ]
    return trials.groupBy(
        "client_id", unix_date("assigned_date").alias("day"), "channel"
    ).agg(*sums)


def trial_incremental_return(
    assignments: DataFrame,
    deployments: DataFrame,
    bookings: DataFrame,
    period_start: date,
    min_trials: int = MIN_CHANNEL_SAMPLE,
) -> DataFrame:
    """Compute the lift of the sent arm over the withheld arm, per channel and prior 30-day contact count.

    Assignment rows are deduplicated. ``net_return`` is the revenue lift minus the channel's highest cost per
    contact in ``bookings`` for the planning period starting on ``period_start``, or null if it has no booking.
    """
    trials = aggregate_trials(assignments)
    min_date, max_date = (
        assignments.agg(agg_func("assigned_date")).scalar()
        for agg_func in (F.min, F.max)
    )
    deployments_in_range = deployments.filter(
        col("deployment_date").between(date_sub(min_date, FREQUENCY_DAYS), max_date)
    )
    day = unix_date("deployment_date").alias("day")
    contacts = filter_known_clients(deployments_in_range).select(
        "client_id", day, lit(1).alias("contacts")
    )
    # Union trials into the client timelines to avoid joining each trial to its client's contacts.
    timelines = trials.unionByName(
        combine_heavy(contacts, ["client_id"], ["contacts"]), allowMissingColumns=True
    )
    sent, withheld = map(col, ARMS)
    arm_totals = (
        timelines.withColumn(
            "prior_contacts",
            zeroifnull(
                rolling_contact_count(FREQUENCY_DAYS) - rolling_contact_count(0)
            ),
        )
        .filter(col("contacts").isNull())
        .groupBy("channel", "prior_contacts")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in trials.columns
                if name.startswith(ARMS)
            ]
        )
        .filter(sent + withheld >= min_trials)
    )

    def arm_mean(arm: str, metric: str) -> Column:
        return col(f"{arm}_{metric}") / col(arm)

    sent_rate, withheld_rate = (arm_mean(arm, "conversions") for arm in ARMS)
    revenue_lift = to_money(arm_mean("sent", "cents") - arm_mean("withheld", "cents"))
    period_bookings = bookings.filter(col("period_start") == period_start)
    channel_costs = period_bookings.groupBy("channel").agg(
        F.max("cost_per_contact").alias("cost")
    )
    return arm_totals.join(channel_costs, "channel", "left").select(
        "channel",
        "prior_contacts",
        *ARMS,
        (sent_rate - withheld_rate).alias("conversion_lift"),
        sqrt(
            sent_rate * (1 - sent_rate) / sent
            + withheld_rate * (1 - withheld_rate) / withheld
        ).alias("std_error"),
        revenue_lift.alias("revenue_lift"),
        (revenue_lift - col("cost")).alias("net_return"),
    )
