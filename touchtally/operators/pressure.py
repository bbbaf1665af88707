"""Client contact pressure: frequency distribution, over-contact detection and frequency cap simulation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    lead,
    least,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
)

from touchtally.functions.exact import percent, to_money_or_zero
from touchtally.functions.measures import roll_up_with_reach
from touchtally.operators.timeline import (
    CLIENT_DAY,
    FREQUENCY_DAYS,
    WINDOW_DAYS,
    aggregate_client_days,
    client_timeline_window,
    filter_known_clients,
    build_timeline_aggregates,
    build_window_aggregates,
)
from touchtally.scale.sizing import sized_to_input

# Contact policy: maximum contacts per client in a trailing window of FREQUENCY_DAYS.
CONTACT_CAP = 3


@sized_to_input
def contact_pattern_distribution(
    deployments: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Count deployments and clients by trailing window and number of other contacts in that window."""
    return roll_up_with_reach(
        build_window_aggregates(deployments, window_days), ["window_days", "frequency"]
    ).select(
        "window_days",
        col("frequency").alias("contacts"),
        col("contacts").alias("deployments"),
        col("unique_clients").alias("clients"),
    )


@sized_to_input
def over_contact_episodes(
    deployments: DataFrame, as_of: date, min_contacts: int = 10, window_days: int = 90
) -> DataFrame:
    """Find contiguous date ranges, through ``as_of``, where a client's rolling count is at least ``min_contacts``.

    The count changes only when contacts enter or leave the window, so only those days are evaluated.
    """
    day = col("day")
    contacts = col("contacts")
    as_of_day = unix_date(lit(as_of))
    entry_event = struct(day, contacts.alias("change"), contacts)
    exit_event = struct(
        (day + window_days + 1).alias("day"),
        (-contacts).alias("change"),
        lit(0).alias("contacts"),
    )
    deltas = (
        build_timeline_aggregates(filter_known_clients(deployments))
        .select("client_id", inline(array(entry_event, exit_event)))
        .filter(day <= as_of_day)
        .groupBy("client_id", "day")
        .agg(F.sum("change").alias("change"), F.sum("contacts").alias("contacts"))
    )
    intervals = deltas.withColumns(
        {
            "load": F.sum("change").over(client_timeline_window()),
            "until": coalesce(
                lead("day").over(client_timeline_window()) - 1, as_of_day
            ),
        }
    )
    is_episode_start = col("load") - col("change") < min_contacts
    return (
        intervals.filter(col("load") >= min_contacts)
        .withColumn(
            "episode", count_if(is_episode_start).over(client_timeline_window())
        )
        .groupBy("client_id", "episode")
        .agg(
            date_from_unix_date(F.min("day")).alias("start_date"),
            date_from_unix_date(F.max("until")).alias("end_date"),
            F.max("load").alias("peak_contacts"),
            F.sum("contacts").alias("contacts_during"),
        )
        .drop("episode")
    )


def _apply_frequency_caps(
    deployments: DataFrame, caps: Sequence[int], window_days: int, *measures: str
) -> DataFrame:
    """Return planned, allowed and suppressed contact counts, plus ``measures``, per client, ``day`` and ``cap``.

    Suppressed contacts do not count toward the cap, so each day depends on the results of earlier days.
    These are computed by folding over the client's contact days, with at most one entry per calendar day.
    """

    def apply_cap(acc: Column, daily_plan: Column) -> Column:
        sent_in_window = F.filter(
            acc.sent_days, lambda sent_day: sent_day >= daily_plan.day - window_days
        )
        allowed = least(daily_plan.planned, col("cap") - size(sent_in_window))
        return struct(
            concat(
                sent_in_window, array_repeat(daily_plan.day, allowed.cast("int"))
            ).alias("sent_days"),
            concat(acc.allowed, array(allowed)).alias("allowed"),
        )

    initial_state = struct(array(), array()).cast(
        "struct<sent_days: array<int>, allowed: array<bigint>>"
    )
    plan_struct = struct("day", col("contacts").alias("planned"), *measures)
    return (
        aggregate_client_days(deployments.dropna(subset=CLIENT_DAY))
        .repartition("client_id")
        .groupBy("client_id")
        .agg(sort_array(collect_list(plan_struct)).alias("plans"))
        .withColumn("cap", explode(lit(list(caps))))
        .withColumn("allowed", aggregate("plans", initial_state, apply_cap).allowed)
        .select("client_id", "cap", inline(arrays_zip("plans", "allowed")))
        .select("client_id", "cap", "plans.*", "allowed")
        .withColumn("suppressed", col("planned") - col("allowed"))
    )


def frequency_cap_suppression(
    deployments: DataFrame, cap: int = CONTACT_CAP, window_days: int = FREQUENCY_DAYS
) -> DataFrame:
    """Count the planned contacts a cap allows per client and day. Suppressed contacts do not count toward it."""
    return _apply_frequency_caps(deployments, [cap], window_days).select(
        "client_id",
        date_from_unix_date("day").alias("deployment_date"),
        "planned",
        "allowed",
        "suppressed",
    )


def frequency_cap_scenarios(
    deployments: DataFrame,
    caps: Sequence[int] = (2, 3, 4, 6),
    window_days: int = FREQUENCY_DAYS,
) -> DataFrame:
    """Simulate each cap and report the contacts suppressed and the conversions and revenue at risk.

    When only some of a day's contacts are suppressed, that day's outcomes are prorated accordingly.
    """
    suppressed = col("suppressed")
    suppressed_share = suppressed / col("planned")
    client_totals = (
        _apply_frequency_caps(deployments, caps, window_days, "conversions", "cents")
        .groupBy("client_id", "cap")
        .agg(
            *[F.sum(name).alias(name) for name in ("planned", "suppressed")],
            *[
                F.sum(col(name) * suppressed_share).alias(name)
                for name in ("conversions", "cents")
            ],
        )
    )
    return client_totals.groupBy("cap").agg(
        F.sum("planned").alias("deployments"),
        F.sum(suppressed).alias("suppressed"),
        percent(F.sum(suppressed), F.sum("planned")).alias("suppressed_pct"),
        count_if(suppressed > 0).alias("capped_clients"),
        F.sum("conversions").alias("conversions_at_risk"),
        to_money_or_zero(F.sum("cents")).alias("revenue_at_risk"),
    )
