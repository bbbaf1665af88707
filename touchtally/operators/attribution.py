"""Rule-based channel attribution and conversion path analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from touchtally.functions.exact import ratio, to_cents, to_money
from touchtally.operators.timeline import client_timeline_window, filter_known_clients
from touchtally.scale.skew import combine_heavy

MODELS = ("first_touch", "last_touch", "linear")
UNKNOWN_CHANNEL = "(unknown)"


def _build_journeys(deployments: DataFrame, lookback_days: int) -> DataFrame:
    """Build event rows with a client, day and channel, each counting either conversions or touches.

    A touch is a contact followed by a conversion of the same client within ``lookback_days``.
    """
    zero = lit(0)

    def build_event(
        day: Column, contacts: Column, conversions: Column, cents: Column
    ) -> Column:
        return struct(
            unix_date(day).alias("day"),
            (contacts > 0).alias("is_touch"),
            contacts.alias("contacts"),
            conversions.alias("conversions"),
            cents.alias("cents"),
        )

    conversion_date = when(col("conversion_flag") == 1, col("conversion_date"))
    contact = build_event(col("deployment_date"), lit(1), zero, zero)
    conversion = build_event(
        conversion_date, zero, lit(1), zeroifnull(to_cents("revenue"))
    )
    events = filter_known_clients(deployments).select(
        "client_id", "channel", inline(array(contact, conversion))
    )
    return (
        combine_heavy(
            events.filter(col("day").isNotNull()),
            ["client_id"],
            ["contacts", "conversions", "cents"],
        )
        .withColumn(
            "coming_conversions",
            F.sum("conversions").over(
                client_timeline_window().rangeBetween(0, lookback_days)
            ),
        )
        .filter(col("coming_conversions") > 0)
    )


def _credit(model: str, measure: str, lookback_days: int) -> Column:
    """Return the conversions or cents a model attributes to a row. A conversion with no touches keeps its credit."""
    if model == "linear":
        per_touch = F.sum(ratio(measure, "touches")).over(
            client_timeline_window().rangeBetween(0, lookback_days)
        )
    else:
        credited_day_window = Window.partitionBy("client_id", f"{model}_day")
        per_touch = ratio(
            F.sum(measure).over(credited_day_window),
            F.sum("contacts").over(credited_day_window),
        )
    return when(col("touches") > 0, per_touch * col("contacts")).otherwise(col(measure))


def conversion_attribution(
    deployments: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Attribute conversions and revenue to channels using the first-touch, last-touch and linear models.

    A conversion's touches are its client's contacts in the ``lookback_days`` up to the conversion date.
    If there are none, the converting contact gets full credit. To avoid joining conversions to touches,
    a lookback window determines how each conversion is split, and each touch then sums its shares.
    """
    day, is_touch = col("day"), col("is_touch")
    lookback_window = client_timeline_window().rangeBetween(-lookback_days, 0)
    journeys = _build_journeys(deployments, lookback_days).withColumns(
        {
            "touches": F.sum("contacts").over(lookback_window),
            "first_touch_day": when(is_touch, day).otherwise(
                F.min(when(is_touch, day)).over(lookback_window)
            ),
            "last_touch_day": F.max(when(is_touch, day)).over(lookback_window),
        }
    )
    attributions = [
        struct(
            lit(model).alias("model"),
            *[
                _credit(model, measure, lookback_days).alias(measure)
                for measure in ("conversions", "cents")
            ],
        )
        for model in MODELS
    ]
    return (
        journeys.withColumn("awards", array(*attributions))
        .select("channel", inline("awards"))
        .filter(col("conversions") > 0)
        .groupBy("model", "channel")
        .agg(
            F.sum("conversions").alias("attributed_conversions"),
            to_money(F.sum("cents")).alias("attributed_revenue"),
        )
    )


def conversion_paths(deployments: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Aggregate conversions and revenue by path, such as 'EMAIL > SMS'. The path is null if there are no touches.

    A path lists the distinct channels of a conversion's touches, ordered by first touch day.
    Same-day ties are broken by channel name.
    """
    touch_channel = when(col("is_touch"), coalesce("channel", lit(UNKNOWN_CHANNEL)))
    lookback_channels = collect_list("day_channels").over(
        client_timeline_window().rangeBetween(-lookback_days, 0)
    )
    path_channels = array_distinct(flatten("recent_days"))
    path = when(size(path_channels) > 0, array_join(path_channels, " > "))
    return (
        _build_journeys(deployments, lookback_days)
        .groupBy("client_id", "day")
        .agg(
            sort_array(collect_set(touch_channel)).alias("day_channels"),
            F.sum("conversions").alias("conversions"),
            F.sum("cents").alias("cents"),
        )
        .withColumn("recent_days", lookback_channels)
        .filter(col("conversions") > 0)
        .groupBy(path.alias("path"), size(path_channels).alias("channels"))
        .agg(
            F.sum("conversions").alias("conversions"),
            to_money(F.sum("cents")).alias("total_revenue"),
        )
    )
