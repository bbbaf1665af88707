"""Input monitoring to detect failed loads, delayed feeds and targeting drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    lead,
    lit,
    log,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    weekday,
    when,
)

from touchtally.functions.dates import hours_between, month_start, utc_date, year_month
from touchtally.period import Period
from touchtally.scale.percentiles import exact_percentiles

# Scale factor from median absolute deviation (MAD) to standard deviation for a normal distribution.
MAD_SCALE = 1.4826

# Conventional thresholds for the population stability index (PSI).
PSI_MODERATE_THRESHOLD = 0.1
PSI_SIGNIFICANT_THRESHOLD = 0.25


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    mid = (size(values) - 1) / 2
    return (
        get(sorted_values, floor(mid).cast("int"))
        + get(sorted_values, ceil(mid).cast("int"))
    ) / 2


def _count_daily_volumes(deployments: DataFrame, period: Period) -> DataFrame:
    """Count daily deployments per channel, from its first active day to the end of the period."""
    day = col("deployment_date")
    next_active_day = lead(day).over(Window.partitionBy("channel").orderBy(day))
    # Expand each active day to include the inactive days after it, so that gaps are zero-filled.
    date_range = sequence(day, coalesce(next_active_day - 1, lit(period.end)))
    volume = when(col("report_date") == day, col("count")).otherwise(0)
    return (
        period.select(deployments)
        .groupBy("channel", day)
        .count()
        .withColumn("covered", date_range)
        .withColumn("report_date", explode("covered"))
        .select("channel", "report_date", volume.alias("deployments"))
    )


def volume_anomalies(
    deployments: DataFrame,
    period: Period,
    weeks: int = 8,
    tolerance: float = 4,
    drop_ratio: float = 0.1,
    spike_ratio: float = 2,
) -> DataFrame:
    """Classify daily channel volume as drop, spike or normal against the same weekday in the previous ``weeks``.

    Days with no rows are also evaluated, since a missed load produces none. They are excluded from later baselines
    unless the weekday is inactive at least 75% of the time. ``deviations`` is a robust z-score based on the median
    and MAD, so one outlier does not mask the next. A noisy channel may never reach ``tolerance``, so a day is also
    flagged if its volume falls to ``drop_ratio`` or rises to ``spike_ratio`` times the median. In both cases the
    change must exceed Poisson noise, which prevents false positives on low-volume channels.
    """
    weekday_window = Window.partitionBy("channel", weekday("report_date")).orderBy(
        "report_date"
    )
    volume, median_volume, z_score = map(
        col, ("deployments", "usual_deployments", "deviations")
    )
    nonzero_volumes = array_remove("earlier", 0)
    baseline = when(size(nonzero_volumes) * 4 > weeks, nonzero_volumes).otherwise(
        col("earlier")
    )
    robust_stddev = (
        _median(transform("earlier", lambda x: F.abs(x - median_volume))) * MAD_SCALE
    )
    # Variance-stabilizing transform: twice the square root of a Poisson count has a standard deviation of about 1.
    is_significant = 2 * F.abs(sqrt(volume + 1) - sqrt(median_volume + 1)) >= tolerance
    is_drop = (z_score <= -tolerance) | (
        is_significant & (volume <= median_volume * drop_ratio)
    )
    is_spike = (z_score >= tolerance) | (
        is_significant & (volume >= median_volume * spike_ratio)
    )
    return (
        _count_daily_volumes(deployments, period)
        .withColumn(
            "earlier", collect_list(volume).over(weekday_window.rowsBetween(-weeks, -1))
        )
        .filter(size("earlier") == weeks)
        .withColumn("earlier", baseline)
        .withColumn("usual_deployments", _median(col("earlier")))
        .withColumn(
            "deviations",
            (volume - median_volume)
            / greatest(robust_stddev, sqrt(median_volume), lit(1)),
        )
        .withColumn(
            "finding", when(is_drop, "drop").when(is_spike, "spike").otherwise("normal")
        )
        .drop("earlier")
    )


def contact_mix_drift(
    deployments: DataFrame,
    dimensions: Sequence[str] = ("channel", "segment", "offer_type"),
) -> DataFrame:
    """Compute the month-over-month population stability index of each dimension's label distribution.

    A mix shift alone can explain a trend in the overall rates. Label counts in both months are smoothed
    by adding 0.5, so labels that appear or disappear make a large but finite contribution.
    """
    row_count, zero = col("count"), lit(0)
    as_current = struct("month", row_count.alias("now"), zero.alias("before"))
    as_previous = struct(
        add_months("month", 1).alias("month"),
        zero.alias("now"),
        row_count.alias("before"),
    )

    def share(count_col: str) -> Column:
        return (col(count_col) + 0.5) / F.sum(col(count_col) + 0.5).over(
            Window.partitionBy("month", "dimension")
        )

    psi = col("stability_index")
    finding = (
        when(psi >= PSI_SIGNIFICANT_THRESHOLD, "changed")
        .when(psi >= PSI_MODERATE_THRESHOLD, "shifting")
        .otherwise("stable")
    )
    return (
        deployments.groupBy(month_start().alias("month"), *dimensions)
        .count()
        .unpivot(["month", "count"], list(dimensions), "dimension", "label")
        .select("dimension", "label", inline(array(as_current, as_previous)))
        .groupBy("month", "dimension", "label")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn(
            "term",
            (share("now") - share("before")) * log(share("now") / share("before")),
        )
        .groupBy("month", "dimension")
        .agg(
            F.sum("now").alias("deployments"),
            F.sum("before").alias("prev_month_deployments"),
            count_if(col("before") == 0).alias("new_labels"),
            count_if(col("now") == 0).alias("lost_labels"),
            F.sum("term").alias("stability_index"),
        )
        .filter((col("deployments") > 0) & (col("prev_month_deployments") > 0))
        .select(year_month("month").alias("year_month"), "*", finding.alias("finding"))
        .drop("month")
    )


def outcome_feed_delays(
    outcome_events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of first-delivery latency, in hours, by arrival month and outcome type.

    This shows how many outcomes a lateness threshold excludes. Latency is rounded up to whole hours and
    clamped to zero for events received before their event time. Events with a null event time are ignored.
    """
    delay_hours = greatest(ceil(hours_between("received_time", "event_time")), lit(0))
    delays = (
        outcome_events.filter(col("event_time").isNotNull())
        .groupBy("event_id", "outcome_type", "event_time")
        .agg(F.min("received_time").alias("received_time"))
        .withColumns(
            {"year_month": year_month(utc_date("received_time")), "hours": delay_hours}
        )
    )
    delay_percentiles = exact_percentiles(
        delays, ["year_month", "outcome_type"], "hours", percentiles
    )
    return delay_percentiles.withColumnRenamed("count", "events")
