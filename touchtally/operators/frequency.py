"""Impact of contact frequency on response, conversion and revenue, and the optimal frequency per channel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    first,
    lit,
    rank,
    sqrt,
    unix_date,
    when,
    zeroifnull,
)

from touchtally.functions.exact import (
    percent,
    ratio,
    rounded_money,
    rounded_percent,
    to_money,
    to_money_or_zero,
)
from touchtally.functions.measures import (
    mean_cents,
    roll_up_measures,
    roll_up_with_reach,
    stddev_cents,
)
from touchtally.functions.scoring import confidence_level
from touchtally.operators.timeline import (
    FREQUENCY,
    WINDOW_DAYS,
    frequency_tallies,
    build_window_aggregates,
)
from touchtally.scale.sizing import sized_to_input
from touchtally.scale.skew import first_per_key
from touchtally.storage.workspace import materialize

# Minimum number of contacts required to report a frequency, overall and per channel.
MIN_SAMPLE = 30
MIN_CHANNEL_SAMPLE = 100

RECOMMENDATION_TITLE = "Optimal Contact Frequency by Channel"


@sized_to_input
def frequency_impact(deployments: DataFrame, min_sample: int = MIN_SAMPLE) -> DataFrame:
    """Compute reach, percentage rates, revenue and a confidence level for each 30-day frequency."""
    aggregates = roll_up_with_reach(frequency_tallies(deployments), [FREQUENCY])
    return aggregates.filter(col("contacts") >= min_sample).select(
        FREQUENCY,
        col("contacts").alias("deployment_count"),
        "unique_clients",
        rounded_percent("response_sum", "response_values").alias("avg_response_rate"),
        rounded_percent("conversion_sum", "conversion_values").alias(
            "avg_conversion_rate"
        ),
        rounded_money("cents", "revenue_values").alias("avg_revenue"),
        to_money(F.round(stddev_cents())).alias("revenue_stddev"),
        confidence_level("contacts").alias("confidence_level"),
    )


@sized_to_input
def frequency_impact_by_segment(
    deployments: DataFrame,
    window_days: Sequence[int] = WINDOW_DAYS,
    min_sample: int = MIN_SAMPLE,
) -> DataFrame:
    """Compute unrounded rates and revenue by marketing segment, trailing window and contact frequency."""
    window_aggregates = build_window_aggregates(
        deployments, window_days, by=["segment"]
    )
    aggregates = roll_up_measures(
        window_aggregates, ["segment", "window_days", "frequency"]
    )
    return aggregates.filter(col("contacts") >= min_sample).select(
        "segment",
        "window_days",
        col("frequency").alias("contacts"),
        col("contacts").alias("deployment_count"),
        percent("response_sum", "response_values").alias("avg_response_rate"),
        percent("conversion_sum", "conversion_values").alias("avg_conversion_rate"),
        to_money(mean_cents()).alias("avg_revenue"),
        confidence_level("contacts").alias("confidence_level"),
    )


@sized_to_input
def channel_frequencies(deployments: DataFrame) -> DataFrame:
    """Aggregate measures by channel and 30-day frequency. Contacts on all channels count toward the frequency."""
    return roll_up_measures(
        frequency_tallies(deployments, by=["channel"]), ["channel", FREQUENCY]
    )


def frequency_impact_raw(channel_aggregates: DataFrame) -> DataFrame:
    """Roll up ``channel_frequencies`` to fractional rates and revenue per frequency, with no minimum sample size."""
    return roll_up_measures(channel_aggregates, [FREQUENCY]).select(
        FREQUENCY,
        col("identified_contacts").alias("deployments_count"),
        ratio("response_sum", "response_values").alias("avg_response_rate"),
        ratio("conversion_sum", "conversion_values").alias("avg_conversion_rate"),
        to_money(mean_cents()).alias("avg_revenue"),
        to_money(stddev_cents()).alias("revenue_stddev"),
    )


def optimal_frequency_raw(
    channel_aggregates: DataFrame, min_sample: int = MIN_CHANNEL_SAMPLE
) -> DataFrame:
    """Compute fractional rates and revenue statistics for ``channel_frequencies`` groups that meet ``min_sample``."""
    return channel_aggregates.filter(col("identified_contacts") >= min_sample).select(
        "channel",
        FREQUENCY,
        col("identified_contacts").alias("sample_size"),
        ratio("response_sum", "response_values").alias("response_rate"),
        ratio("conversion_sum", "conversion_values").alias("conversion_rate"),
        to_money(mean_cents()).alias("avg_revenue"),
        to_money(stddev_cents()).alias("revenue_std"),
    )


def top_frequencies_raw(frequencies: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` rows of ``optimal_frequency_raw`` by mean revenue, in descending order."""
    sort_order = [
        desc_nulls_last("avg_revenue"),
        asc_nulls_last("channel"),
        asc(FREQUENCY),
    ]
    return frequencies.orderBy(*sort_order).limit(count)


def _baseline_value(column: str) -> Column:
    """Return the column's value at the channel's lowest reported frequency, which is not necessarily 0."""
    return first(column).over(Window.partitionBy("channel").orderBy(FREQUENCY))


@sized_to_input
def optimal_frequency(
    deployments: DataFrame, min_sample: int = MIN_CHANNEL_SAMPLE
) -> DataFrame:
    """Compute rates, conversion lift over the baseline and revenue rank by channel and 30-day frequency."""
    aggregates = channel_frequencies(deployments).filter(col("contacts") >= min_sample)
    # Cross-multiply the two conversion rates so that the lift remains a ratio of integers.
    with_baseline = aggregates.withColumns(
        {
            "own": col("conversion_sum").cast("double")
            * _baseline_value("conversion_values"),
            "baseline": col("conversion_values").cast("double")
            * _baseline_value("conversion_sum"),
        }
    )
    revenue_window = Window.partitionBy("channel").orderBy(
        mean_cents().desc_nulls_last()
    )
    return with_baseline.select(
        "channel",
        FREQUENCY,
        col("contacts").alias("sample_size"),
        rounded_percent("response_sum", "response_values").alias("response_rate"),
        rounded_percent("conversion_sum", "conversion_values").alias("conversion_rate"),
        rounded_money("cents", "revenue_values").alias("avg_revenue"),
        rounded_percent(col("own") - col("baseline"), "baseline").alias(
            "conversion_lift_pct"
        ),
        rank().over(revenue_window).alias("revenue_rank"),
    )


def frequency_recommendation(frequencies: DataFrame) -> DataFrame:
    """Return the top-ranked ``optimal_frequency`` row for each channel, including ties."""
    return frequencies.filter(col("revenue_rank") == 1).select(
        lit(RECOMMENDATION_TITLE).alias("report_section"),
        "channel",
        col(FREQUENCY).alias("optimal_contacts_per_30d"),
        "response_rate",
        "conversion_rate",
        "avg_revenue",
        "sample_size",
    )


def _get_best_frequency_per_channel(channel_aggregates: DataFrame) -> DataFrame:
    """Return the row with the highest mean revenue for each channel, breaking ties by lowest frequency."""
    return first_per_key(
        channel_aggregates,
        ["channel"],
        [mean_cents().desc_nulls_last(), asc(FREQUENCY)],
    )


@sized_to_input
def frequency_backtest(
    deployments: DataFrame, test_start: date, min_sample: int = MIN_CHANNEL_SAMPLE
) -> DataFrame:
    """Select each channel's best frequency from contacts before ``test_start`` and evaluate it on the rest.

    A few revenue outliers can make a frequency rank first by chance. A recommendation is validated if its
    mean revenue in the test period exceeds that of the channel's other contacts in that period.
    """
    in_test_period = col("day") >= unix_date(lit(test_start))
    measures = ("contacts", "cents", "revenue_values")
    aggregates = (
        frequency_tallies(deployments, by=["channel"])
        .groupBy("channel", FREQUENCY)
        .agg(
            *[F.sum(when(~in_test_period, col(name))).alias(name) for name in measures],
            *[
                zeroifnull(F.sum(when(in_test_period, col(name)))).alias(
                    f"later_{name}"
                )
                for name in measures
            ],
        )
    )

    def sum_other_frequencies(measure: str) -> Column:
        return F.sum(measure).over(Window.partitionBy("channel")) - col(measure)

    other_mean = ratio(
        sum_other_frequencies("later_cents"),
        sum_other_frequencies("later_revenue_values"),
    )
    candidates = aggregates.withColumn("other_mean", other_mean).filter(
        col("contacts") >= min_sample
    )
    test_mean = ratio("later_cents", "later_revenue_values")
    return _get_best_frequency_per_channel(candidates).select(
        "channel",
        col(FREQUENCY).alias("recommended_contacts"),
        col("contacts").alias("sample_size"),
        to_money(mean_cents()).alias("avg_revenue"),
        col("later_contacts").alias("later_sample_size"),
        to_money(test_mean).alias("later_avg_revenue"),
        to_money("other_mean").alias("later_avg_revenue_elsewhere"),
        (test_mean > col("other_mean")).alias("held_up"),
    )


@sized_to_input
def frequency_lift_significance(
    deployments: DataFrame,
    min_sample: int = MIN_CHANNEL_SAMPLE,
    critical_z: float = 1.96,
) -> DataFrame:
    """Run a pooled two-proportion z-test of each frequency's conversion rate against its channel's baseline."""
    aggregates = channel_frequencies(deployments).filter(col("contacts") >= min_sample)
    sample_size = col("contacts")
    conversions = col("conversions")
    baseline_size = _baseline_value("contacts")
    baseline_conversions = _baseline_value("conversions")
    pooled_rate = (conversions + baseline_conversions) / (sample_size + baseline_size)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / sample_size + 1 / baseline_size)
    )
    with_z_scores = aggregates.withColumns(
        {
            "baseline_contacts": _baseline_value(FREQUENCY),
            "z": ratio(
                conversions / sample_size - baseline_conversions / baseline_size,
                standard_error,
            ),
        }
    )
    is_baseline = col(FREQUENCY) == col("baseline_contacts")
    finding = (
        when(is_baseline, "baseline")
        .when(col("z") >= critical_z, "higher")
        .when(col("z") <= -critical_z, "lower")
        .otherwise("unclear")
    )
    return with_z_scores.select(
        "channel",
        FREQUENCY,
        sample_size.alias("sample_size"),
        "conversions",
        "baseline_contacts",
        when(~is_baseline, col("z")).alias("z_score"),
        finding.alias("finding"),
    )


@sized_to_input
def contacts_above_recommendation(
    deployments: DataFrame, min_sample: int = MIN_CHANNEL_SAMPLE
) -> DataFrame:
    """Summarize contacts above the channel's recommended frequency, and their outcomes, by campaign and channel.

    Deployments are scanned once to build a frequency histogram, which is used both to derive the
    recommendation and to apply it. Each client is counted at their peak frequency, since a client has
    excess contacts if and only if that peak exceeds the recommendation.
    """
    keys = ["campaign_id", "channel"]
    per_client = roll_up_measures(
        frequency_tallies(deployments, by=keys), ["client_id", *keys, FREQUENCY]
    )
    is_peak = col(FREQUENCY) == F.max(FREQUENCY).over(
        Window.partitionBy("client_id", *keys)
    )
    peaks = per_client.withColumn("peaking_client", when(is_peak, col("client_id")))
    histogram = materialize(
        roll_up_measures(
            peaks, [*keys, FREQUENCY], F.count("peaking_client").alias("clients")
        )
    )

    candidates = roll_up_measures(histogram, ["channel", FREQUENCY]).filter(
        col("contacts") >= min_sample
    )
    best_frequencies = _get_best_frequency_per_channel(candidates)
    recommendations = best_frequencies.select("channel", FREQUENCY).toDF(
        "advised_channel", "recommended_contacts"
    )

    def sum_excess(measure: str) -> Column:
        return F.sum(
            when(col(FREQUENCY) > col("recommended_contacts"), col(measure)).otherwise(
                0
            )
        )

    return (
        histogram.join(
            recommendations, col("channel").eqNullSafe(col("advised_channel"))
        )
        .groupBy(*keys, "recommended_contacts")
        .agg(
            F.sum("contacts").alias("deployments"),
            sum_excess("contacts").alias("excess_deployments"),
            sum_excess("clients").alias("excess_clients"),
            sum_excess("conversions").alias("excess_conversions"),
            to_money_or_zero(sum_excess("cents")).alias("excess_revenue"),
        )
    )
