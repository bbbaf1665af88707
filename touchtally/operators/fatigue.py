"""Contact fatigue: response rates by contact gap and repetition, and opt-out rates by frequency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    dense_rank,
    first,
    floor,
    lag,
    lit,
    when,
)

from touchtally.functions.exact import percent, ratio
from touchtally.functions.measures import roll_up_measures
from touchtally.operators.frequency import MIN_CHANNEL_SAMPLE
from touchtally.operators.outcomes import get_opted_out_contacts
from touchtally.operators.timeline import (
    FREQUENCY,
    aggregate_client_days,
    client_timeline_window,
    filter_known_clients,
    other_contact_counts,
    build_timeline_aggregates,
)
from touchtally.scale.sizing import sized_to_input
from touchtally.scale.skew import salted_join
from touchtally.storage.workspace import materialize


@sized_to_input
def contact_gap_response(deployments: DataFrame) -> DataFrame:
    """Compute rates by channel and whole weeks since the client's previous contact day (null for the first)."""
    previous_day = F.max("day").over(
        client_timeline_window().rangeBetween(Window.unboundedPreceding, -1)
    )
    gap_weeks = floor((col("day") - previous_day) / 7).cast("int")
    daily_df = build_timeline_aggregates(
        filter_known_clients(deployments), by=["channel"]
    ).withColumn("gap_weeks", gap_weeks)
    return roll_up_measures(daily_df, ["channel", "gap_weeks"]).select(
        "channel",
        "gap_weeks",
        col("contacts").alias("deployments"),
        "responses",
        "conversions",
        percent("responses", "contacts").alias("response_rate"),
        percent("conversions", "contacts").alias("conversion_rate"),
    )


@sized_to_input
def contact_sequence_fatigue(deployments: DataFrame) -> DataFrame:
    """Compute response rates by touch number: the nth day on which a campaign contacts the same client."""
    sequence_window = Window.partitionBy("client_id", "campaign_id").orderBy("day")
    numbered_df = build_timeline_aggregates(
        filter_known_clients(deployments), by=["campaign_id"]
    ).withColumns(
        {
            "touch_number": dense_rank().over(sequence_window),
            "opens_day": ~lag("day").over(sequence_window).eqNullSafe(col("day")),
        }
    )
    touches = roll_up_measures(
        numbered_df,
        ["campaign_id", "touch_number"],
        count_if("opens_day").alias("clients"),
    )
    response_rate = percent("responses", "contacts")
    first_touch_rate = first(response_rate).over(
        Window.partitionBy("campaign_id").orderBy("touch_number")
    )
    return touches.select(
        "campaign_id",
        "touch_number",
        col("contacts").alias("deployments"),
        "clients",
        "responses",
        response_rate.alias("response_rate"),
        ratio(response_rate, first_touch_rate).alias("response_index"),
    )


def opt_outs_by_frequency(
    deployments: DataFrame,
    outcome_events: DataFrame,
    min_sample: int = MIN_CHANNEL_SAMPLE,
) -> DataFrame:
    """Compare opt-outs with conversions per channel and 30-day frequency.

    Mean revenue alone can favour a frequency that increases opt-outs. Tactic ids are reused,
    so opt-outs are joined on both tactic id and client id.
    """
    opt_outs = materialize(get_opted_out_contacts(outcome_events))
    flagged_df = salted_join(
        filter_known_clients(deployments),
        opt_outs.withColumn("opted_out", lit(True)),
        opt_outs.columns,
    )
    opt_out_count = F.sum(when(col("opted_out"), col("contacts")).otherwise(0)).alias(
        "opt_outs"
    )
    daily_df = aggregate_client_days(
        flagged_df, by=["channel", "opted_out"]
    ).withColumns(other_contact_counts())
    frequency_totals = roll_up_measures(daily_df, ["channel", FREQUENCY], opt_out_count)
    return frequency_totals.filter(col("contacts") >= min_sample).select(
        "channel",
        FREQUENCY,
        col("contacts").alias("deployments"),
        "opt_outs",
        "conversions",
        percent("opt_outs", "contacts").alias("opt_out_rate"),
        ratio("conversions", "opt_outs").alias("conversions_per_opt_out"),
    )
