"""Exact audience sizes: daily rolling reach, cumulative reach per campaign, and campaign audience overlap."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from touchtally.functions.exact import ratio
from touchtally.functions.measures import aggregate_measures
from touchtally.operators.timeline import (
    FREQUENCY_DAYS,
    client_timeline_window,
    filter_known_clients,
    build_timeline_aggregates,
)
from touchtally.period import Period
from touchtally.scale.ordering import with_global_position
from touchtally.scale.sizing import sized_to_input, small_tasks
from touchtally.scale.skew import salted_join
from touchtally.storage.workspace import materialize

# Campaigns per bitset word. At this size, two counters per bit stay within whole-stage codegen limits.
WORD_BITS = 32

# Larger campaign catalogs are processed in multiple passes to bound the row width.
WORDS_PER_PASS = 16


@sized_to_input
def rolling_reach(
    deployments: DataFrame, period: Period, window_days: int = FREQUENCY_DAYS
) -> DataFrame:
    """Count contacts and distinct clients in the trailing window for each channel and day of the period.

    Each contact day starts an interval that ends when it leaves the window or at the client's next contact
    on that channel. These intervals never overlap, so reach is a running sum of +1 per start and -1 per end.
    """
    first_day = unix_date(lit(period.start))
    last_day = unix_date(lit(period.end))
    day, contacts = col("day"), col("contacts")

    def build_delta(
        event_day: Column, contacts_delta: Column, reach_delta: int
    ) -> Column:
        return struct(
            event_day.alias("day"),
            contacts_delta.alias("contacts"),
            lit(reach_delta).alias("reach"),
        )

    expiry_day = day + window_days + 1
    next_contact_day = lead("day").over(
        Window.partitionBy("client_id", "channel").orderBy("day")
    )
    intervals = (
        build_timeline_aggregates(
            filter_known_clients(period.select(deployments)), by=["channel"]
        )
        .withColumn("handover", least(expiry_day, next_contact_day))
        .groupBy("channel", "day", "handover")
        .agg(F.sum("contacts").alias("contacts"), count("*").alias("clients"))
    )
    events = array(
        build_delta(first_day, lit(0), 0),
        build_delta(day, contacts, 1),
        build_delta(col("handover"), lit(0), -1),
        build_delta(expiry_day, -contacts, 0),
    )
    daily_deltas = (
        intervals.select("channel", "clients", inline(events))
        .filter(day <= last_day)
        .groupBy("channel", "day")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.sum(col("reach") * col("clients")).alias("reach"),
        )
    )
    channel_window = Window.partitionBy("channel").orderBy("day")
    running_totals = daily_deltas.select(
        "channel",
        sequence(day, coalesce(lead("day").over(channel_window) - 1, last_day)).alias(
            "days"
        ),
        F.sum("contacts").over(channel_window).alias("contacts"),
        F.sum("reach").over(channel_window).alias("reach"),
    )
    return running_totals.withColumn("day", explode("days")).select(
        "channel",
        date_from_unix_date("day").alias("report_date"),
        "contacts",
        "reach",
        ratio("contacts", "reach").alias("contacts_per_client"),
    )


def campaign_reach_build(
    deployments: DataFrame, thresholds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Compute cumulative reach at each frequency threshold (1+, 2+, ...) per campaign and week with contacts.

    Shows when a campaign saturates and only recontacts existing clients. A client is counted only
    in the week in which it reaches each threshold, so reach is a running sum.
    """
    reach_thresholds = {
        f"reach_{threshold}_plus": threshold for threshold in thresholds
    }
    week = trunc("deployment_date", "week").alias("week_start")
    cumulative_contacts = F.sum("contacts").over(
        Window.partitionBy("client_id", "campaign_id").orderBy("week_start")
    )

    def crosses_threshold(threshold: int) -> Column:
        return (col("received") >= threshold) & (
            col("received") - col("contacts") < threshold
        )

    campaign_window = Window.partitionBy("campaign_id").orderBy("week_start")
    return (
        aggregate_measures(
            filter_known_clients(deployments), ["client_id", "campaign_id", week]
        )
        .withColumn("received", cumulative_contacts)
        .groupBy("campaign_id", "week_start")
        .agg(
            F.sum("contacts").alias("deployments"),
            count_if(crosses_threshold(1)).alias("new_clients"),
            *[
                count_if(crosses_threshold(threshold)).alias(name)
                for name, threshold in reach_thresholds.items()
            ],
        )
        .withColumns(
            {name: F.sum(name).over(campaign_window) for name in reach_thresholds}
        )
    )


def _build_campaign_bitsets(
    touches: DataFrame, words: Sequence[int], collision_days: int
) -> DataFrame:
    """Build two bitsets per client and campaign number: all the client's campaigns, and those within ``collision_days``."""
    campaign_index = col("number")
    bit_mask = call_function("shiftleft", lit(1), campaign_index % WORD_BITS)
    word_masks = {
        word: when(floor(campaign_index / WORD_BITS) == word, bit_mask).otherwise(0)
        for word in words
    }
    unbounded_window = client_timeline_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collision_window = client_timeline_window().rangeBetween(
        -collision_days, collision_days
    )
    touch_bitsets = touches.select(
        "client_id",
        "number",
        *[
            bit_or(mask).over(unbounded_window).alias(f"shared_{word}")
            for word, mask in word_masks.items()
        ],
        *[
            bit_or(mask).over(collision_window).alias(f"colliding_{word}")
            for word, mask in word_masks.items()
        ],
    )
    word_structs = [
        struct(
            lit(word).alias("word"),
            bit_or(f"shared_{word}").alias("shared"),
            bit_or(f"colliding_{word}").alias("colliding"),
        )
        for word in words
    ]
    return touch_bitsets.groupBy("client_id", "number").agg(
        array(*word_structs).alias("sets")
    )


def _count_bits(campaign_bitsets: DataFrame) -> DataFrame:
    """Count the clients with bit ``other`` set for each campaign ``number``, where ``other >= number``."""

    def build_bit_counts(bitset_col: str) -> Column:
        bit_sums = [
            expr(f"sum(getbit({bitset_col}, {bit}))") for bit in range(WORD_BITS)
        ]
        return array(*bit_sums).alias(f"{bitset_col}_clients")

    return (
        campaign_bitsets.select("number", inline("sets"))
        .filter(
            (col("shared") != 0) & (col("word") >= floor(col("number") / WORD_BITS))
        )
        .groupBy("number", "word")
        .agg(build_bit_counts("shared"), build_bit_counts("colliding"))
        .select(
            "*",
            posexplode(arrays_zip("shared_clients", "colliding_clients")).alias(
                "bit", "counts"
            ),
        )
        .select(
            "number", (col("word") * WORD_BITS + col("bit")).alias("other"), "counts.*"
        )
        .filter((col("other") >= col("number")) & (col("shared_clients") > 0))
    )


def campaign_audience_overlap(
    deployments: DataFrame, collision_days: int = 7
) -> DataFrame:
    """Count shared clients per overlapping campaign pair, and those contacted by both within ``collision_days``.

    Avoids generating campaign pairs per client. Each client's campaigns are encoded as a bitset and
    the bits are summed per campaign, so pairs are only produced after aggregation.
    """
    valid_df = deployments.dropna(subset=["client_id", "campaign_id"])
    indexed_df = with_global_position(
        materialize(valid_df.select("campaign_id").distinct()), [asc("campaign_id")]
    )
    catalog = indexed_df.select(
        "campaign_id", (col("position") - 1).cast("int").alias("number")
    )
    words = range(catalog.count() // WORD_BITS + 1)
    touches = build_timeline_aggregates(
        salted_join(valid_df, catalog, ["campaign_id"], "inner"), by=["number"]
    )
    bitset_batches = [
        _build_campaign_bitsets(
            touches, words[start : start + WORDS_PER_PASS], collision_days
        )
        for start in words[::WORDS_PER_PASS]
    ]
    with small_tasks(valid_df):
        pair_counts = materialize(_count_bits(reduce(DataFrame.union, bitset_batches)))
    audience_sizes = pair_counts.filter(col("other") == col("number")).join(
        catalog, "number"
    )

    def select_audience_sizes(join_key: str, suffix: str) -> DataFrame:
        return audience_sizes.select("number", "campaign_id", "shared_clients").toDF(
            join_key, f"campaign_{suffix}", f"clients_{suffix}"
        )

    union_size = col("clients_a") + col("clients_b") - col("shared_clients")
    return (
        pair_counts.filter(col("other") > col("number"))
        .join(select_audience_sizes("number", "a"), "number")
        .join(select_audience_sizes("other", "b"), "other")
        .select(
            "campaign_a",
            "campaign_b",
            "clients_a",
            "clients_b",
            "shared_clients",
            "colliding_clients",
            ratio("shared_clients", union_size).alias("jaccard"),
        )
    )
