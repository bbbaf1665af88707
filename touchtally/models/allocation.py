"""Allocate contacts to maximise expected revenue subject to client caps and channel capacities."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lead, lit, row_number

from touchtally.scale.ordering import with_global_position
from touchtally.scale.skew import HeavyKeys, salted_join
from touchtally.storage.workspace import materialize, release, temporary_copies

CLIENT_CAMPAIGN_KEY = ["client_id", "campaign_id"]


def _build_proposals(
    options: DataFrame, allocated: DataFrame, value: Column
) -> DataFrame:
    """Select each client's best contacts in addition to those already allocated, ignoring channel capacity.

    ``regret`` is the value a proposal loses by falling back to its campaign's next best channel.
    """
    allocated_first = [desc("is_granted"), value.desc()]
    channel_window = Window.partitionBy(*CLIENT_CAMPAIGN_KEY).orderBy(
        *allocated_first, "channel"
    )
    campaign_window = Window.partitionBy("client_id").orderBy(
        *allocated_first, "campaign_id"
    )
    return (
        options.withColumn("is_granted", lit(False))
        .unionByName(allocated.withColumn("is_granted", lit(True)))
        .repartition("client_id")
        .withColumn("regret", value - lead(value, 1, 0.0).over(channel_window))
        .withColumn("place", row_number().over(channel_window))
        .filter(col("place") == 1)
        .withColumn("place", row_number().over(campaign_window))
        .filter((col("place") <= col("room")) & ~col("is_granted"))
        .select(*options.columns, "regret")
    )


def _get_most_oversubscribed_channels(
    proposals: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Return the top half of the oversubscribed channels by demand-to-capacity ratio, with their ``capacity``."""
    oversubscribed = (
        proposals.groupBy("channel")
        .count()
        .join(capacity, "channel")
        .filter(col("count") > col("capacity"))
    )
    ranked = with_global_position(
        oversubscribed, [(col("count") / col("capacity")).desc(), asc("channel")]
    )
    return ranked.filter(2 * col("position") <= col("positions") + 1).select(
        "channel", "capacity"
    )


def _limit_to_capacity(
    proposals: DataFrame, capacity: DataFrame, heavy_keys: HeavyKeys
) -> DataFrame:
    """For each channel in ``capacity``, keep the highest-regret proposals up to its limit."""
    candidates = salted_join(proposals, capacity, ["channel"], "inner", heavy_keys)
    ranked = with_global_position(
        candidates, [asc("channel"), desc("regret"), *CLIENT_CAMPAIGN_KEY]
    )
    channel_offsets = materialize(
        ranked.groupBy("channel").agg(F.min("position").alias("first"))
    )
    with_offsets = salted_join(
        ranked, channel_offsets, ["channel"], "inner", heavy_keys
    )
    return with_offsets.filter(col("position") - col("first") < col("capacity"))


def allocate(
    options: DataFrame, capacity: DataFrame, value_column: str = "expected_revenue"
) -> DataFrame:
    """Allocate at most one channel per client and campaign, within client limits and channel capacities.

    ``options`` has ``client_id``, ``campaign_id``, ``channel``, the ``value_column`` to maximise and the client's
    contact limit ``room``; it is unique by client, campaign and channel. ``capacity`` has one row per ``channel``.

    Uses Vogel's approximation for the transportation problem, filling whole channels at a time. Each iteration
    proposes every client's best contacts, then fills the most oversubscribed channels with their highest-regret
    proposals and closes them. It closes half of the oversubscribed channels, and the constraints always
    hold. The result is optimal if no channel is oversubscribed, and near-optimal otherwise.
    """
    heavy_keys = HeavyKeys.find(options, ["channel"])
    allocated = options.filter(lit(False))
    open_channels = capacity.filter(col("capacity") > 0)
    with temporary_copies() as keep:
        while True:
            open_channels = materialize(open_channels)
            available = salted_join(
                options, open_channels, ["channel"], "left_semi", heavy_keys
            )
            proposals = materialize(
                _build_proposals(available, allocated, col(value_column))
            )
            channels_to_close = _get_most_oversubscribed_channels(
                proposals, open_channels
            )
            if channels_to_close.isEmpty():
                return keep(allocated.unionByName(proposals.drop("regret")))
            allocated = allocated.unionByName(
                _limit_to_capacity(proposals, channels_to_close, heavy_keys).select(
                    *options.columns
                )
            )
            open_channels = open_channels.join(
                channels_to_close, "channel", "left_anti"
            )
            release(proposals)
