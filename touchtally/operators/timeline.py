"""Contact frequency: how often a client was contacted in the days before each contact.

Counts are computed with window functions over each client's timeline. A client's same-day contacts
share the same counts, so skewed clients (heavy keys) are pre-aggregated by day. Their window partitions
then scale with the number of days rather than rows, even if one client accounts for a third of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    inline,
    lag,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from touchtally.functions.measures import MEASURES, aggregate_measures, with_measures
from touchtally.scale.ordering import with_ordered_slices
from touchtally.scale.sizing import spread
from touchtally.scale.skew import HeavyKeys, combine_heavy
from touchtally.storage.workspace import materialize

# Trailing window lengths in days; "frequency" in the reports refers to the first.
WINDOW_DAYS = (30, 60, 90)
FREQUENCY_DAYS = WINDOW_DAYS[0]
FREQUENCY = f"contacts_last_{FREQUENCY_DAYS}d"

CLIENT_DAY = ["client_id", "deployment_date"]
CONTACT_COLUMNS = [
    "tactic_id",
    "client_id",
    "campaign_id",
    "campaign_name",
    "deployment_date",
    "channel",
    "offer_type",
    "response_flag",
    "response_date",
    "conversion_flag",
    "conversion_date",
    "revenue",
]
SAME_DAY_ORDER = [name for name in CONTACT_COLUMNS if name not in CLIENT_DAY]


def filter_known_clients(deployments: DataFrame) -> DataFrame:
    """Return the deployments with a non-null ``client_id``."""
    return deployments.filter(col("client_id").isNotNull())


def aggregate_client_days(deployments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate measures to exactly one row per client, ``day`` (days since the Unix epoch) and ``by`` columns."""
    return aggregate_measures(
        deployments, ["client_id", unix_date("deployment_date").alias("day"), *by]
    )


def aggregate_contacts(
    deployments: DataFrame, by: Sequence[str] = (), heavy_keys: HeavyKeys | None = None
) -> DataFrame:
    """Aggregate skewed clients like ``aggregate_client_days``; others keep one row per contact to avoid a shuffle."""
    day = unix_date("deployment_date").alias("day")
    contact_measures = with_measures(deployments).select(
        "client_id", day, *by, *MEASURES
    )
    return combine_heavy(contact_measures, ["client_id"], MEASURES, heavy_keys)


def build_timeline_aggregates(
    deployments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Partition the output of ``aggregate_contacts`` by client, scaling the partition count with input size."""
    heavy_keys = HeavyKeys.find(deployments, ["client_id"])
    return spread(
        aggregate_contacts(deployments, by, heavy_keys),
        ["client_id"],
        heavy_keys.total_rows,
    )


def client_timeline_window() -> WindowSpec:
    """Return a window partitioned by client and ordered by day. Null client ids share one partition."""
    return Window.partitionBy("client_id").orderBy("day")


def rolling_contact_count(days: int) -> Column:
    """Count the client's contacts from ``days`` before the current row's day through that day, inclusive.

    Uses the difference of two running sums, because Spark recomputes a sliding frame's sum for every day.
    """

    def running_total(offset: int) -> Column:
        return F.sum("contacts").over(
            client_timeline_window().rangeBetween(Window.unboundedPreceding, offset)
        )

    return running_total(0) - zeroifnull(running_total(-days - 1))


def other_contact_counts(
    window_days: Sequence[int] = (FREQUENCY_DAYS,)
) -> dict[str, Column]:
    """Build the ``contacts_last_<n>d`` columns: trailing contact counts excluding the current contact."""
    return {
        f"contacts_last_{days}d": rolling_contact_count(days) - 1
        for days in window_days
    }


def frequency_tallies(deployments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the 30-day contact frequency to the output of ``build_timeline_aggregates``, partitioned by client."""
    return build_timeline_aggregates(deployments, by).withColumns(
        other_contact_counts()
    )


def build_window_aggregates(
    deployments: DataFrame, window_days: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Explode each timeline aggregate into one row per ``window_days`` value, with that window's ``frequency``."""
    counts = other_contact_counts(window_days)
    window_structs = [
        struct(lit(days).alias("window_days"), col(name).alias("frequency"))
        for days, name in zip(window_days, counts, strict=True)
    ]
    return (
        build_timeline_aggregates(deployments, by)
        .withColumns(counts)
        .select("*", inline(array(*window_structs)))
    )


def _same_day_order() -> list[Column]:
    return [asc_nulls_last(name) for name in SAME_DAY_ORDER]


def _compute_frequency_by_client(
    contacts: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Compute ``contact_frequency`` for non-skewed clients; all windows share one shuffle and one sort."""
    sequence_window = client_timeline_window().orderBy("day", *_same_day_order())
    return contacts.withColumns(
        {"day": unix_date("deployment_date"), "contacts": lit(1)}
    ).select(
        *CONTACT_COLUMNS,
        (col("day") - lag("day").over(sequence_window)).alias(
            "days_since_last_contact"
        ),
        row_number().over(sequence_window).cast("bigint").alias("contact_number"),
        *[
            count.alias(name)
            for name, count in other_contact_counts(window_days).items()
        ],
    )


def _compute_frequency_by_day(
    contacts: DataFrame, window_days: Sequence[int], heavy_days: HeavyKeys
) -> DataFrame:
    """Compute ``contact_frequency`` for skewed clients by numbering rows per day and joining daily aggregates.

    A day that is too large for one task is split into ordered slices, which are numbered separately.
    """
    sliced = with_ordered_slices(contacts, CLIENT_DAY, _same_day_order(), heavy_days)
    sliced = sliced.withColumn("day", unix_date("deployment_date"))

    # Use a non-null client join key so the join can reuse the row_number window's shuffle and sort.
    client_key = coalesce(concat("client_id", lit(".")), lit("")).alias("client_key")
    slice_keys = ["client_key", "day", "slice"]
    preceding_window = (
        client_timeline_window()
        .orderBy("day", "slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_aggregates = aggregate_measures(sliced, ["client_id", "day", "slice"]).select(
        client_key,
        "day",
        "slice",
        zeroifnull(F.sum("contacts").over(preceding_window)).alias("earlier_contacts"),
        F.max("day").over(preceding_window).alias("previous_day"),
        *[
            count.alias(name)
            for name, count in other_contact_counts(window_days).items()
        ],
    )

    slice_row_number = row_number().over(
        Window.partitionBy(*slice_keys).orderBy(*_same_day_order())
    )
    gap_days = when(col("place") == 1, col("day") - col("previous_day")).otherwise(0)
    return (
        sliced.select("*", client_key)
        .withColumn("place", slice_row_number)
        .join(slice_aggregates.hint("merge"), slice_keys, "left")
        .select(
            *CONTACT_COLUMNS,
            gap_days.alias("days_since_last_contact"),
            (col("earlier_contacts") + col("place")).alias("contact_number"),
            *other_contact_counts(window_days),
        )
    )


def contact_frequency(
    deployments: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Return each contact with the days since the previous one, its sequence number and its trailing counts.

    Same-day contacts are included in each other's counts, and the remaining columns break ties so that
    numbering is deterministic. Full rows are shuffled once: by client, or by client and day when a
    client has too many rows for one task. After one pass over the keys to detect skew, the table is
    scanned once for non-skewed clients and, if any are skewed, once more to materialize their rows.
    """
    contacts = deployments.select(*CONTACT_COLUMNS)
    heavy_clients, heavy_days = HeavyKeys.find_each(contacts, ["client_id"], CLIENT_DAY)
    if not heavy_clients:
        return _compute_frequency_by_client(contacts, window_days)
    non_skewed = _compute_frequency_by_client(
        contacts.filter(~heavy_clients.matches()), window_days
    )
    return non_skewed.unionByName(
        _compute_frequency_by_day(
            materialize(contacts.filter(heavy_clients.matches())),
            window_days,
            heavy_days,
        )
    )
