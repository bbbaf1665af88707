"""Plan the next 30 days of contacts by assigning campaigns and channels to clients."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    trim,
    upper,
)

from touchtally.models.allocation import CLIENT_CAMPAIGN_KEY, allocate
from touchtally.models.client_value import (
    expected_conversion_value,
    fit_conversion_value,
)
from touchtally.models.features import build_client_profiles, history_features
from touchtally.models.recommender import is_running_during
from touchtally.models.uplift import fit_conversion_model, get_mature_contacts
from touchtally.operators.offers import ELIGIBILITY, SUPPRESSION, filter_by_feed
from touchtally.operators.pressure import CONTACT_CAP
from touchtally.operators.timeline import FREQUENCY_DAYS
from touchtally.period import Period
from touchtally.scale.sharing import run_concurrently
from touchtally.scale.skew import salted_join
from touchtally.storage.workspace import materialize

log = logging.getLogger(__name__)

PLAN_DAYS = 30

# Offer statuses under which a client may still be contacted.
ACTIVE_STATUSES = ("ELIGIBLE", "PRESENTED")


def _get_latest_snapshot(offers: DataFrame, feed: str, as_of: date) -> DataFrame:
    snapshots = filter_by_feed(offers, feed).filter(col("effect_date") <= as_of)
    (latest_date,) = snapshots.agg(F.max("effect_date")).first()
    return snapshots.filter(col("effect_date") == latest_date)


def get_eligible_offers(
    offers: DataFrame, as_of: date, plan_period: Period
) -> DataFrame:
    """Return the client-campaign pairs with an active offer in the plan period and none on the suppression list."""
    end_date = col("treatment_end_date")
    overlaps_plan = (col("treatment_start_date") <= plan_period.end) & (
        end_date.isNull() | (end_date >= plan_period.start)
    )
    is_active = (
        (col("feed") == ELIGIBILITY)
        & col("offer_status").isin(*ACTIVE_STATUSES)
        & overlaps_plan
    )
    return (
        _get_latest_snapshot(offers, ELIGIBILITY, as_of)
        .unionByName(_get_latest_snapshot(offers, SUPPRESSION, as_of))
        .withColumnRenamed("clnt_id", "client_id")
        .dropna(subset=CLIENT_CAMPAIGN_KEY)
        .groupBy(*CLIENT_CAMPAIGN_KEY)
        .agg(
            (bool_or(is_active) & ~bool_or(col("feed") == SUPPRESSION)).alias("is_open")
        )
        .filter("is_open")
        .select(*CLIENT_CAMPAIGN_KEY)
    )


def get_campaign_channels(
    deployments: DataFrame, campaigns: DataFrame, plan_period: Period
) -> DataFrame:
    """Return the channels used by each campaign active in the plan period, with their most frequent offer type."""
    return (
        deployments.dropna(subset=["channel"])
        .groupBy("campaign_id", "channel", "offer_type")
        .count()
        .groupBy("campaign_id", "channel")
        .agg(F.max(struct("count", "offer_type")).alias("usual"))
        .join(
            campaigns.filter(is_running_during(plan_period)), "campaign_id", "left_semi"
        )
        .select("campaign_id", "channel", "usual.offer_type")
    )


def compute_spare_capacity(
    deployments: DataFrame, as_of: date, plan_period: Period
) -> DataFrame:
    """Return each channel's contact count in the last 30 days minus its contacts scheduled in the plan period."""
    lookback = Period.days_to(as_of, PLAN_DAYS - 1)
    spare_capacity = count_if(lookback.contains()) - count_if(plan_period.contains())
    deployments_in_range = (
        Period(lookback.start, plan_period.end)
        .select(deployments)
        .dropna(subset=["channel"])
    )
    return deployments_in_range.groupBy("channel").agg(spare_capacity.alias("capacity"))


def compute_booked_capacity(bookings: DataFrame, plan_period: Period) -> DataFrame:
    """Return each channel's total booked ``capacity`` for the plan period and its highest unit price as ``cost``."""
    plan_bookings = bookings.filter(
        (col("period_start") == plan_period.start) & (col("contacts") > 0)
    )
    aggregates = F.sum("contacts").alias("capacity"), F.max("cost_per_contact").alias(
        "cost"
    )
    return _normalise_channels(plan_bookings).groupBy("channel").agg(*aggregates)


def _normalise_channels(df: DataFrame) -> DataFrame:
    """Trim and uppercase channel names, so the plan treats variants such as 'email' and 'EMAIL ' as one channel."""
    return df.withColumn("channel", nullif(upper(trim("channel")), lit("")))


def _get_plan_period(as_of: date) -> Period:
    return Period(as_of + timedelta(1), as_of + timedelta(PLAN_DAYS))


def build_contact_options(
    deployments: DataFrame,
    campaigns: DataFrame,
    offers: DataFrame,
    as_of: date,
    contact_cap: int,
) -> DataFrame:
    """Build candidate contacts with conversion probability, expected revenue and remaining client quota (``room``)."""
    spark, plan_period, deployments = (
        deployments.sparkSession,
        _get_plan_period(as_of),
        _normalise_channels(deployments),
    )
    history = Period.months_to(as_of).select(deployments)
    clients = materialize(
        build_client_profiles(history).select(
            "client_id",
            "segment",
            "past_contacts",
            "past_responses",
            "conversions",
            "cents",
        )
    )
    conversion_model, value_model, channels, eligible_offers = run_concurrently(
        spark,
        lambda: fit_conversion_model(get_mature_contacts(history, as_of)),
        lambda: fit_conversion_value(clients),
        lambda: materialize(get_campaign_channels(deployments, campaigns, plan_period)),
        lambda: get_eligible_offers(offers, as_of, plan_period),
    )
    log.info("Planning %s to %s", plan_period.start, plan_period.end)

    cap_window_contacts = Period(
        plan_period.start - timedelta(FREQUENCY_DAYS), plan_period.end
    ).select(deployments)
    contact_counts = cap_window_contacts.groupBy("client_id").agg(
        count("*").alias("frequency")
    )
    contactable = materialize(
        eligible_offers.join(contact_counts, "client_id", "left")
        .join(clients, "client_id", "left")
        .fillna(0)
        .withColumn("room", contact_cap - col("frequency"))
        .filter(col("room") > 0)
    )
    return (
        salted_join(contactable, channels, ["campaign_id"], "inner")
        .withColumns(history_features())
        .withColumn("conversion_chance", conversion_model.predict())
        .withColumn(
            "expected_revenue",
            col("conversion_chance") * expected_conversion_value(value_model),
        )
        .select(
            *CLIENT_CAMPAIGN_KEY,
            "channel",
            "conversion_chance",
            "expected_revenue",
            "room"
        )
    )


def contact_plan(
    deployments: DataFrame,
    campaigns: DataFrame,
    offers: DataFrame,
    as_of: date,
    capacity: DataFrame | None = None,
    contact_cap: int = CONTACT_CAP,
) -> DataFrame:
    """Plan the 30 days after ``as_of``: one row per contact, with its conversion probability and expected revenue.

    ``deployments`` is the full table, including scheduled contacts. A client's planned contacts, plus those of
    the last 30 days and those already scheduled, stay within ``contact_cap``, so they can be sent on any day
    of the plan. Without a table of ``channel`` and ``capacity``, ``compute_spare_capacity`` is used.
    """
    if capacity is None:
        capacity = compute_spare_capacity(
            _normalise_channels(deployments), as_of, _get_plan_period(as_of)
        )
    return allocate(
        materialize(
            build_contact_options(deployments, campaigns, offers, as_of, contact_cap)
        ),
        capacity,
    ).drop("room")


def booked_plan(
    deployments: DataFrame,
    campaigns: DataFrame,
    offers: DataFrame,
    bookings: DataFrame,
    as_of: date,
    contact_cap: int = CONTACT_CAP,
) -> DataFrame:
    """Build a ``contact_plan`` within the booked capacity, maximising ``net_return``: expected revenue minus ``cost``.

    Contacts without a positive net return are excluded, as are channels without a booking or a price.
    """
    booked_capacity = materialize(
        compute_booked_capacity(bookings, _get_plan_period(as_of))
    )
    options = build_contact_options(deployments, campaigns, offers, as_of, contact_cap)
    profitable_options = (
        salted_join(
            options,
            booked_capacity.drop("capacity"),
            ["channel"],
            "inner",
            spread_by=CLIENT_CAMPAIGN_KEY,
        )
        .select(
            *options.columns,
            "cost",
            (col("expected_revenue") - col("cost")).alias("net_return")
        )
        .filter(col("net_return") > 0)
    )
    return allocate(
        materialize(profitable_options), booked_capacity.drop("cost"), "net_return"
    ).drop("room")
