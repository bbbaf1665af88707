"""Model features for a contact: its categorical attributes and the client's history before the contact date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    log,
    log1p,
    log2,
    rint,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from touchtally.functions.exact import Operand, as_column
from touchtally.functions.measures import aggregate_measures
from touchtally.operators.timeline import (
    FREQUENCY_DAYS,
    client_timeline_window,
    rolling_contact_count,
    filter_known_clients,
)

# Number of days at the end of the period held out from training for evaluation.
HOLDOUT_DAYS = 90

# The columns of a contact that are known before it is sent.
CATEGORICAL_FEATURES = ["campaign_id", "channel", "segment", "offer_type"]

# Higher frequencies are clipped to this value.
MAX_FREQUENCY = 10

# Pseudo-counts that smooth a client's response rate toward the baseline rate.
PRIOR_CONTACTS = 6
PRIOR_RESPONSES = 0.85


def count_bucket(count: Operand) -> Column:
    """Return the label of a count's log-scale bucket: 0, 1 to 2, 3 to 6, 7 to 14 and so on."""
    return floor(log2(as_column(count) + 1.5)).cast("string")


def engagement(responses: Operand, contacts: Operand) -> Column:
    """Return the log ratio of a client's smoothed response rate to the baseline rate; 0 if there is no history."""
    smoothed_rate = (zeroifnull(responses) + PRIOR_RESPONSES) / (
        zeroifnull(contacts) + PRIOR_CONTACTS
    )
    # Round to the nearest 0.2 to keep the number of distinct feature rows small.
    return rint(log(smoothed_rate * PRIOR_CONTACTS / PRIOR_RESPONSES) * 5) / 5


def with_history(measures: DataFrame, outcome_cutoff: date) -> DataFrame:
    """Add ``frequency``, ``past_contacts`` and ``past_responses`` to measures with a ``client_id`` and a ``day``.

    History covers only the client's earlier days up to ``outcome_cutoff``, so neither a contact's own
    outcome nor a held-out one can leak into its features. Rows without a client get null history columns.
    """
    history_window = client_timeline_window().rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_observed = col("day") <= unix_date(lit(outcome_cutoff))
    history = {
        "frequency": rolling_contact_count(FREQUENCY_DAYS) - 1,
        "past_contacts": F.sum(when(is_observed, col("contacts"))).over(history_window),
        "past_responses": F.sum(when(is_observed, col("responses"))).over(
            history_window
        ),
    }
    has_client = col("client_id").isNotNull()
    return measures.withColumns(
        {name: when(has_client, zeroifnull(value)) for name, value in history.items()}
    )


def history_features() -> dict[str, Column]:
    """Derive model features from ``channel`` and the columns added by ``with_history``."""
    frequency = when(col("frequency") > MAX_FREQUENCY, MAX_FREQUENCY).otherwise(
        col("frequency")
    )
    return {
        "engagement": engagement("past_responses", "past_contacts"),
        "history_length": count_bucket("past_contacts"),
        # Linear and log terms allow a non-monotonic frequency effect; the interaction lets it vary by channel.
        "pressure": zeroifnull(frequency),
        "log_pressure": log1p(zeroifnull(frequency)),
        "channel_frequency": concat("channel", lit(" at "), frequency.cast("string")),
    }


def latest_non_null(column: str) -> Column:
    """Return an aggregate expression for a client's most recent non-null value of a string column."""
    dated_value = when(col(column).isNotNull(), struct("deployment_date", column))
    return F.max(dated_value)[column].alias(column)


def build_client_profiles(deployments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate measures and the latest ``segment`` per known client, using the ``past_*`` history column names."""
    clients = aggregate_measures(
        filter_known_clients(deployments),
        ["client_id"],
        latest_non_null("segment"),
        *extra_aggs
    )
    return clients.withColumnsRenamed(
        {"contacts": "past_contacts", "responses": "past_responses"}
    )
