"""Per-client totals over a rolling 18-month window, with month-over-month change tracking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from touchtally.functions.exact import to_money_or_zero
from touchtally.operators.engagement import aggregate_by_client
from touchtally.operators.timeline import filter_known_clients
from touchtally.period import Period
from touchtally.storage.keyed_table import KeyedTable
from touchtally.storage.workspace import materialize

TOTALS_SCHEMA = (
    "client_id string, total_contacts bigint, total_responses bigint, total_conversions bigint, "
    "total_revenue double, first_contact_date date, last_contact_date date"
)


def get_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the client totals table, versioned by window end date (yyyyMMdd)."""
    return KeyedTable(spark, path, TOTALS_SCHEMA, ["client_id"], fold_after=3)


def _to_version(window_end: date) -> int:
    return int(f"{window_end:%Y%m%d}")


def compute_window_totals(deployments: DataFrame, window_end: date) -> DataFrame:
    """Aggregate totals for each known client over the 18 months up to ``window_end``."""
    return aggregate_by_client(
        filter_known_clients(Period.months_to(window_end).select(deployments))
    ).select(
        "client_id",
        col("contacts").alias("total_contacts"),
        col("responses").alias("total_responses"),
        col("conversions").alias("total_conversions"),
        to_money_or_zero("cents").alias("total_revenue"),
        "first_contact_date",
        "last_contact_date",
    )


def initialise_totals(
    table: KeyedTable, deployments: DataFrame, window_end: date
) -> None:
    """Populate a new table with the totals for its first window."""
    table.upsert(
        compute_window_totals(deployments, window_end), _to_version(window_end)
    )


def roll_forward(
    table: KeyedTable, deployments: DataFrame, window_end: date
) -> DataFrame:
    """Advance the table to a later window and return each client's change type and new totals.

    The window is fully recomputed rather than updated by adding one month and subtracting another. This also
    picks up late-arriving rows and outcomes, and finds each client's new first contact date. Only changed
    clients are written. The step is idempotent: a rerun produces the same changes and the same table.
    """

    def pack_totals(totals: DataFrame, struct_name: str) -> DataFrame:
        return totals.select(
            "client_id", struct(*totals.drop("client_id").columns).alias(struct_name)
        )

    old_totals = pack_totals(table.read(before=_to_version(window_end)), "old")
    new_totals = pack_totals(compute_window_totals(deployments, window_end), "new")
    change_type_expr = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    changes = materialize(
        old_totals.join(new_totals, "client_id", "full").select(
            "client_id", change_type_expr.alias("change_type"), "new.*"
        )
    )
    change_type = col("change_type")
    table.upsert(
        changes.filter(change_type != "unchanged"),
        _to_version(window_end),
        deleted=change_type == "deleted",
    )
    return changes
