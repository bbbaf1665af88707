"""The deployments table, created by the initial load and updated by merges.

In addition to the 14 data columns, two audit columns record how merges have modified a row since the load:
``change_type`` ('kept', 'replaced' or 'inserted' by a delivery) and ``changed`` (by a late-arriving outcome).
Two more let merges handle out-of-order input: ``delivered_in`` holds the row's source file and line number,
and ``as_loaded`` holds a changed row's original outcomes, before any event was applied.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructType

from touchtally.functions.dates import year_month
from touchtally.schema import DEPLOYMENT_LINES, DEPLOYMENTS, extend_schema
from touchtally.storage.monthly_table import MonthlyTable

OUTCOME_COLUMNS = [
    "response_flag",
    "response_date",
    "conversion_flag",
    "conversion_date",
    "revenue",
]

_SCHEMA = extend_schema(
    DEPLOYMENTS,
    change_type=StringType(),
    changed=BooleanType(),
    delivered_in=StructType(
        [DEPLOYMENT_LINES["file_name"], DEPLOYMENT_LINES["line_no"]]
    ),
    as_loaded=StructType([DEPLOYMENTS[name] for name in OUTCOME_COLUMNS]),
    year_month=StringType(),
)
_UNCHANGED_DEFAULTS = {"change_type": "kept", "changed": False}


class DeploymentStore(MonthlyTable):
    """Parquet table of deployments, partitioned by the month of ``deployment_date``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _SCHEMA)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with the 14 data columns of the given deployments."""
        super().replace(df.select(*DEPLOYMENTS.names, year_month().alias("year_month")))

    def read(self, months: Iterable[str | None] | None = None) -> DataFrame:
        """Read the table, filling in default audit values for rows that no merge has written."""
        return super().read(months).fillna(_UNCHANGED_DEFAULTS)
