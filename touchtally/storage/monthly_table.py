"""A plain Parquet table partitioned by month, whose partitions can be rewritten from their own data."""

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchtally.scale.bounded import create_local_dataframe
from touchtally.scale.sizing import small_tasks
from touchtally.storage import files, sinks


class MonthlyTable:
    """A month-partitioned table readable by any Parquet reader. Concurrent writers are not supported.

    Overwriting a partition with rows derived from it would lose data if the job failed mid-write.
    New rows are therefore staged first and their location is recorded in a manifest, which ``recover``
    uses to complete an interrupted rewrite.

    Writes do not shuffle. If an upstream shuffle has spread each month across tasks, call
    ``rebalance_by_month`` first; otherwise each task writes a file for every month.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._note = f"{path}/_pending_rewrite.json"

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not be derived from this table."""
        with small_tasks(df):
            sinks.overwrite_partitioned(df, self.path, ["year_month"])

    def read(self, months: Iterable[str | None] | None = None) -> DataFrame:
        """Read the whole table or only the given months; a ``None`` entry selects the undated rows."""
        if months is None:
            return sinks.read_folder(self.spark, self.path, self.schema)
        return sinks.read_month_partitions(self.spark, self.path, self.schema, months)

    def rewrite(self, months: Sequence[str | None], df: DataFrame) -> None:
        """Overwrite the given month partitions with ``df``, leaving other partitions unchanged."""
        if not months:
            return
        staging_folder = files.ManagedFolder(
            self.spark, f"{self.path}/_staging/{uuid.uuid4().hex}"
        )
        sinks.overwrite_partitioned(df, staging_folder.path, ["year_month"])
        files.write_json(
            self.spark,
            self._note,
            {"staged": staging_folder.path, "months": list(months)},
        )
        self.recover()
        staging_folder.remove()

    def recover(self) -> None:
        """Complete the pending rewrite, if there is one."""
        manifest = self._pending_rewrite()
        if not manifest:
            return
        staged_df = self.spark.read.schema(self.schema).parquet(manifest["staged"])
        sinks.replace_partitions(staged_df, self.path, ["year_month"])
        for month in manifest["months"]:
            if not files.exists(
                self.spark, sinks.month_partition_path(manifest["staged"], month)
            ):
                empty_df = create_local_dataframe(self.spark, [], self.schema).drop(
                    "year_month"
                )
                sinks.overwrite_folder(
                    empty_df, sinks.month_partition_path(self.path, month)
                )
        files.write_json(self.spark, self._note, {})

    def _pending_rewrite(self) -> dict:
        if not files.exists(self.spark, self._note):
            return {}
        try:
            return files.read_json(self.spark, self._note)
        except json.JSONDecodeError:
            # The manifest is only written while the table is consistent, so a partial one needs no recovery.
            return {}
