"""A merge-on-read Parquet table with one current row per key, for frequently upserted results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructType

from touchtally.scale.bounded import create_local_dataframe
from touchtally.schema import extend_schema
from touchtally.storage import files

FULL = "full"
CHANGES = "changes"

# Some clusters disable the _SUCCESS marker, but this table depends on it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _parse_version(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])


class KeyedTable:
    """A table that writes each upsert as a ``<version>-changes`` delta and reads the latest row per key.

    Changed clients are spread over the whole key range, so rewriting their files on every batch
    would mean rewriting the table. Instead, every ``fold_after`` upserts the table is compacted into
    a ``<version>-full`` snapshot. A folder is only read once it has a ``_SUCCESS`` marker, which makes
    upserts atomic. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        keys: Sequence[str],
        fold_after: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = keys
        self.fold_after = fold_after
        self.schema = StructType.fromDDL(schema_ddl)
        self._own_folders: dict[str, files.ManagedFolder] = {}

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._layers(before=None))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table state prior to version ``before``."""
        return self._latest(self._layers(before)).select(*self.schema.names)

    def upsert(
        self, changes: DataFrame, version: int, deleted: Column | None = None
    ) -> None:
        """Insert or replace one row per key, and delete the keys of rows where ``deleted`` is true.

        Versions must increase, but the latest may be retried (e.g. after a restart) and is then overwritten.
        """
        latest_version = max(
            map(_parse_version, files.list_subfolders(self.spark, self.path)),
            default=version,
        )
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot take version {version}"
            )
        versioned_changes = changes.select(
            *self.schema.names,
            lit(version).cast("bigint").alias("_version"),
            (lit(False) if deleted is None else deleted).alias("_deleted"),
        )
        previous_layers = self._layers(before=version)
        if 0 < len(previous_layers) < self.fold_after:
            self._write(versioned_changes, version, CHANGES)
        else:
            self._write(self._latest(previous_layers, versioned_changes), version, FULL)
            if previous_layers:
                # Retain the layers just compacted for one more cycle, as readers may still be using them.
                self._remove_own_folders(before=_parse_version(previous_layers[-1]))

    def _layers(self, before: int | None) -> list[str]:
        """List the committed folders, from the newest back to the most recent full snapshot."""
        layers = []
        for name in reversed(files.list_subfolders(self.spark, self.path)):
            in_version_range = before is None or _parse_version(name) < before
            if in_version_range and files.exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                layers.append(name)
                if name.endswith(FULL):
                    break
        return layers

    def _latest(
        self, layers: list[str], pending_changes: DataFrame | None = None
    ) -> DataFrame:
        stored_schema = extend_schema(
            self.schema, _version=LongType(), _deleted=BooleanType()
        )
        df = (
            create_local_dataframe(self.spark, [], stored_schema)
            if pending_changes is None
            else pending_changes
        )
        if layers:
            folders = [f"{self.path}/{name}" for name in layers]
            df = df.unionByName(self.spark.read.schema(stored_schema).parquet(*folders))
        if len(layers) + (pending_changes is not None) > 1:
            version_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("_version"))
            )
            df = (
                df.withColumn("_age", version_rank)
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return df.filter(~col("_deleted"))

    def _write(self, df: DataFrame, version: int, layer_type: str) -> None:
        name = f"{version:010d}-{layer_type}"
        folder = f"{self.path}/{name}"
        if not files.exists(self.spark, folder):
            self._own_folders[name] = files.ManagedFolder(self.spark, folder)
        df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(folder)

    def _remove_own_folders(self, before: int) -> None:
        for name in [
            name for name in self._own_folders if _parse_version(name) < before
        ]:
            self._own_folders.pop(name).remove()
