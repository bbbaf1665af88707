"""A log of processed rows that lets each batch efficiently look up earlier rows by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import IntegerType, StructType

from touchtally.scale.bounded import create_local_dataframe
from touchtally.schema import extend_schema
from touchtally.storage import files
from touchtally.storage.keyed_table import SUCCESS_MARKER_OPTIONS
from touchtally.storage.workspace import materialize

NUM_BUCKETS = 1024


def _format_folder_name(batches: range) -> str:
    return f"{batches[-1]:010d}-from-{batches[0]:010d}"


class BatchLog:
    """A log of Parquet folders (layers), each holding a range of batches sorted by a hash bucket of ``key``.

    Lookups skip the Parquet pages of other buckets. Whenever ``fan_in`` layers span the same number of batches they
    are compacted into one, so the layer count and write amplification grow logarithmically with the batch count.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema_ddl: str, key: str, fan_in: int = 8
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = key
        self.fan_in = fan_in
        self.schema = StructType.fromDDL(schema_ddl)
        self._own_folders: dict[range, files.ManagedFolder] = {}

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._rows(self._layers()).drop("_bucket")

    def next_batch_id(self) -> int:
        """Return the latest committed batch ID plus one, or 0 if the log is empty."""
        return max((layer.stop for layer in self._layers()), default=0)

    def lookup(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows from earlier batches whose key appears in ``batch_df``, using null-safe equality."""
        layers = self._layers(before=batch_id)
        if not layers:
            return create_local_dataframe(self.spark, [], self.schema)
        keys = materialize(
            batch_df.select(
                col(self.key).alias("_key"), self._bucket().alias("_bucket")
            ).distinct()
        )
        buckets = ", ".join(
            str(row[0]) for row in keys.select("_bucket").distinct().collect()
        )
        candidates_df = (
            self._rows(layers)
            .filter(f"_bucket IN ({buckets or 'NULL'})")
            .drop("_bucket")
        )
        return candidates_df.join(
            keys, col(self.key).eqNullSafe(col("_key")), "left_semi"
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch. Replaying the latest batch, e.g. after a restart, overwrites the previous attempt."""
        layers = self._layers(before=batch_id)
        for obsolete_layer in self._own_folders.keys() - layers:
            self._own_folders.pop(obsolete_layer).remove()
        batches, num_merged = range(batch_id, batch_id + 1), 0
        while [
            len(layer) for layer in layers[num_merged : num_merged + self.fan_in - 1]
        ] == [len(batches)] * (self.fan_in - 1):
            num_merged += self.fan_in - 1
            batches = range(layers[num_merged - 1].start, batches.stop)
        folder = f"{self.path}/{_format_folder_name(batches)}"
        if not files.exists(self.spark, folder):
            self._own_folders[batches] = files.ManagedFolder(self.spark, folder)
        merged_df = self._rows(layers[:num_merged]).union(
            batch_df.select(*self.schema.names, self._bucket())
        )
        sorted_df = merged_df.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket"
        )
        sorted_df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS).parquet(
            folder
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(self.key), lit(NUM_BUCKETS))

    def _layers(self, before: float = float("inf")) -> list[range]:
        """Return the committed, non-overlapping layers covering the batch IDs below ``before``, newest first."""
        layers = []
        for name in reversed(files.list_subfolders(self.spark, self.path)):
            last_id, first_id = map(int, name.split("-from-"))
            if last_id < before and files.exists(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            ):
                layers.append(range(first_id, last_id + 1))
                before = first_id
        return layers

    def _rows(self, layers: list[range]) -> DataFrame:
        file_schema = extend_schema(self.schema, _bucket=IntegerType())
        if not layers:
            return create_local_dataframe(self.spark, [], file_schema)
        return self.spark.read.schema(file_schema).parquet(
            *[f"{self.path}/{_format_folder_name(layer)}" for layer in layers]
        )
