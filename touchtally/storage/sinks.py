"""Idempotent sinks for plain Parquet folders and named views."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from touchtally.scale.bounded import create_local_dataframe
from touchtally.storage import files

# The folder name under which Spark stores a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def overwrite_folder(
    rows: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Overwrite a Parquet folder and return a DataFrame that reads it back.

    ``single_file`` is for small reports; the file is sorted by its columns from left to right.
    """
    # Unlike coalesce(1), repartition(1) preserves the parallelism of the upstream stage.
    output_df = (
        rows.repartition(1).sortWithinPartitions(*rows.columns) if single_file else rows
    )
    output_df.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitioned(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite a whole partitioned folder, dropping partitions absent from ``rows`` (static overwrite)."""
    _overwrite(rows, path, partition_by, "static")


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(rows, path, partition_by, "dynamic")


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], scope: str
) -> None:
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode=scope, compression="zstd"
    )
    writer.partitionBy(*partition_by).parquet(path)


def rebalance_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance by ``year_month`` to avoid small files. Spark splits oversized partitions."""
    return rows.hint("rebalance", "year_month")


def month_partition_path(path: str, month: str | None) -> str:
    """Return the path of a ``year_month`` partition; ``None`` maps to the null partition."""
    return f"{path}/year_month={month or NULL_PARTITION}"


def read_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet folder, returning an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def read_month_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    months: Iterable[str | None],
) -> DataFrame:
    """Read the given ``year_month`` partitions without listing the rest of the table."""
    folders = [month_partition_path(path, month) for month in months]
    existing_folders = [folder for folder in folders if files.exists(spark, folder)]
    if not existing_folders:
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*existing_folders)


def collect_distinct_months(
    rows: DataFrame, month_col: Column | str = "year_month"
) -> list[str | None]:
    """Collect the distinct months to the driver, which is safe given their low cardinality."""
    return [row[0] for row in rows.select(month_col).distinct().collect()]


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return the input DataFrame."""
    rows.createOrReplaceTempView(name)
    return rows


def append_load(rows: DataFrame, table: str, load: str) -> None:
    """Append a named load to a catalog table partitioned by ``load``, creating the table if needed.

    Rerunning a load overwrites its partition.
    """
    spark = rows.sparkSession
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({rows.schema.toDDL()}) USING parquet PARTITIONED BY (load string)"
    )
    spark.sql(
        f"INSERT OVERWRITE {table} PARTITION (load = {{load}}) BY NAME TABLE {{rows}}",
        load=load,
        rows=rows,
    )


def append_batch(
    rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch to a folder partitioned by ``batch_id``. Replaying a batch overwrites its partitions."""
    replace_partitions(
        rows.withColumn("batch_id", lit(batch_id)), path, [*partition_by, "batch_id"]
    )
