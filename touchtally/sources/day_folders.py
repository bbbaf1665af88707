"""Readers for feeds stored as daily Parquet partitions named ``effectDate=yyyy-MM-dd``."""

from collections.abc import Iterable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
)

from touchtally.scale.bounded import create_local_dataframe
from touchtally.storage import files

DAY_PREFIX = "effectDate="


def list_feed_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each feed under ``root`` to its folder. A root that directly contains daily partitions is a single feed."""
    root = root.rstrip("/")
    names = files.list_subfolders(spark, root)
    has_day_partitions = any(name.startswith(DAY_PREFIX) for name in names)
    folders = [root] if has_day_partitions else [f"{root}/{name}" for name in names]
    return {
        unquote(folder.rpartition("/")[2].removeprefix("feed=")): folder
        for folder in folders
    }


def _url_decode(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def read_day_partitions(
    spark: SparkSession, feeds: dict[str, str], days: Iterable[date], schema_ddl: str
) -> DataFrame:
    """Read the partitions for ``days`` using ``schema_ddl``, adding ``feed`` and ``effect_date``.

    One scan per day covers all feeds. Other partitions are never listed or opened, and missing ones are skipped.
    """
    df = create_local_dataframe(
        spark, [], f"feed string, effect_date date, {schema_ddl}"
    )
    # Decode twice: Spark URL-encodes the path on top of the escaping in the folder name itself.
    folder_name = _url_decode(
        regexp_extract("_metadata.file_path", f"([^/]+)/{DAY_PREFIX}[^/]+/", 1)
    )
    feed = _url_decode(regexp_replace(folder_name, "^feed=", ""))
    for day in set(days):
        paths = [f"{feed_folder}/{DAY_PREFIX}{day}" for feed_folder in feeds.values()]
        if existing_paths := [path for path in paths if files.exists(spark, path)]:
            day_df = (
                spark.read.schema(schema_ddl)
                .option("recursiveFileLookup", True)
                .parquet(*existing_paths)
            )
            df = df.unionByName(
                day_df.withColumns({"feed": feed, "effect_date": lit(day)})
            )
    return df
