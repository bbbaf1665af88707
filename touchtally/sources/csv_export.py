"""Readers for the deployments CSV export, which has a header line and 14 positional columns.

Fields are read as strings, then validated and cast. Spark's own parsing would accept dates such as
2025-3-4 and amounts such as 1e3 or NaN, which indicate a corrupt record in this export, and its CSV
reader would skip a tab-only line. Files are therefore read as text, and every job uses ``parse_lines``.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    from_csv,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    replace,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructField

from touchtally.scale.shipping import ship_package
from touchtally.schema import DEPLOYMENTS
from touchtally.sources.tables import file_stream_options
from touchtally.storage.workspace import materialize

WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"

# Required format for each type: yyyy-MM-dd, a signed integer, a signed decimal without an exponent.
_TYPE_PATTERNS = {
    DateType(): r"(?!0000)\d{4}-\d{2}-\d{2}",
    IntegerType(): r"[+-]?\d+",
    DoubleType(): r"[+-]?(\d+(\.\d*)?|\.\d+)",
}
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
_HEADER = ",".join(DEPLOYMENTS.names)
_STRING_SCHEMA = ", ".join(f"{name} string" for name in DEPLOYMENTS.names)


def _cast_field(field: StructField) -> Column:
    """Cast a string field to its declared type, returning null if it is malformed."""
    raw = col(field.name)
    if field.dataType not in _TYPE_PATTERNS:
        return raw
    return when(
        raw.rlike(rf"\A{_TYPE_PATTERNS[field.dataType]}\z"),
        raw.try_cast(field.dataType),
    )


def _cast_columns() -> list[Column]:
    return [_cast_field(field).alias(field.name) for field in DEPLOYMENTS]


def _file_name() -> Column:
    # Spark percent-encodes the file name but leaves plus signs unescaped.
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def _skip_headers(
    batches: Iterable[pa.RecordBatch], check: bool
) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file. ``opened`` holds the path in a file's first block and is empty elsewhere."""
    previous_path = ""
    for batch in batches:
        runs = pc.run_end_encode(batch["opened"])
        start = 0
        for path, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            if path not in ("", previous_path):
                if check and batch["line_text"][start].as_py().lower() != _HEADER:
                    raise ValueError(
                        f"the header of {path} does not name the columns of the export"
                    )
                start += 1
            yield batch.drop_columns("opened")[start:end]
            previous_path, start = path, end


def _parse_files(
    text_df: DataFrame, check_header: bool, *metadata_cols: Column
) -> DataFrame:
    """Parse a text source into typed rows in one scan. SQL cannot identify a header line, but a task reads it first."""
    ship_package(text_df.sparkSession)
    first_block_path = when(
        col("_metadata.file_block_start") == 0, col("_metadata.file_path")
    ).otherwise("")
    lines = text_df.select(
        *metadata_cols,
        make_valid_utf8("value").alias("line_text"),
        first_block_path.alias("opened"),
    )
    data = lines.filter(~is_blank()).mapInArrow(
        partial(_skip_headers, check=check_header), lines.drop("opened").schema
    )
    return parse_lines(data).select(*DEPLOYMENTS.names, *data.drop("line_text").columns)


def read_deployments(
    spark: SparkSession, path: str, check_header: bool = False
) -> DataFrame:
    """Read typed deployments from a CSV file or folder. Large files are read in parallel.

    Blank lines and each file's header are skipped. Malformed and missing fields become null and
    extra fields are ignored. With ``check_header``, a header that does not match the schema fails the read.
    """
    return _parse_files(spark.read.text(path), check_header)


def stream_deployments(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV files from a folder, parsing them like ``read_deployments`` and adding ``file_name``."""
    return _parse_files(
        spark.readStream.options(**file_stream_options(files_per_batch)).text(folder),
        False,
        _file_name(),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as ``file_name``, ``line_no`` and ``line_text``.

    The lines of each file block are numbered by the task that reads it, then offset by the line count
    of the preceding blocks, so no file has to pass through a single task.
    """
    lines = materialize(
        spark.read.text(folder).select(
            _file_name(),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("id"),
            col("value").alias("line_text"),
        )
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("lines")
    offsets = materialize(
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.min("id").alias("first_id"))
        .select(
            "file_name", "block", (preceding_lines + 1 - col("first_id")).alias("shift")
        )
    )
    return lines.join(offsets, ["file_name", "block"]).select(
        "file_name", (col("id") + col("shift")).alias("line_no"), "line_text"
    )


def is_blank() -> Column:
    """Return a predicate for lines that are empty or contain only spaces."""
    return trim("line_text") == ""


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's header line number, header validity, and blank and data line counts."""
    non_blank_line_no = when(~is_blank(), col("line_no"))
    matches_header = col("line_text").rlike(rf"(?i)\A{_HEADER}\z")
    file_summaries = lines.groupBy("file_name").agg(
        F.min(non_blank_line_no).alias("header_line_no"),
        coalesce(min_by(matches_header, non_blank_line_no), lit(False)).alias(
            "header_ok"
        ),
        count_if(is_blank()).alias("blank_lines"),
        greatest(count(non_blank_line_no) - 1, lit(0)).alias("data_lines"),
    )
    return materialize(file_summaries)


def data_lines(lines: DataFrame, file_summaries: DataFrame) -> DataFrame:
    """Filter out blank lines and the header lines identified by ``summarize_files``."""
    headers = file_summaries.select("file_name", col("header_line_no").alias("line_no"))
    return lines.filter(~is_blank()).join(
        headers, ["file_name", "line_no"], "left_anti"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding the 14 typed columns and a ``fault`` of ``WRONG_WIDTH``, ``BAD_VALUE`` or null."""
    options = {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    fields = from_csv("line_text", f"{_STRING_SCHEMA}, misfit string", options)
    cast_failed = [
        col(f.name).isNotNull() & _cast_field(f).isNull()
        for f in DEPLOYMENTS
        if f.dataType in _TYPE_PATTERNS
    ]
    error = when(col("misfit").isNotNull() | is_blank(), WRONG_WIDTH).when(
        greatest(*cast_failed), BAD_VALUE
    )
    # A generator runs the parser once per line; a plain struct would be re-parsed by each filter.
    parsed_df = lines.select("*", inline(array(fields)))
    return parsed_df.select(*lines.columns, *_cast_columns(), error.alias("fault"))


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into the same rows as ``read_deployments``, keeping the file name and line number."""
    return parse_lines(data_lines(lines, summarize_files(lines)))
