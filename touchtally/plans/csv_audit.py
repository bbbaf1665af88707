"""Audit delivered CSV files before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from touchtally.sources.csv_export import (
    BAD_VALUE,
    WRONG_WIDTH,
    data_lines,
    summarize_files,
    parse_lines,
)
from touchtally.storage.sinks import overwrite_folder


def audit_files(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine malformed lines and return each file's line counts by category.

    Overwrites ``quarantine_dir`` with the raw text, file name, line number and reason for each malformed line.
    """
    file_summaries = summarize_files(lines)
    malformed = parse_lines(data_lines(lines, file_summaries)).filter(
        col("fault").isNotNull()
    )
    quarantine = overwrite_folder(
        malformed.select(*lines.columns, col("fault").alias("reason")), quarantine_dir
    )
    error_counts = quarantine.groupBy("file_name").agg(
        count_if(col("reason") == WRONG_WIDTH).alias("wrong_width_lines"),
        count_if(col("reason") == BAD_VALUE).alias("bad_value_lines"),
    )
    return (
        file_summaries.drop("header_line_no")
        .join(error_counts, "file_name", "left")
        .fillna(0)
        .withColumn(
            "good_lines",
            col("data_lines") - col("wrong_width_lines") - col("bad_value_lines"),
        )
    )
