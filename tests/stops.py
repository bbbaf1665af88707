"""Helpers for injecting job failures and checking which files a job wrote."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_after_write(number: int):
    """Inject a failure right after the nth Parquet write and assert that the block raises it."""
    original_write = DataFrameWriter.parquet
    write_counter = count(1)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        if next(write_counter) == number:
            raise RuntimeError("stopped on purpose")

    with patch.object(DataFrameWriter, "parquet", write_then_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def list_data_files(directory: Path) -> set[Path]:
    """Return the Parquet part files under a directory. Spark never reuses file names, so rewrites yield new paths."""
    return set(directory.rglob("part-*.parquet"))
