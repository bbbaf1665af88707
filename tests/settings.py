"""Spark session settings that force large-input code paths on small tables."""

from contextlib import contextmanager

from touchtally.scale.skew import HEAVY_KEY_ROWS_SETTING


@contextmanager
def large_input_paths(spark):
    """Temporarily lower the skewed-key threshold to 20 rows and disable automatic broadcast joins."""
    settings = {
        HEAVY_KEY_ROWS_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
