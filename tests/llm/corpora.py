"""Small synthetic test corpora, with texts generated from random syllables."""

from collections.abc import Iterable
from contextlib import contextmanager
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.settings import large_input_paths
from touchtally.scale.bounded import create_local_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ing ly st".split(),
    "de": "sch ein ung keit ber ge ü ö tz ich ver au".split(),
    "fi": "kka ää lla inen uu ssa yö oi tte mi pa ja".split(),
    "el": "αι ου της και ος με να το πο λι ση ρα".split(),
}

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    id row key rank size count bytes start base bucket copies fingerprint component component_id signature run
    kept keep_id removed spans found tokens ids shard origin pattern draw entry group score rejected vector host
""".split()


def generate_text(seed: int, num_words: int = 80, language: str = "en") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate ids."""
    return [
        (-5, generate_text(1)),
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Ünïcode 日本語 😀 ▁ and a \x00 byte"),
        (5, generate_text(2)),
        (5, generate_text(2)),
        (6, generate_text(3)),
        (6, generate_text(4)),
        (None, generate_text(1)),
        (None, generate_text(5)),
        (7, generate_text(6, 60_000)),
        (8, "a" * 20_000),
        (2**62, generate_text(2)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_corpus(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that test for name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, schema).repartition(5)
    )


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


@contextmanager
def as_on_a_cluster(spark: SparkSession):
    """Simulate a cluster by keeping small inputs split across many tasks and Arrow batches within the block."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with large_input_paths(spark):
            yield
    finally:
        for name in settings:
            spark.conf.unset(name)
