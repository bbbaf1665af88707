"""Builders for small test inputs. Rows are dicts, and omitted columns take default values."""

from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchtally.schema import DEPLOYMENTS
from touchtally.sources.tables import SCHEMAS

DAY_ZERO = date(2025, 1, 1)
HEADER = ",".join(DEPLOYMENTS.names)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2025-01-01."""
    return DAY_ZERO + timedelta(offset)


def utc_timestamp(offset: int, hours: float = 12) -> datetime:
    """Return the UTC timestamp ``hours`` after midnight on ``day(offset)``."""
    return datetime.combine(day(offset), time(), UTC) + timedelta(hours=hours)


def contact(client: str | None = "a", on: int | None = 0, **columns) -> dict:
    """Build an email contact row with no response or conversion."""
    return {
        "tactic_id": f"{client}-{on}",
        "client_id": client,
        "campaign_id": "spring",
        "campaign_name": "Spring",
        "deployment_date": None if on is None else day(on),
        "channel": "EMAIL",
        "response_flag": 0,
        "conversion_flag": 0,
    } | columns


def sale(
    client: str | None = "a",
    on: int = 0,
    revenue: float | None = 100.0,
    after: int = 0,
    **columns,
) -> dict:
    """Build a contact row with a response and a conversion ``after`` days later."""
    outcome = {"response_flag": 1, "response_date": day(on + after)}
    outcome |= {
        "conversion_flag": 1,
        "conversion_date": day(on + after),
        "revenue": revenue,
    }
    return contact(client, on, **outcome | columns)


def make_offer(
    client: str | None = "a", on: int = 0, status: str | None = "ELIGIBLE", **columns
) -> dict:
    """Build an eligibility feed row with an open-ended treatment window."""
    return {
        "feed": "eligibility",
        "effect_date": day(on),
        "clnt_id": client,
        "offr_id": "x",
        "campaign_id": "spring",
        "offer_status": status,
        "treatment_start_date": DAY_ZERO,
    } | columns


def make_event(
    event_id: int,
    tactic: str | None = "a-0",
    kind: str | None = "response",
    on: int = 0,
    **columns,
) -> dict:
    """Build an outcome event whose event time and received time are both noon UTC."""
    return {
        "event_id": event_id,
        "tactic_id": tactic,
        "client_id": "a",
        "outcome_type": kind,
        "event_time": utc_timestamp(on),
        "received_time": utc_timestamp(on),
    } | columns


def csv_line(row: dict) -> str:
    """Format a deployment row as a line of the CSV export."""
    fields = [
        "" if row.get(name) is None else str(row[name]) for name in DEPLOYMENTS.names
    ]
    return ",".join(f'"{field}"' if "," in field else field for field in fields)


def make_file_line_rows(file_name: str, *lines: str) -> list[dict]:
    """Build one row per line of a delivered file, numbered from 1."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def make_arrow_table(rows: list[dict], table_name: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, rows: list[dict], table_name: str = "deployments"
) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(rows, table_name), SCHEMAS[table_name]
    )


def write_parquet(path: Path, rows: list[dict], table_name: str = "deployments") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table_name), path)
    return str(path)


def write_csv(path: Path, *lines: str) -> str:
    """Write lines to a CSV file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), name)
    return str(data_dir)
