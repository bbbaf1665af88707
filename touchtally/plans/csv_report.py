"""File-based analysis: read the CSV export and write five report folders and a text summary."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from touchtally.functions.exact import to_cents, to_money
from touchtally.operators import campaigns, engagement, frequency, summary, trends
from touchtally.period import Period
from touchtally.scale.sharing import run_concurrently
from touchtally.sources.csv_export import read_deployments
from touchtally.storage.files import write_text
from touchtally.storage.sinks import overwrite_folder
from touchtally.storage.workspace import materialize, temporary_copies

log = logging.getLogger(__name__)

SUMMARY_FILE = "executive_summary.txt"

# Maps each report folder to its deployment count column.
COUNT_COLUMNS = {
    "campaign_performance": "total_deployments",
    "frequency_impact": "deployments_count",
    "client_engagement": "total_contacts",
    "optimal_frequency": "sample_size",
    "monthly_trends": "deployments",
}


@dataclass(frozen=True)
class StoredReports:
    """The written reports, keyed by folder name, and the summary text."""

    folders: dict[str, DataFrame]
    summary_text: str

    def inventory(self) -> DataFrame:
        """Return the row count, deployment count and revenue of each folder, for reconciliation."""
        return reduce(
            DataFrame.unionByName,
            [
                _compute_folder_totals(name, self.folders[name])
                for name in COUNT_COLUMNS
            ],
        )


def _compute_folder_totals(name: str, df: DataFrame) -> DataFrame:
    revenue_col = (
        "total_revenue" if "total_revenue" in df.columns else lit(None).cast("double")
    )
    return df.agg(
        lit(name).alias("output_name"),
        count("*").alias("row_count"),
        zeroifnull(F.sum(COUNT_COLUMNS[name])).alias("deployments"),
        to_money(F.sum(to_cents(revenue_col))).alias("total_revenue"),
    )


@temporary_copies()
def run_csv_report(
    spark: SparkSession, input_dir: str, output_dir: str, end_date: date
) -> StoredReports:
    """Analyse a CSV export over the 548 days up to ``end_date`` and overwrite the reports in ``output_dir``."""
    in_period = Period.days_to(end_date).select(read_deployments(spark, input_dir))
    # Materialize as Parquet so the CSV is parsed once and each report reads only the columns it needs.
    return write_reports(
        materialize(in_period.drop("creative_id", "segment")), output_dir, end_date
    )


@temporary_copies()
def write_reports(
    deployments: DataFrame, output_dir: str, end_date: date
) -> StoredReports:
    """Overwrite the five unrounded reports for the 548 days up to ``end_date``, then their summary."""
    spark = deployments.sparkSession
    period = Period.days_to(end_date)
    deployments = period.select(deployments)
    reports: dict[str, DataFrame] = {}

    def write_report(name: str, df: DataFrame, single_file: bool = True) -> None:
        reports[name] = overwrite_folder(df, f"{output_dir}/{name}", single_file)

    def write_frequency_reports() -> None:
        frequency_totals = materialize(frequency.channel_frequencies(deployments))
        write_report(
            "frequency_impact", frequency.frequency_impact_raw(frequency_totals)
        )
        write_report(
            "optimal_frequency", frequency.optimal_frequency_raw(frequency_totals)
        )

    key_metrics, *_ = run_concurrently(
        spark,
        summary.executive_summary_raw(deployments).first,
        write_frequency_reports,
        lambda: write_report(
            "campaign_performance", campaigns.campaign_performance_raw(deployments)
        ),
        lambda: write_report("monthly_trends", trends.monthly_trends_raw(deployments)),
        lambda: write_report(
            "client_engagement",
            engagement.client_engagement_raw(deployments, end_date),
            single_file=False,
        ),
    )
    log.info(
        "Analysed %d deployments of %d clients in %d campaigns",
        key_metrics.total_deployments,
        key_metrics.unique_clients,
        key_metrics.total_campaigns,
    )
    summary_text = _format_summary(period, key_metrics, reports)
    write_text(spark, f"{output_dir}/{SUMMARY_FILE}", summary_text)
    return StoredReports(reports, summary_text)


def _format_summary(
    period: Period, key_metrics: Row, reports: dict[str, DataFrame]
) -> str:
    top_campaigns = campaigns.top_campaigns_raw(reports["campaign_performance"])
    top_frequencies = frequency.top_frequencies_raw(reports["optimal_frequency"])
    sections = {
        summary.SUMMARY_TITLE: [
            ("generated_at", datetime.now(UTC).isoformat(timespec="seconds")),
            ("period", f"{period.start} to {period.end}"),
        ],
        "Key metrics (rates in percent)": list(key_metrics.asDict().items()),
        "Top 5 campaigns by conversion rate": [
            top_campaigns.columns,
            *top_campaigns.collect(),
        ],
        "Top 10 frequencies by mean revenue": [
            top_frequencies.columns,
            *top_frequencies.collect(),
        ],
    }
    return "\n".join(
        f"{title}\n{'-' * len(title)}\n{_format_table(rows)}\n"
        for title, rows in sections.items()
    )


def _format_table(rows: list) -> str:
    cells = [[_format_cell(value) for value in row] for row in rows]
    widths = [max(map(len, column)) for column in zip(*cells, strict=True)]
    return "\n".join("  ".join(map(str.ljust, row, widths)).rstrip() for row in cells)


def _format_cell(value: object) -> str:
    if isinstance(value, float):
        return f"{value:,.2f}" if abs(value) >= 1 else f"{value:.4f}"
    if isinstance(value, int):
        return f"{value:,}"
    return "-" if value is None else str(value)
