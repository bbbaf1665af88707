"""Run the campaign analytics jobs from the command line."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from touchtally.catalog import get_named_queries
from touchtally.models import propensity
from touchtally.models.scorecard import Scorecard
from touchtally.period import Period
from touchtally.plans.csv_audit import audit_files
from touchtally.plans.csv_report import run_csv_report
from touchtally.plans.delivery_upsert import upsert_deliveries
from touchtally.plans.deployment_store import DeploymentStore
from touchtally.plans.feed_check import OFFER_KEY_SCHEMA, diagnose_feeds
from touchtally.plans.load_to_report import load_to_report
from touchtally.plans.outcome_merge import merge_outcomes
from touchtally.plans.sql_report import sort_report, run_sql_report
from touchtally.plans.trends_refresh import read_trends, refresh_trends
from touchtally.plans.validated_load import load_validated
from touchtally.schema import DEPLOYMENTS, OUTCOME_EVENTS
from touchtally.session import start_session
from touchtally.sources.csv_export import (
    read_deployments,
    read_lines,
    stream_deployments,
)
from touchtally.sources.tables import stream_table
from touchtally.storage.sinks import overwrite_folder
from touchtally.streaming import (
    campaign_totals,
    client_segments,
    csv_ingest,
    daily_outcomes,
    frequency_alerts,
    offer_state,
    outcome_match,
)

MAX_DISPLAY_ROWS = 50

# Maps each streaming job to its start function and sources, in the order their input directories are passed.
STREAMS = {
    "csv-ingest": (csv_ingest.start, ["csv"]),
    "campaign-totals": (campaign_totals.start, ["deployments"]),
    "client-segments": (client_segments.start, ["deployments"]),
    "frequency-alerts": (frequency_alerts.start, ["deployments"]),
    "daily-outcomes": (daily_outcomes.start, ["outcome_events"]),
    "outcome-match": (outcome_match.start, ["deployments", "outcome_events"]),
    "offer-state": (offer_state.start, ["offer_partitions"]),
}


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _filter_supported_options(func: Callable, **options: object) -> dict[str, object]:
    """Return the options that ``func`` accepts, excluding those set to None."""
    parameters = inspect.signature(func).parameters
    return {
        name: value
        for name, value in options.items()
        if name in parameters and value is not None
    }


def _run_csv_report(spark: SparkSession, args: Namespace) -> None:
    """Analyse a CSV export and replace the five result folders and the summary."""
    print(
        run_csv_report(spark, args.csv_dir, args.output_dir, args.end_date).summary_text
    )


def _run_sql_report(spark: SparkSession, args: Namespace) -> None:
    """Publish the six report views over a table and print the closing reports."""
    for report_df in run_sql_report(
        spark, args.base_table, args.end_date, args.database
    ).values():
        _show(report_df)


def _check_feeds(spark: SparkSession, args: Namespace) -> None:
    """Tell from two day folders whether feeds hold snapshots or appends."""
    _show(
        diagnose_feeds(
            spark, args.root, args.new_day, args.old_day, args.key_columns
        ).orderBy("feed")
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check CSV files and quarantine their faulty lines."""
    _show(
        audit_files(read_lines(spark, args.csv_dir), args.quarantine_dir).orderBy(
            "file_name"
        )
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load Parquet deployments into a clean table and a quarantine."""
    deployments_df = spark.read.schema(DEPLOYMENTS).parquet(args.source)
    counts_df = load_validated(
        deployments_df, DeploymentStore(spark, args.table_dir), args.quarantine_dir
    )
    _show(counts_df.groupBy("status").sum("row_count").toDF("status", "row_count"))


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert CSV files into a loaded table."""
    upsert_deliveries(
        DeploymentStore(spark, args.table_dir),
        read_lines(spark, args.csv_dir),
        args.rejects_dir,
    )


def _merge_outcomes(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet outcome events into a loaded table."""
    events_df = spark.read.schema(OUTCOME_EVENTS).parquet(args.source)
    merge_outcomes(
        DeploymentStore(spark, args.table_dir), events_df, args.unmatched_dir
    )


def _load_and_report(spark: SparkSession, args: Namespace) -> None:
    """Upsert CSV files into a copy of a table, merge outcome events, validate it and write the reports."""
    input_dfs = spark.table(args.base_table), read_lines(spark, args.csv_dir)
    events_df = spark.read.schema(OUTCOME_EVENTS).parquet(args.events_dir)
    _show(
        load_to_report(*input_dfs, events_df, args.output_dir, args.end_date).orderBy(
            desc("year_month"), "stage"
        )
    )


def _refresh_trends(spark: SparkSession, args: Namespace) -> None:
    """Add a named delivery of CSV files to the stored monthly trends."""
    deployments_df = Period(args.start_date, args.end_date).select(
        read_deployments(spark, args.csv_dir)
    )
    refresh_trends(args.trends_dir, deployments_df, args.delivery)
    _show(
        read_trends(spark, args.trends_dir).orderBy(
            "year_month", "channel", ascending=False
        )
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the contacts scheduled after the end date with a saved response model."""
    model = Scorecard.load(spark, f"{args.model_dir}/{propensity.MODEL_FILE}")
    history_and_schedule = Period(Period.months_to(args.end_date).start, date.max)
    deployments_df = history_and_schedule.select(
        spark.read.schema(DEPLOYMENTS).parquet(args.source)
    )
    _show(
        overwrite_folder(
            propensity.score(model, deployments_df, args.end_date), args.scores_dir
        )
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    query = get_named_queries()[args.name]
    result_df = query(
        spark,
        args.data_dir,
        **_filter_supported_options(
            query, as_of=args.end_date, output_dir=args.output_dir
        ),
    )
    result_df = sort_report(args.name, result_df)
    _show(
        sort_report(args.name, overwrite_folder(result_df, args.save_to))
        if args.save_to
        else result_df
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files delivered to its inbox folders."""
    start_query, sources = STREAMS[args.name]
    if len(args.inboxes) != len(sources):
        raise SystemExit(
            f"{args.name} needs one inbox folder for each of: {', '.join(sources)}"
        )
    streams = [
        (
            stream_deployments(spark, input_dir, args.files_per_batch)
            if source == "csv"
            else stream_table(spark, input_dir, source, args.files_per_batch)
        )
        for source, input_dir in zip(sources, args.inboxes, strict=True)
    ]
    options = _filter_supported_options(
        start_query,
        period=Period(args.start_date, args.end_date),
        interval=args.interval,
    )
    start_query(*streams, args.job_dir, **options).awaitTermination()


def _format_query_list() -> str:
    lines = [
        f"  {name:32}{inspect.getdoc(query)}"
        for name, query in sorted(get_named_queries().items())
    ]
    return "\n".join(["queries:", *lines])


def _add_end_date(parser: ArgumentParser) -> None:
    help_text = "last day analysed (default: today)"
    parser.add_argument(
        "--end-date", type=date.fromisoformat, default=date.today(), help=help_text
    )


def _add_date_range(parser: ArgumentParser) -> None:
    """Add date range options, unbounded by default because incremental jobs cannot reprocess skipped rows."""
    for flag, default in (("--start-date", date(1970, 1, 1)), ("--end-date", date.max)):
        help_text = "limit on the deployment dates that count (default: %(default)s)"
        parser.add_argument(
            flag, type=date.fromisoformat, default=default, help=help_text
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="touchtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    _add_end_date(add_command("csv-report", _run_csv_report, "csv_dir", "output_dir"))

    sql_report_parser = add_command("sql-report", _run_sql_report, "base_table")
    _add_end_date(sql_report_parser)
    sql_report_parser.add_argument(
        "--database", help="create lasting views in this database"
    )

    check_feeds_parser = add_command("check-feeds", _check_feeds, "root")
    check_feeds_parser.add_argument("new_day", type=date.fromisoformat)
    check_feeds_parser.add_argument("old_day", type=date.fromisoformat)
    check_feeds_parser.add_argument(
        "--key-columns", default=OFFER_KEY_SCHEMA, help="default: '%(default)s'"
    )

    add_command("audit", _audit, "csv_dir", "quarantine_dir")
    add_command("load", _load, "source", "table_dir", "quarantine_dir")
    add_command("upsert", _upsert, "csv_dir", "table_dir", "rejects_dir")
    add_command(
        "merge-outcomes", _merge_outcomes, "source", "table_dir", "unmatched_dir"
    )
    _add_end_date(
        add_command(
            "load-to-report",
            _load_and_report,
            "base_table",
            "csv_dir",
            "events_dir",
            "output_dir",
        )
    )
    _add_date_range(
        add_command(
            "refresh-trends", _refresh_trends, "csv_dir", "trends_dir", "delivery"
        )
    )
    _add_end_date(add_command("score", _score, "model_dir", "source", "scores_dir"))

    query_parser = add_command("query", _run_query)
    _add_end_date(query_parser)
    query_parser.epilog, query_parser.formatter_class = (
        _format_query_list(),
        RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="name",
        help="one of the queries below",
    )
    query_parser.add_argument(
        "data_dir", help="folder that holds each input table as <table>.parquet"
    )
    query_parser.add_argument(
        "--output-dir", help="where a job keeps its tables or model"
    )
    query_parser.add_argument(
        "--save-to", help="Parquet folder to replace with the whole result"
    )

    stream_parser = add_command("stream", _run_stream)
    _add_date_range(stream_parser)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("job_dir")
    stream_parser.add_argument("inboxes", nargs="+")
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--interval",
        help="keep running, looking for files this often (such as '5 minutes')",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchtally").setLevel(logging.INFO)
    args.run(start_session(f"touchtally {args.command}"), args)
