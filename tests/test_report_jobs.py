"""End-to-end tests for the CSV and SQL report jobs."""

import re
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import (
    HEADER,
    contact,
    csv_line,
    day,
    make_dataframe,
    sale,
    write_csv,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.stops import list_data_files, stopped_after_write
from touchtally.definitions import load_definition
from touchtally.period import ANALYSIS_DATE
from touchtally.plans.csv_report import (
    COUNT_COLUMNS,
    SUMMARY_FILE,
    run_csv_report,
    write_reports,
)
from touchtally.plans.sql_report import publish_views, run_sql_report
from touchtally.sources.tables import read_table
from touchtally.storage.sinks import append_load

VIEWS = {"contact_frequency", *COUNT_COLUMNS}


def test_csv_report_overwrites_output_of_interrupted_run(spark, tmp_path):
    output_dir = tmp_path / "out"
    old_input = write_csv(
        tmp_path / "old" / "a.csv", HEADER, csv_line(sale("gone", channel="FAX"))
    )
    with stopped_after_write(4):
        run_csv_report(spark, old_input, str(output_dir), day(9))

    rows = [
        sale("a", revenue=1234.5),
        sale("a", -540),
        *[contact(str(i), 9) for i in range(100)],
    ]
    new_input = write_csv(tmp_path / "new" / "a.csv", HEADER, *map(csv_line, rows))
    assert collect_sorted_rows(
        run_csv_report(spark, new_input, str(output_dir), day(9)).inventory()
    ) == [
        ("campaign_performance", 1, 101, 1234.5),
        ("client_engagement", 101, 101, 1234.5),
        ("frequency_impact", 1, 101, None),
        ("monthly_trends", 1, 101, 1234.5),
        ("optimal_frequency", 1, 101, None),
    ]
    assert all(
        len(list_data_files(output_dir / name)) == 1
        for name in COUNT_COLUMNS
        if name != "client_engagement"
    )
    summary = (output_dir / SUMMARY_FILE).read_text()
    assert all(
        text in summary
        for text in ("generated_at", "1,234.50", "Top 5", "Spring", "Top 10", "EMAIL")
    )


def test_trends_are_written_and_published_sorted_by_month(spark, tmp_path):
    df = make_dataframe(
        spark, [contact(on=day_offset) for day_offset in range(200, 0, -30)]
    )
    written_df = write_reports(df, str(tmp_path), day(200)).folders["monthly_trends"]
    df.createOrReplaceTempView("base")
    run_sql_report(spark, "base", day(200))
    for trends_df in (written_df, spark.table("monthly_trends")):
        assert [row.year_month for row in trends_df.collect()] == [
            f"2025-{month:02}" for month in range(1, 8)
        ]


def test_sql_report_rerun_replaces_temp_views(spark):
    make_dataframe(spark, [sale("a", 0), contact("b", 5)]).createOrReplaceTempView(
        "base"
    )
    for end_date, expected_clients in ((day(0), 1), (day(5), 2)):
        summary = run_sql_report(spark, "base", end_date)["executive_summary"].first()
        assert (
            summary.unique_clients == expected_clients
            and summary.generated_at is not None
        )
        assert (
            spark.sql("SELECT count(*) FROM client_engagement").first()[0]
            == expected_clients
        )
    assert VIEWS <= {table.name for table in spark.catalog.listTables()}


def test_persistent_views_are_visible_to_other_sessions(spark):
    spark.sql("CREATE DATABASE marketing")
    make_dataframe(spark, [sale("a", 0), contact("a", 5)]).write.saveAsTable(
        "marketing.base"
    )
    for end_date in (day(0), day(5)):
        run_sql_report(spark, "marketing.base", end_date, database="marketing")
    other_session = spark.newSession()
    assert {
        row.viewName for row in other_session.sql("SHOW VIEWS IN marketing").collect()
    } == VIEWS
    assert (
        other_session.sql(
            "SELECT max(contacts_last_30d) FROM marketing.contact_frequency"
        ).first()[0]
        == 1
    )


def test_persistent_views_reflect_appends_and_are_not_materialized(spark):
    spark.sql("CREATE DATABASE lasting")
    append_load(make_dataframe(spark, [sale("a", 0)]), "lasting.base", "first")
    publish_views(spark, "lasting.base", day(9), "lasting")
    for _ in range(2):
        append_load(make_dataframe(spark, [sale("a", 5)]), "lasting.base", "second")
    other_session = spark.newSession()
    assert collect_sorted_rows(
        other_session.table("lasting.contact_frequency").select("contacts_last_30d")
    ) == [(0,), (1,)]
    assert other_session.table("lasting.monthly_trends").first().total_revenue == 200
    assert [
        table.name
        for table in other_session.catalog.listTables("lasting")
        if table.tableType != "VIEW"
    ] == ["base"]


@pytest.mark.parametrize("name", sorted(VIEWS))
def test_view_matches_sql_definition(spark, messy_dir, name):
    read_table(spark, messy_dir, "deployments").createOrReplaceTempView("base")
    assert_matches_sql(
        spark.table(publish_views(spark, "base", ANALYSIS_DATE)[name]),
        load_definition(name),
        messy_dir,
    )


@pytest.mark.parametrize("amount", [10**17, 10**60])
def test_reports_handle_extreme_revenue_outlier(spark, tmp_path, amount):
    amounts = [amount, *range(1, 100)]
    rows = [sale(str(i), revenue=float(revenue)) for i, revenue in enumerate(amounts)]
    lines = [
        csv_line(row | {"revenue": f"{revenue}.00"})
        for row, revenue in zip(rows, amounts, strict=True)
    ]
    csv_result = run_csv_report(
        spark,
        write_csv(tmp_path / "in" / "a.csv", HEADER, *lines),
        f"{tmp_path}/out",
        day(0),
    )
    make_dataframe(spark, rows).createOrReplaceTempView("base")
    assert run_sql_report(spark, "base", day(0))[
        "executive_summary"
    ].first().total_revenue == pytest.approx(amount)
    for impact_df in (
        csv_result.folders["frequency_impact"],
        spark.table("frequency_impact"),
    ):
        assert impact_df.first().revenue_stddev == pytest.approx(
            statistics.stdev(amounts)
        )
    assert csv_result.inventory().agg(F.min("total_revenue")).first()[
        0
    ] == pytest.approx(amount)


def test_sql_report_accepts_warehouse_column_names_and_types(spark, as_if_large):
    df = make_dataframe(spark, [sale("7", 0, revenue=19.99), *[contact("8", 3)] * 40])
    cast_df = df.withColumns(
        {
            "client_id": col("client_id").cast("bigint"),
            "revenue": col("revenue").cast("decimal(12, 2)"),
        }
    )
    cast_df.toDF(*map(str.upper, df.columns)).createOrReplaceTempView("base")
    assert (
        run_sql_report(spark, "base", day(5))["executive_summary"].first().total_revenue
        == 19.99
    )
    row_counts = {name: len(spark.table(name).collect()) for name in VIEWS}
    assert (
        row_counts["contact_frequency"],
        row_counts["client_engagement"],
        row_counts["frequency_impact"],
    ) == (41, 2, 1)


def _explain_view(spark, messy_dir, capsys, view_name, *columns):
    read_table(spark, messy_dir, "deployments").createOrReplaceTempView("base")
    spark.table(publish_views(spark, "base", ANALYSIS_DATE)[view_name]).select(
        *columns
    ).explain("formatted")
    return capsys.readouterr().out


def test_campaign_view_shuffles_ids_without_labels_or_aggregates(
    spark, messy_dir, capsys
):
    plan = _explain_view(spark, messy_dir, capsys, "campaign_performance", "*")
    (column_count,) = re.findall(r"\) Exchange\nInput \[(\d+)\]: .*tactic_id", plan)
    assert int(column_count) <= 6


def test_contact_view_prunes_unused_window_columns(spark, messy_dir, capsys):
    assert "Exchange" not in _explain_view(
        spark, messy_dir, capsys, "contact_frequency", "revenue"
    )
    assert "Window" in _explain_view(
        spark, messy_dir, capsys, "contact_frequency", "contacts_last_30d"
    )
