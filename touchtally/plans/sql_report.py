"""Table-based analysis: six named views over the base table, and three final reports.

Persistent views must be defined in SQL, so the views are written as Spark SQL files in the ``views``
directory; tests check them against the operators of the same names. A view cannot detect skewed clients in
advance, so it pre-aggregates by client and day before any window function and numbers contacts per day.
"""

from datetime import date
from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    current_timestamp,
    lit,
    row_number,
    zeroifnull,
)

from touchtally.functions import scoring
from touchtally.functions.exact import to_cents, to_money
from touchtally.functions.measures import MEASURES
from touchtally.operators import campaigns, frequency, summary
from touchtally.operators.timeline import (
    CONTACT_COLUMNS,
    FREQUENCY,
    SAME_DAY_ORDER,
    WINDOW_DAYS,
)
from touchtally.period import Period

# Maps each view to its (deployment count, revenue) columns, with None for a column it lacks.
VIEWS = {
    "contact_frequency": (None, "revenue"),
    "campaign_performance": ("total_deployments", "total_revenue"),
    "frequency_impact": ("deployment_count", None),
    "client_engagement": ("total_contacts", "total_revenue"),
    "optimal_frequency": ("sample_size", None),
    "monthly_trends": ("deployments", "total_revenue"),
}

# Sort keys for the small reports (ascending, nulls last).
REPORT_ORDER = {
    "frequency_impact": [FREQUENCY],
    "optimal_frequency": ["channel", FREQUENCY],
    "monthly_trends": ["year_month", "channel"],
    "frequency_recommendation": ["channel", "optimal_contacts_per_30d"],
}


def sort_report(name: str, df: DataFrame) -> DataFrame:
    """Sort a report or its ``_raw`` variant by its keys in ``REPORT_ORDER``, if it has any."""
    sort_keys = REPORT_ORDER.get(name.removesuffix("_raw"))
    return df.orderBy(*map(asc_nulls_last, sort_keys)) if sort_keys else df


def _ascending_order_sql(columns: list[str]) -> str:
    return ", ".join(f"{name} NULLS LAST" for name in columns)


def _build_view_sql(name: str, base_table: str, period: Period) -> str:
    def running_total_sql(bound: str) -> str:
        return f"sum(contacts) OVER (PARTITION BY client_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND {bound})"

    def render_template(template_name: str) -> str:
        return (
            files(__package__)
            .joinpath("views", f"{template_name}.sql")
            .read_text()
            .format(**params)
        )

    params = {
        "period": period,
        "frequency": frequency,
        "scoring": scoring,
        "rules": scoring.STANDARD_RULES,
        "contact_columns": ", ".join(CONTACT_COLUMNS),
        "same_day_order": _ascending_order_sql(SAME_DAY_ORDER),
        "others": {
            n: f"{running_total_sql('CURRENT ROW')} - coalesce({running_total_sql(f'{n + 1} PRECEDING')}, 0) - 1"
            for n in WINDOW_DAYS
        },
        "measures": ", ".join(
            f"sum({expr}) AS {measure}" for measure, expr in MEASURES.items()
        ),
        "summed_measures": ", ".join(
            f"sum({measure}) AS {measure}" for measure in MEASURES
        ),
    }
    params["channel_days"] = render_template("channel_days")
    order_clause = (
        f"ORDER BY {_ascending_order_sql(REPORT_ORDER[name])}"
        if name in REPORT_ORDER
        else ""
    )
    return f"""
        WITH in_period AS (
            SELECT {params["contact_columns"]}, rint(revenue * 100) AS cents
            FROM {base_table}
            WHERE deployment_date BETWEEN DATE '{period.start}' AND DATE '{period.end}'
        )
        SELECT * FROM ({render_template(name)}) {order_clause}
    """


def publish_views(
    spark: SparkSession, base_table: str, end_date: date, database: str | None = None
) -> dict[str, str]:
    """Create or replace the six views for the 18 months up to ``end_date``, and return their qualified names.

    The views are not materialized, and publishing them reads no data. They are temporary unless ``database``
    is given, in which case other sessions can query them too.
    """
    qualified_names = {
        name: f"{database}.{name}" if database else name for name in VIEWS
    }
    for name, view in qualified_names.items():
        view_sql = _build_view_sql(name, base_table, Period.months_to(end_date))
        spark.sql(
            f"CREATE OR REPLACE {'' if database else 'TEMPORARY'} VIEW {view} AS {view_sql}"
        )
    return qualified_names


def compute_view_totals(spark: SparkSession, views: dict[str, str]) -> DataFrame:
    """Return the row count, deployment count and revenue of each published view, for reconciliation."""

    def aggregate_view(
        name: str, count_col: str | None, revenue_col: str | None
    ) -> DataFrame:
        return spark.table(views[name]).agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(count_col or lit(1))).alias("deployments"),
            to_money(F.sum(to_cents(revenue_col or lit(None)))).alias("total_revenue"),
        )

    return reduce(
        DataFrame.unionByName,
        [aggregate_view(name, *columns) for name, columns in VIEWS.items()],
    )


def run_sql_report(
    spark: SparkSession, base_table: str, end_date: date, database: str | None = None
) -> dict[str, DataFrame]:
    """Publish the views and return the final reports by name, each with a ``row_no`` giving its row order."""
    views = publish_views(spark, base_table, end_date, database)
    key_metrics = summary.executive_summary(
        Period.months_to(end_date).select(spark.table(base_table))
    )
    recommendations = frequency.frequency_recommendation(
        spark.table(views["optimal_frequency"])
    )
    order_window = Window.orderBy(
        *map(asc_nulls_last, REPORT_ORDER["frequency_recommendation"])
    )
    return {
        "executive_summary": key_metrics.withColumns(
            {"generated_at": current_timestamp(), "row_no": lit(1)}
        ),
        "top_campaigns": campaigns.top_campaigns(
            spark.table(views["campaign_performance"]), numbered=True
        ),
        "frequency_recommendation": recommendations.withColumn(
            "row_no", row_number().over(order_window)
        ),
    }


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the final reports from ``run_sql_report`` into a single DataFrame."""
    column_mapping = {
        "total_deployments": "deployments",
        "sample_size": "deployments",
        "overall_response_rate": "response_rate",
        "overall_conversion_rate": "conversion_rate",
    }
    dfs = [
        df.withColumnsRenamed(column_mapping).withColumn("report", lit(name))
        for name, df in reports.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    ).select(
        "report",
        "row_no",
        "campaign_name",
        "channel",
        "optimal_contacts_per_30d",
        "deployments",
        "unique_clients",
        "total_campaigns",
        "response_rate",
        "conversion_rate",
        "total_revenue",
        "avg_revenue",
    )
