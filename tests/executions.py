"""Helpers for capturing executed Spark plans and shuffle metrics, including those of intermediate queries."""

import re
from contextlib import contextmanager


@contextmanager
def recorded_plans(spark):
    """Disable AQE and yield a list that is populated on exit with the physical plan of each query in the block."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    plans = []
    baseline_execution_id = list_executions().last().executionId()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield plans
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    newest_first = list_executions().reverseIterator()
    while (execution := newest_first.next()).executionId() > baseline_execution_id:
        plans.append(execution.physicalPlanDescription())


def count_file_scans(plans: list[str], file_name: str) -> int:
    return sum(
        len(re.findall(rf"Location: .*/{re.escape(file_name)}", plan)) for plan in plans
    )


@contextmanager
def shuffled_rows(spark):
    """Disable auto-broadcast joins and yield a list populated on exit with each stage's shuffle write row count."""
    spark_context = spark.sparkContext._jsc.sc()
    row_counts = []

    def list_stages():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return spark_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )

    spark.range(1).collect()
    baseline_stage_id = list_stages().head().stageId()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield row_counts
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    newest_first = list_stages().iterator()
    while (stage := newest_first.next()).stageId() > baseline_stage_id:
        row_counts.append(stage.shuffleWriteRecords())
