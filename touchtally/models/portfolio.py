"""Select a small set of campaigns that covers the most responders (greedy maximum coverage)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    desc,
    explode,
    sort_array,
)

from touchtally.scale.bounded import create_local_dataframe
from touchtally.storage.workspace import materialize, temporary_copies

OUTPUT_SCHEMA = "pick int, campaign_id string, added_responders bigint, covered_responders bigint, coverage_pct double"


@temporary_copies()
def campaign_portfolio(deployments: DataFrame, size: int = 10) -> DataFrame:
    """Select up to ``size`` campaigns, each time choosing the one that adds the most uncovered responders.

    The top individual campaigns often share responders. Greedy selection achieves at least 63% of the
    optimal coverage. Clients are grouped by the set of campaigns they responded to, and each selection
    takes one pass over the group counts. Ties are broken by the lowest campaign ID.
    """
    uncovered_groups = materialize(
        deployments.filter(col("response_flag") == 1)
        .dropna(subset=["client_id", "campaign_id"])
        .groupBy("client_id")
        .agg(sort_array(collect_set("campaign_id")).alias("campaigns"))
        .groupBy("campaigns")
        .agg(count("*").alias("clients"))
    )
    (total_responders,) = uncovered_groups.agg(F.sum("clients")).first()
    selected, n_covered = [], 0
    while len(selected) < size and n_covered < (total_responders or 0):
        campaign_id, n_added = (
            uncovered_groups.select(
                explode("campaigns").alias("campaign_id"), "clients"
            )
            .groupBy("campaign_id")
            .agg(F.sum("clients").alias("added"))
            .orderBy(desc("added"), "campaign_id")
            .first()
        )
        n_covered += n_added
        selected.append(
            (
                len(selected) + 1,
                campaign_id,
                n_added,
                n_covered,
                100 * n_covered / total_responders,
            )
        )
        uncovered_groups = uncovered_groups.filter(
            ~array_contains("campaigns", campaign_id)
        )
    return create_local_dataframe(deployments.sparkSession, selected, OUTPUT_SCHEMA)
