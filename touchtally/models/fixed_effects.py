"""Estimate the effect of contact frequency on response, controlling for client and campaign fixed effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    struct,
)

from touchtally.functions.measures import roll_up_measures
from touchtally.models.matrices import solve_normal_equations
from touchtally.operators.timeline import (
    FREQUENCY,
    frequency_tallies,
    filter_known_clients,
)
from touchtally.scale.bounded import create_local_dataframe
from touchtally.scale.sizing import small_tasks
from touchtally.scale.vocabulary import Vocabulary
from touchtally.storage.workspace import materialize, temporary_copies


def _build_client_cells(contacts: DataFrame, top_level: int) -> DataFrame:
    """Aggregate each client's contacts and responses by level and campaign, indexing campaigns after levels."""
    level = least(FREQUENCY, lit(top_level)).cast("int").alias("level")
    campaign_index = (col("number") + top_level + 1).alias("campaign")
    cells = roll_up_measures(
        frequency_tallies(contacts, by=["number"]), ["client_id", level, campaign_index]
    )
    return cells.groupBy("client_id").agg(
        collect_list(struct("level", "campaign", "contacts", "responses")).alias(
            "cells"
        ),
        F.sum("contacts").alias("contacts"),
        F.sum("responses").alias("responses"),
    )


def _build_normal_equations(cells: DataFrame, client_cells: DataFrame) -> DataFrame:
    """Build the normal equation terms for all contacts, plus negative terms that demean by client."""
    contact_terms = cells.select(
        array("level", "campaign").alias("indices"),
        array_repeat(lit(1), 2).alias("values"),
        col("contacts").alias("weight"),
        col("responses").alias("target"),
    )
    demeaning_terms = client_cells.select(
        concat("cells.level", "cells.campaign"),
        concat("cells.contacts", "cells.contacts"),
        -1 / col("contacts"),
        -col("responses") / col("contacts"),
    )
    return contact_terms.union(demeaning_terms)


@temporary_copies()
def frequency_effect_adjusted(deployments: DataFrame, top_level: int = 5) -> DataFrame:
    """Return each frequency level's raw and adjusted response rate difference from the lowest level.

    The model has one effect per client, campaign and level, with frequency capped at ``top_level``.
    By the Frisch-Waugh-Lovell theorem, demeaning by client removes the client effects exactly,
    leaving one coefficient per level and one per campaign.
    """
    contacts = filter_known_clients(deployments)
    campaign_vocab = Vocabulary(contacts, "campaign_id", commonest_first=True)
    with small_tasks(contacts):
        client_cells = materialize(
            _build_client_cells(campaign_vocab.encode(contacts), top_level)
        )
    sum_exprs = [F.sum(name).alias(name) for name in ("contacts", "responses")]
    cells = materialize(
        client_cells.select(inline("cells"))
        .groupBy("level", "campaign")
        .agg(*sum_exprs)
    )
    effects = solve_normal_equations(
        _build_normal_equations(cells, client_cells),
        top_level + 1 + len(campaign_vocab),
        lambda block: (block["weight"], block["target"]),
        tolerance=1e-10,
    )

    level_totals = sorted(cells.groupBy("level").agg(*sum_exprs).collect())
    result_rows = [
        (
            level,
            count,
            responses / count - base.responses / base.contacts,
            effects[level] - effects[base.level],
        )
        for base in level_totals[:1]
        for level, count, responses in level_totals[1:]
    ]
    schema = "frequency_level int, deployments bigint, raw_difference double, adjusted_effect double"
    return create_local_dataframe(deployments.sparkSession, result_rows, schema)
