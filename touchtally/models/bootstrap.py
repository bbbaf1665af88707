"""Confidence intervals for the conversion rate by contact frequency, accounting for within-client correlation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from touchtally.functions.measures import roll_up_measures
from touchtally.operators.frequency import MIN_SAMPLE
from touchtally.operators.timeline import (
    FREQUENCY,
    frequency_tallies,
    filter_known_clients,
)
from touchtally.scale.sizing import sized_to_input

OUTPUT_SCHEMA = f"{FREQUENCY} bigint, deployments bigint, conversion_rate double, std_error double, ci_low double, ci_high double"


@sized_to_input
def frequency_rate_bootstrap(
    deployments: DataFrame,
    resamples: int = 1000,
    min_sample: int = MIN_SAMPLE,
    seed: int = 0,
) -> DataFrame:
    """Estimate the conversion rate per 30-day frequency with its standard error and 95% confidence interval.

    Uses a Poisson bootstrap clustered by client: each resample gives every client a Poisson(1) weight.
    Clients with equal contact and conversion counts are interchangeable, and a group of n of them has a
    Poisson(n) total weight. Spark therefore counts the clients per group, and only those few counts are
    resampled. A resample that draws none of a frequency's clients is skipped for that frequency.
    """
    group_columns = ["contacts", "conversions"]

    def bootstrap_rate(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by([(name, "ascending") for name in group_columns])
        frequency = groups[FREQUENCY][0].as_py()
        group_sizes = groups["clients"].to_numpy()
        per_client = np.column_stack(
            [groups[name].to_numpy() for name in group_columns]
        )
        contacts, conversions = group_sizes @ per_client
        totals = (
            np.random.default_rng([seed, frequency]).poisson(
                group_sizes, (resamples, len(group_sizes))
            )
            @ per_client
        )
        resampled_contacts, resampled_conversions = totals[totals[:, 0] > 0].T
        rates = resampled_conversions / resampled_contacts
        ci_low, ci_high = np.percentile(rates, [2.5, 97.5])
        stats = {
            FREQUENCY: frequency,
            "deployments": contacts,
            "conversion_rate": conversions / contacts,
        }
        return pa.Table.from_pylist(
            [
                stats
                | {"std_error": rates.std(ddof=1), "ci_low": ci_low, "ci_high": ci_high}
            ]
        )

    sample_size = F.sum(col("contacts") * col("clients")).over(
        Window.partitionBy(FREQUENCY)
    )
    return (
        roll_up_measures(
            frequency_tallies(filter_known_clients(deployments)),
            ["client_id", FREQUENCY],
        )
        .groupBy(FREQUENCY, *group_columns)
        .agg(count("*").alias("clients"))
        .withColumn("deployments", sample_size)
        .filter(col("deployments") >= min_sample)
        .groupBy(FREQUENCY)
        .applyInArrow(bootstrap_rate, OUTPUT_SCHEMA)
    )
