"""Behavioural clustering of clients, as a data-driven alternative to the rule-based segments."""

from datetime import date
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from touchtally.functions.exact import to_money_or_zero
from touchtally.operators.engagement import aggregate_by_client
from touchtally.operators.timeline import filter_known_clients
from touchtally.scale.sharing import cached, run_concurrently
from touchtally.storage.files import write_json
from touchtally.storage.workspace import materialize

MODEL_FILE = "clusters.json"

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
SEEDS = (1, 2, 3)


def _behaviour_features(as_of: date) -> dict[str, Column]:
    return {
        "log_contacts": log1p("contacts"),
        "response_share": col("responses") / col("contacts"),
        "conversion_share": col("conversions") / col("contacts"),
        "log_revenue": log1p(greatest(to_money_or_zero("cents"), lit(0.0))),
        "days_idle": datediff(lit(as_of), "last_contact_date"),
    }


def _compute_scaling_stats(
    clients: DataFrame, features: list[str]
) -> dict[str, dict[str, float]]:
    stats = [
        struct(avg(f).alias("mean"), stddev_pop(f).alias("deviation")).alias(f)
        for f in features
    ]
    return clients.agg(*stats).first().asDict(recursive=True)


def _standardise(name: str, mean: float | None, deviation: float | None) -> Column:
    return (col(name) - mean) / deviation if deviation else lit(0.0)


def _fit_centroids(
    clients: DataFrame, scaled_features: list[Column], num_clusters: int
) -> list[list[float]]:
    """Return the centroids of the lowest-cost fit, sorted so their order does not depend on initialisation."""
    spark = clients.sparkSession
    # Initial centroids are sampled by row position, so partition and sort by client id for determinism.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_clients = clients.repartition(
        num_partitions, "client_id"
    ).sortWithinPartitions("client_id")
    with cached(
        sorted_clients.select(
            array_to_vector(array(*scaled_features)).alias("features")
        )
    ) as vectors:
        vectors.count()
        fit_tasks = [
            partial(
                KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit, vectors
            )
            for seed in SEEDS
        ]
        best_model = min(
            run_concurrently(spark, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
    return sorted(np.round(best_model.clusterCenters(), 9).tolist())


def _nearest_centroid(
    scaled_features: list[Column], centroids: list[list[float]]
) -> Column:
    distances = [
        sum((x - c) * (x - c) for x, c in zip(scaled_features, centroid, strict=True))
        for centroid in centroids
    ]
    distance_array = array(*distances)
    return (array_position(distance_array, array_min(distance_array)) - 1).cast("int")


def client_clusters(
    deployments: DataFrame, as_of: date, model_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Assign each client to a k-means cluster by volume, response, conversion, revenue and recency.

    The scaling statistics and each cluster's size and centroid are saved in ``model_dir``.
    """
    features = _behaviour_features(as_of)
    client_features = aggregate_by_client(
        filter_known_clients(deployments)
    ).withColumns(features)
    clients = materialize(
        client_features.select(
            "client_id", col("contacts").alias("total_contacts"), *features
        )
    )
    scaling = _compute_scaling_stats(clients, list(features))
    scaled_features = [_standardise(name, **stats) for name, stats in scaling.items()]
    has_variance = any(stats["deviation"] for stats in scaling.values())
    centroids = (
        _fit_centroids(clients, scaled_features, num_clusters)
        if has_variance
        else [[0.0] * len(scaled_features)]
    )

    assignments = clients.select(
        "client_id",
        "total_contacts",
        _nearest_centroid(scaled_features, centroids).alias("cluster_id"),
    )
    cluster_sizes = dict(assignments.groupBy("cluster_id").count().collect())
    profiles = [
        {
            "cluster_id": cluster_id,
            "clients": cluster_sizes.get(cluster_id, 0),
            "centre": dict(zip(features, centroid)),
        }
        for cluster_id, centroid in enumerate(centroids)
    ]
    write_json(
        deployments.sparkSession,
        f"{model_dir}/{MODEL_FILE}",
        {"scaling": scaling, "clusters": profiles},
    )
    return assignments
