"""Exact top-k maximum inner product search over a distributed M-tree.

The root page holds a bounded sample of routing vectors. Each vector is assigned to the *cell* of its nearest
routing vector, large cells are hash-partitioned into *shards*, and each shard is stored as the pages of its own
subtree. A query first searches one shard of its nearest cell. The k-th score there is a lower bound (``floor``),
which is used with the covering radii to prune whole cells and then to search the remaining shards in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from touchtally.llm.batches import Batches, lengths_to_offsets, map_batches
from touchtally.llm.mtree import (
    MTree,
    as_matrix,
    build_pages,
    augment_to_equal_norm,
    search_radius,
    squared_norms,
)
from touchtally.scale.bounded import create_local_dataframe
from touchtally.scale.skew import salted_join
from touchtally.storage.workspace import materialize, temporary_copies

# Cap the root page size because it is sent to every task. Beyond this, cells are split into more shards instead.
MAX_CELLS = 2048
VECTORS_PER_BATCH = 1024
QUERIES_PER_BATCH = 128


@dataclass(frozen=True)
class _CellRouter:
    """Routes vectors to cells using the cells' norm-augmented routing vectors."""

    routers: np.ndarray
    top_square: float

    def _in_steps(
        self, batches: Batches, are_queries: bool
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in batches:
            for rows in pa.table(batch).to_batches(VECTORS_PER_BATCH):
                vectors = as_matrix(rows["vector"], self.routers.shape[1] - 1)
                points = augment_to_equal_norm(
                    vectors, 0 if are_queries else self.top_square
                )
                sq_norm_sums = squared_norms(points) + self.top_square
                yield rows, sq_norm_sums, np.sqrt(
                    np.maximum(sq_norm_sums[:, None] - 2 * points @ self.routers.T, 0)
                )

    def place(self, batches: Batches, are_queries: bool) -> Batches:
        """Add each vector's nearest ``cell`` and its ``distance`` to that cell's routing vector."""
        for rows, _, distances in self._in_steps(batches, are_queries):
            nearest = {
                "cell": distances.argmin(axis=1).astype(np.int32),
                "distance": distances.min(axis=1),
            }
            yield pa.record_batch(
                {"id": rows["id"], "vector": rows["vector"]} | nearest
            )

    def route(self, batches: Batches, radii: np.ndarray) -> Batches:
        """Add the ``cells`` that could contain a vector scoring at least each query's lower bound."""
        for rows, sq_norm_sums, distances in self._in_steps(batches, are_queries=True):
            in_range = (
                distances - radii
                <= search_radius(rows["floor"].to_numpy(False), sq_norm_sums)[:, None]
            )
            cells = pa.ListArray.from_arrays(
                lengths_to_offsets(in_range.sum(axis=1)),
                in_range.nonzero()[1].astype(np.int32),
            )
            yield rows.append_column("cells", cells)


@dataclass(frozen=True)
class _Index:
    """Distributed M-tree index: root router, per-cell covering radii and shard counts (``parts``), and pages."""

    root: _CellRouter
    radii: np.ndarray
    parts: Column
    pages: DataFrame


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    typed_df = rows.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast(f"array<{element_type}>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    return typed_df.filter(col("id").isNotNull() & is_finite)


def _build_router(candidates_df: DataFrame, count: int, num_cells: int) -> _CellRouter:
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    hashed_df = candidates_df.withColumn("draw", shiftrightunsigned(xxhash64("id"), 1))
    dim, max_sq_norm, min_hash = hashed_df.agg(
        F.max(size("vector")), F.max(sq_norm), F.min("draw")
    ).first()
    is_sampled = (col("draw") < 4 * num_cells / count * 2.0**63) | (
        col("draw") == min_hash
    )
    sample_df = (
        hashed_df.filter(is_sampled)
        .select("vector")
        .distinct()
        .orderBy(xxhash64("vector"))
        .limit(num_cells)
    )
    return _CellRouter(
        augment_to_equal_norm(
            as_matrix(sample_df.toArrow()["vector"], dim), max_sq_norm
        ),
        max_sq_norm,
    )


def _assign_cells(rows: DataFrame, router: _CellRouter, are_queries: bool) -> DataFrame:
    schema = f"{rows.schema.toDDL()}, cell int, distance double"
    return materialize(
        map_batches(rows, partial(router.place, are_queries=are_queries), schema)
    )


def _shard_id(part_idx: Column) -> Column:
    """Return the shard id for one partition of a row's cell. A cell's first shard has the same id as the cell."""
    return (part_idx * MAX_CELLS + col("cell")).alias("shard")


def _build_index(
    candidates_df: DataFrame, count: int, page_size: int, shard_rows: int
) -> _Index:
    parallelism = candidates_df.sparkSession.sparkContext.defaultParallelism
    num_cells = min(max(ceil(2 * count / shard_rows), 4 * parallelism), MAX_CELLS)
    router = _build_router(candidates_df, count, num_cells)
    assigned_df = _assign_cells(candidates_df, router, are_queries=False)
    radii = np.full(len(router.routers), -np.inf)
    shard_counts = np.ones(len(router.routers), np.int32)
    for cell, rows, radius in (
        assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        radii[cell], shard_counts[cell] = radius, ceil(
            rows / min(shard_rows, 2 * count / num_cells + page_size)
        )
    num_shards = get(lit(shard_counts), "cell")
    sharded_df = assigned_df.select(
        "id", "vector", _shard_id(pmod(F.hash("id", spark_partition_id()), num_shards))
    )
    schema = f"""shard int, page bigint, top_square double, ids array<bigint>,
        vectors array<{candidates_df.schema["vector"].dataType.simpleString()}>,
        children array<bigint>, radii array<double>, parent_distances array<double>"""
    pages = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: build_pages(shard, page_size), schema
    )
    return _Index(router, radii, num_shards, materialize(pages))


def _explode_range(number: Column) -> Column:
    return explode(sequence(lit(0), number - 1))


def _get_remaining_probes(queries: DataFrame, index: _Index) -> DataFrame:
    """Return one row per (query, shard) pair that has not been searched and cannot be pruned."""
    route = partial(index.root.route, radii=index.radii)
    return (
        materialize(
            map_batches(queries, route, f"{queries.schema.toDDL()}, cells array<int>")
        )
        .select(
            "id",
            "vector",
            "floor",
            col("cell").alias("searched"),
            explode("cells").alias("cell"),
        )
        .withColumn("part", _explode_range(index.parts))
        .filter(_shard_id(col("part")) != col("searched"))
        .select("id", "vector", "floor", _shard_id(col("part")))
    )


def _search(
    pages: DataFrame, visits: DataFrame, k: int, skip_own_id: bool, block_rows: int
) -> DataFrame:
    """Search each shard with the queries routed to it, using a bounded block of queries per task."""

    def search_block(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not (shard.num_rows and queries.num_rows):
            return pa.table({})
        tree = MTree(shard)
        starts = range(0, queries.num_rows, QUERIES_PER_BATCH)
        return pa.concat_tables(
            tree.search(queries.slice(start, QUERIES_PER_BATCH), k, skip_own_id)
            for start in starts
        )

    def group_by_block(rows: DataFrame, block_id: Column) -> GroupedData:
        # Searches are CPU-heavy relative to their input size, so AQE must not coalesce these partitions.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocked_df = (
            salted_join(rows, block_counts_df, ["shard"], "inner")
            .withColumn("block", block_id)
            .drop("blocks")
        )
        return blocked_df.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    block_counts_df = materialize(
        visits.groupBy("shard").agg(
            F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
        )
    )
    score_type = visits.schema["vector"].dataType.elementType.simpleString()
    cogrouped = group_by_block(pages, _explode_range(col("blocks"))).cogroup(
        group_by_block(visits, pmod(F.hash("id"), "blocks"))
    )
    return cogrouped.applyInArrow(
        search_block, f"query_id bigint, id bigint, score {score_type}"
    )


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    page_size: int = 64,
    shard_rows: int = 65_536,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, the id and ``score``.

    Ties are broken by ascending id. ``skip_own_id`` excludes candidates with the query's id. Scores are exact
    bigints if both inputs have integral element types, and doubles otherwise. ``page_size``, ``shard_rows`` and
    ``block_rows`` bound per-task memory; neither they nor the sample of at most ``MAX_CELLS`` routing vectors
    affect the result.

    Rows with a null id, a null vector, or a null or non-finite element are dropped. Shorter vectors are
    zero-padded. Duplicate candidates can occupy multiple ranks; queries are deduplicated by id, keeping the
    lexicographically greatest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or page_size < 2:
        raise ValueError("k must be at least 1 and page_size at least 2")
    spark = vectors.sparkSession
    input_types = [
        df.schema[vector_column].dataType.elementType for df in (vectors, queries)
    ]
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    candidates_df, valid_queries_df = (
        _filter_valid_vectors(df, id_column, vector_column, element_type)
        for df in (vectors, queries)
    )
    if not (count := candidates_df.count()):
        return create_local_dataframe(
            spark,
            [],
            f"query_id bigint, rank int, `{id_column}` bigint, score {element_type}",
        )
    with temporary_copies() as retain:
        index = _build_index(candidates_df, count, page_size, shard_rows)
        search = partial(
            _search, index.pages, k=k, skip_own_id=skip_own_id, block_rows=block_rows
        )
        valid_queries_df = _assign_cells(
            valid_queries_df.groupBy("id").agg(F.max("vector").alias("vector")),
            index.root,
            are_queries=True,
        )
        null_bound = lit(None).cast("double").alias("floor")
        initial_matches_df = materialize(
            search(
                valid_queries_df.select(
                    "id", "vector", null_bound, col("cell").alias("shard")
                )
            )
        )
        lower_bound = (
            when(F.count("*") == k, F.min("score")).cast("double").alias("floor")
        )
        bounded_queries_df = valid_queries_df.join(
            initial_matches_df.groupBy(col("query_id").alias("id")).agg(lower_bound),
            "id",
            "left",
        )
        matches_df = initial_matches_df.union(
            search(_get_remaining_probes(bounded_queries_df, index))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        top_k_df = matches_df.withColumn("rank", rank).filter(col("rank") <= k)
        return retain(
            top_k_df.select("query_id", "rank", col("id").alias(id_column), "score")
        )
