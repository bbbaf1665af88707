"""Paged M-tree index (Ciaccia, Patella and Zezula, 1997) with best-first search over one shard of vectors.

An M-tree requires a metric, so every indexed vector is augmented with one coordinate that raises its norm to the
maximum norm M. A query q, augmented with 0, then lies at distance sqrt(|q|^2 + M^2 - 2 q.x) from x, so the nearest
neighbours are exactly the vectors with the highest inner product.
"""

from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchtally.llm.batches import lengths_to_offsets, group_starts, concat_ranges

# Pruning bounds are relaxed by this fraction of the vector norm, which far exceeds any rounding error.
DISTANCE_TOLERANCE = 1e-6


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def augment_to_equal_norm(vectors: np.ndarray, max_sq_norm: float) -> np.ndarray:
    """Append a coordinate to each vector so that its squared norm equals ``max_sq_norm``."""
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(max_sq_norm - squared_norms(vectors), 0))]
    )


def search_radius(scores: np.ndarray, sq_norm_sums: np.ndarray) -> np.ndarray:
    """Convert minimum scores to search radii (unbounded for NaN), given |q|^2 + M^2 as ``sq_norm_sums``."""
    radius = np.sqrt(
        np.maximum(sq_norm_sums - 2.0 * scores, 0)
    ) + DISTANCE_TOLERANCE * np.sqrt(sq_norm_sums)
    return np.nan_to_num(radius, nan=np.finfo(float).max)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_norms(points - centre))


def _subtree_order(points: np.ndarray, page_size: int) -> np.ndarray:
    """Return an ordering that keeps each subtree contiguous, using balanced splits between two distant pivots."""
    if len(points) <= page_size:
        return np.arange(len(points))
    subtree_size = page_size
    while subtree_size * page_size < len(points):
        subtree_size *= page_size
    pivot_a = points[_distances(points, points[0]).argmax()]
    pivot_b = points[_distances(points, pivot_a).argmax()]
    splits = np.split(
        np.argsort(points @ (pivot_b - pivot_a)),
        [ceil(len(points) / subtree_size) // 2 * subtree_size],
    )
    return np.concatenate(
        [split[_subtree_order(points[split], page_size)] for split in splits]
    )


def build_pages(shard: pa.Table, page_size: int) -> pa.Table:
    """Bulk-load the M-tree of one shard, leaves first and the root last.

    Each page entry holds a vector and its distance to the page's routing vector. An internal entry also
    references a child page and stores the covering radius of that subtree.
    """
    vectors = as_matrix(shard["vector"])
    sq_norms = squared_norms(vectors)
    points = augment_to_equal_norm(vectors, sq_norms.max())
    order = _subtree_order(points, page_size)
    pages, subtree_size = [], page_size
    entries = [(member, -1, 0.0) for member in order.tolist()]
    while not pages or len(entries) > 1:
        parents = []
        for page_idx in range(ceil(len(entries) / page_size)):
            members, children, radii = map(
                list, zip(*entries[page_idx * page_size : (page_idx + 1) * page_size])
            )
            subtree_points = points[
                order[page_idx * subtree_size : (page_idx + 1) * subtree_size]
            ]
            routing_idx = members[
                _distances(points[members], subtree_points.mean(axis=0)).argmin()
            ]
            parents.append(
                (
                    routing_idx,
                    len(pages),
                    _distances(subtree_points, points[routing_idx]).max(),
                )
            )
            pages.append(
                (
                    members,
                    children,
                    radii,
                    _distances(points[members], points[routing_idx]),
                )
            )
        entries = parents
        subtree_size = subtree_size * page_size
    members, children, radii, parent_distances = zip(*pages, strict=True)
    offsets = lengths_to_offsets([len(page) for page in members])
    entry_rows = shard.take(np.concatenate(members))
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(pages)),
            "page": np.arange(len(pages)),
            "top_square": np.full(len(pages), sq_norms.max()),
            "ids": pa.ListArray.from_arrays(offsets, entry_rows["id"].combine_chunks()),
            "vectors": pa.ListArray.from_arrays(
                offsets, entry_rows["vector"].combine_chunks()
            ),
            "children": pa.array(children),
            "radii": pa.array(radii),
            "parent_distances": pa.array(parent_distances),
        }
    )


class MTree:
    """One shard's M-tree pages as flat arrays. ``computed`` counts the inner products evaluated by searches."""

    def __init__(self, pages: pa.Table) -> None:
        pages = pages.sort_by("page")
        self.sizes = pc.list_value_length(pages["ids"]).to_numpy()
        self.starts = lengths_to_offsets(self.sizes)
        self.top_square = pages["top_square"][0].as_py()
        self.vectors = as_matrix(pc.list_flatten(pages["vectors"]))
        self.ids, self.children, self.radii, self.parent_distances = (
            pc.list_flatten(pages[name]).to_numpy()
            for name in ("ids", "children", "radii", "parent_distances")
        )
        self.computed = 0
        self._converted = cache(self.vectors.astype)

    def _in_fastest_exact_type(
        self, queries: np.ndarray, max_sum: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Cast integer queries and the indexed vectors to the fastest dtype that keeps inner products exact.

        Floats multiply faster than integers and are exact as long as every sum fits in the mantissa.
        """
        if queries.dtype.kind == "f":
            return queries, self.vectors
        for dtype, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
            if max_sum < 2**bits:
                return queries.astype(dtype), self._converted(dtype)
        raise OverflowError(
            "these inner products may exceed 64 bits; pass the vectors as doubles"
        )

    def search(self, queries: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
        """Return each query's top-k vectors, pruning those below its ``floor``, a score already found elsewhere.

        Each query has its own priority queue, and all active queries visit their nearest page in each iteration.
        """
        query_ids = queries["id"].to_numpy()
        vectors = as_matrix(queries["vector"], self.vectors.shape[1])
        sq_norms = squared_norms(vectors)
        query_matrix, index_matrix = self._in_fastest_exact_type(
            vectors, np.sqrt(sq_norms.max() * self.top_square)
        )
        sq_norm_sums = sq_norms + self.top_square
        queue = np.full((len(vectors), len(self.sizes)), np.inf)
        routing_distances = np.full(queue.shape, np.nan)
        queue[:, -1] = 0
        radius = search_radius(queries["floor"].to_numpy(), sq_norm_sums)
        active = np.arange(len(vectors))
        top_k = [active[:0], active[:0], np.zeros(0, vectors.dtype)]
        while True:
            page = queue[active].argmin(axis=1)
            in_range = queue[active, page] <= radius[active]
            active, page = active[in_range], page[in_range]
            if not len(active):
                return pa.table(
                    {"query_id": query_ids[top_k[0]], "id": top_k[1], "score": top_k[2]}
                )
            queue[active, page] = np.inf
            sizes = self.sizes[page]
            query = np.repeat(active, sizes)
            entry = np.repeat(self.starts[page], sizes) + concat_ranges(sizes)
            # Prune by the triangle inequality on the stored routing distances before computing any inner products.
            lower_bound = np.abs(
                np.repeat(routing_distances[active, page], sizes)
                - self.parent_distances[entry]
            )
            is_candidate = ~(lower_bound - self.radii[entry] > radius[query])
            query = query[is_candidate]
            entry = entry[is_candidate]
            self.computed += len(entry)
            scores = np.einsum(
                "ij,ij->i",
                query_matrix.take(query, axis=0),
                index_matrix.take(entry, axis=0),
            ).astype(vectors.dtype)
            distances = np.sqrt(np.maximum(sq_norm_sums[query] - 2.0 * scores, 0))
            child = self.children[entry]
            is_internal = child >= 0
            queue[query[is_internal], child[is_internal]] = (
                distances[is_internal] - self.radii[entry[is_internal]]
            )
            routing_distances[query[is_internal], child[is_internal]] = distances[
                is_internal
            ]
            is_match = (
                ~is_internal
                & (distances <= radius[query])
                & ~(skip_own_id & (self.ids[entry] == query_ids[query]))
            )
            if is_match.any():
                top_k, ranks = _merge_top_k(
                    top_k,
                    [query[is_match], self.ids[entry[is_match]], scores[is_match]],
                    k,
                )
                filled_queries, _, kth_scores = (
                    column[ranks == k - 1] for column in top_k
                )
                radius[filled_queries] = search_radius(
                    kth_scores, sq_norm_sums[filled_queries]
                )


def _merge_top_k(
    current: list[np.ndarray], candidates: list[np.ndarray], k: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Merge two sets of (query, id, score) columns and return each query's top-k rows with zero-based ranks."""
    query, ids, scores = (
        np.concatenate(pair) for pair in zip(current, candidates, strict=True)
    )
    order = np.lexsort([ids, -scores, query])
    ranks = concat_ranges(np.diff(group_starts(query[order]), append=len(order)))
    order = order[ranks < k]
    return [query[order], ids[order], scores[order]], ranks[ranks < k]
