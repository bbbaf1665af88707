"""Distributed linear algebra on DataFrames with one short sparse vector per row, using NumPy in Spark tasks.

Each vector is stored in the ``indices`` and ``values`` array columns; values at duplicate indices are summed.
The full matrix is never materialized, so the dimension is limited only by the size of a dense vector.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtally.scale.shipping import ship_package

ROWS_PER_BLOCK = 2_048

# Number of leading unknowns solved directly in each iteration. Affects the iteration count, not the solution.
DIRECT_UNKNOWNS = 384


@dataclass(frozen=True)
class SparseBlock:
    """A block of sparse vectors in COO format: ``values`` at rows ``owners`` and columns ``indices``."""

    rows: pa.RecordBatch
    owners: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy()

    def dot(self, dense_vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with ``dense_vector``."""
        return np.bincount(
            self.owners, self.values * dense_vector[self.indices], self.rows.num_rows
        )

    def combine(self, weights: np.ndarray, size: int) -> np.ndarray:
        """Return the weighted sum of the vectors."""
        return np.bincount(self.indices, self.values * weights[self.owners], size)

    def head(self, size: int) -> np.ndarray:
        """Return the first ``size`` components of each vector as a dense matrix."""
        in_range = self.indices < size
        flat_indices = self.owners[in_range] * size + self.indices[in_range]
        return np.bincount(
            flat_indices, self.values[in_range], self.rows.num_rows * size
        ).reshape(-1, size)


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[SparseBlock]:
    """Split a partition's Arrow batches into sparse blocks of at most ``ROWS_PER_BLOCK`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
            rows = batch.slice(start, ROWS_PER_BLOCK)
            row_ids = np.repeat(
                np.arange(rows.num_rows), rows["indices"].value_lengths()
            )
            yield SparseBlock(
                rows,
                row_ids,
                rows["indices"].flatten().to_numpy(),
                rows["values"].flatten().to_numpy(),
            )


def sum_over_blocks(
    vectors: DataFrame, size: int, block_fn: Callable[[SparseBlock], np.ndarray]
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks into an array of length ``size``. Each task emits its non-zero sums once."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(block_fn, blocks(batches)), np.zeros(size))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    ship_package(vectors.sparkSession)
    partial_sums = vectors.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["value"].to_numpy(), size)


def solve_normal_equations(
    vectors: DataFrame,
    size: int,
    terms_fn: Callable[[SparseBlock], tuple[np.ndarray, np.ndarray]],
    tolerance: float,
    ridge: np.ndarray | float = 0.0,
    offset: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Solve (ridge + sum of w v v') x = offset + sum of t v, where ``terms_fn`` returns w and t for each vector v.

    Uses preconditioned conjugate gradient, with one pass over the vectors per iteration. Index the unknowns
    by descending frequency for fast convergence, since the preconditioner inverts the leading block.
    If the system is singular, one of its solutions is returned.
    """
    n_direct, ridge = min(size, DIRECT_UNKNOWNS), np.broadcast_to(ridge, size)

    def compute_setup(block: SparseBlock) -> np.ndarray:
        weights, targets = terms_fn(block)
        leading_cols = block.head(n_direct)
        squares = block.values**2.0 * np.maximum(weights, 0)[block.owners]
        gram = (leading_cols.T * weights) @ leading_cols
        return np.concatenate(
            [
                block.combine(targets, size),
                np.bincount(block.indices, squares, size),
                gram.ravel(),
            ]
        )

    def matvec(x: np.ndarray) -> np.ndarray:
        product = sum_over_blocks(
            vectors,
            size,
            lambda block: block.combine(terms_fn(block)[0] * block.dot(x), size),
        )
        return product + ridge * x

    residual, diag, gram = np.split(
        sum_over_blocks(vectors, 2 * size + n_direct**2, compute_setup),
        [size, 2 * size],
    )
    scale = 1 / np.sqrt(np.where(diag + ridge > 0, diag + ridge, 1))
    scaled_gram = (
        gram.reshape(n_direct, n_direct) + np.diag(ridge[:n_direct])
    ) * np.outer(scale[:n_direct], scale[:n_direct])
    eigenvalues, eigenvectors = np.linalg.eigh(scaled_gram)
    pseudoinverse = (
        eigenvectors / np.where(eigenvalues > 1e-11, eigenvalues, np.inf)
    ) @ eigenvectors.T

    def precondition(x: np.ndarray) -> np.ndarray:
        return scale * np.concatenate(
            [pseudoinverse @ (scale * x)[:n_direct], (scale * x)[n_direct:]]
        )

    solution = np.zeros(size)
    residual = residual + offset
    direction = precondition(residual)
    error = residual @ direction
    error_threshold = max(error * tolerance**2, 1e-24)
    while error > error_threshold:
        product = matvec(direction)
        if (curvature := direction @ product) <= 0:
            break
        solution = solution + error / curvature * direction
        residual = residual - error / curvature * product
        preconditioned_residual = precondition(residual)
        previous_error = error
        error = residual @ preconditioned_residual
        direction = preconditioned_residual + error / previous_error * direction
    return solution
