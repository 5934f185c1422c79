"""PCA by randomised block power iteration, for vectors too wide to build a covariance matrix.

Each pass multiplies an oversampled block of directions by the covariance matrix without materialising it
(Halko, Martinsson and Tropp, 2011). Tasks and the driver use O(width * components) memory, and iteration stops once
the variances converge. Rows stay in their stored format, which may be far smaller than the extracted vectors.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import batched, groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit, pmod

from foldwise.functions import random_bits
from foldwise.functions.arrow import from_lists, group_indices_by_label
from foldwise.models.linear import FitError
from foldwise.models.merging import MergeFn, merge_in_order
from foldwise.operators.reduction import RANK_TOLERANCE, Projection
from foldwise.operators.scaling import MIN_STDDEV

# Extra directions as (fraction of requested components, minimum count). They help the trailing components converge.
OVERSAMPLING = (0.5, 16)
MAX_PASSES = 100
# Variances below this fraction of the largest cannot be resolved in single precision and need not converge.
NEGLIGIBLE_FRACTION = 1e-8
VECTOR_BATCH_SIZE = 256
# A shard's result is as large as a few hundred vectors, so use large shards and a small merge fan-in.
ROWS_PER_TASK = (512, 8192)
FAN_IN = 4
MAX_TASKS_PER_CORE = 2

VectorExtractor = Callable[[pa.RecordBatch], Iterable[np.ndarray]]

log = logging.getLogger(__name__)


@contextmanager
def _ordered_aggregator(
    train: DataFrame, key: str, n_rows: int, vectors_of: VectorExtractor
) -> Iterator[Callable[..., np.ndarray]]:
    """Yield a function that aggregates `summarize(state, vectors)` over all rows in an order determined only by `key`.

    Each task merges a complete subtree of shards, so the core count bounds the number of results shuffled per pass.
    """
    n_shards = max(
        min(math.ceil(n_rows / ROWS_PER_TASK[0]), FAN_IN), n_rows // ROWS_PER_TASK[1], 2
    )
    shards_per_task, max_tasks = (
        1,
        MAX_TASKS_PER_CORE * train.sparkSession.sparkContext.defaultParallelism,
    )
    while (n_tasks := math.ceil(n_shards / shards_per_task)) > max(max_tasks, FAN_IN):
        shards_per_task *= FAN_IN

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, indices in group_indices_by_label(batch["_shard"].to_numpy()):
                rows = batch.drop_columns("_shard").take(indices)
                yield pa.record_batch({"shard": [shard], "rows": [pickle.dumps(rows)]})

    sharded_df = train.withColumn(
        "_shard", pmod(random_bits(0, "shard", key), lit(n_shards))
    )
    partitioned_df = sharded_df.repartitionById(
        n_tasks, expr(f"int(_shard DIV {shards_per_task})")
    ).sortWithinPartitions("_shard", key)
    serialized_rdd = partitioned_df.mapInArrow(
        serialize_batches, "shard bigint, rows binary"
    ).rdd

    def aggregate(
        state: Any,
        summarize: Callable[[Any, np.ndarray], np.ndarray],
        merge: MergeFn = np.add,
    ) -> np.ndarray:
        broadcast_state = serialized_rdd.context.broadcast(state)

        def reduce_subtrees(
            rows: Iterable[Row], size: int = shards_per_task
        ) -> Iterator[tuple[int, np.ndarray]]:
            for index, subtree_rows in groupby(rows, key=lambda row: row.shard // size):
                if size > 1:
                    partials = (
                        result
                        for _, result in reduce_subtrees(subtree_rows, size // FAN_IN)
                    )
                else:
                    vectors = (
                        vector
                        for row in subtree_rows
                        for vector in vectors_of(pickle.loads(row.rows))
                    )
                    partials = (
                        summarize(broadcast_state.value, np.stack(batch))
                        for batch in batched(vectors, VECTOR_BATCH_SIZE)
                    )
                yield index, reduce(merge, partials)

        try:
            return merge_in_order(
                serialized_rdd.mapPartitions(reduce_subtrees), n_tasks, merge, FAN_IN
            )
        finally:
            broadcast_state.destroy()

    serialized_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield aggregate
    finally:
        serialized_rdd.unpersist()


def _compute_moments(_: None, vectors: np.ndarray) -> np.ndarray:
    """Compute the count, mean and sum of squared deviations per dimension. The sum is exactly 0 for a constant."""
    means = vectors[0] + (vectors - vectors[0]).mean(axis=0)
    return np.stack(
        [
            np.full(len(means), len(vectors)),
            means,
            np.square(vectors - means).sum(axis=0),
        ]
    )


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    delta = right[1] - left[1]
    weight = right[0] / (left[0] + right[0])
    return np.stack(
        [
            left[0] + right[0],
            left[1] + weight * delta,
            left[2] + right[2] + left[0] * weight * delta**2,
        ]
    )


def _apply_scatter_matrix(
    state: tuple[np.ndarray, ...], vectors: np.ndarray
) -> np.ndarray:
    means, stddevs, basis = state
    standardised = ((vectors - means) / stddevs).astype(np.float32)
    return standardised.T @ (standardised @ basis)


def _compute_projected_scatter(
    state: tuple[np.ndarray, ...], vectors: np.ndarray
) -> np.ndarray:
    means, stddevs, basis = state
    scores = (vectors - means) / stddevs @ basis
    return scores.T @ scores


def _run_subspace_iteration(
    apply_covariance: Callable[..., np.ndarray],
    initial_basis: np.ndarray,
    n_components: int,
    rtol: float,
) -> np.ndarray:
    """Return a basis that captures nearly all the variance of the top `n_components` principal axes.

    The Ritz values and the singular values of covariance @ basis both approach the eigenvalues from below.
    The remaining error is about twice their difference, divided by the gap between an eigenvalue and the
    smallest one in the subspace (the Kato-Temple bound). Iteration stops when it falls to `rtol` / 2.
    """
    basis = initial_basis
    for iteration in range(MAX_PASSES):
        product = apply_covariance(basis).astype(float)
        ritz_values = np.linalg.eigvalsh(basis.T @ product)[::-1][:n_components]
        q, r = np.linalg.qr(product)
        basis = q.astype(np.float32)
        singular_values = np.linalg.svdvals(r)
        leading = singular_values[:n_components]
        smallest = singular_values[-1]
        eigengap = np.maximum(leading - smallest, rtol / 2 * leading)
        if (
            iteration
            and (
                2 * (leading - ritz_values)
                <= rtol / 2 * eigengap + NEGLIGIBLE_FRACTION * leading[0]
            ).all()
        ):
            log.info("the variances have settled after %d passes", iteration + 1)
            return basis
    raise FitError(f"the variances did not settle within {rtol} in {MAX_PASSES} passes")


def approx_pca(
    train: DataFrame,
    key: str,
    vector: str | VectorExtractor,
    width: int,
    n_components: int,
    rtol: float = 0.05,
    seed: int = 42,
) -> Projection:
    """Approximate `reduction.pca`, estimating each eigenvalue to within a relative error of about `rtol`.

    `vector` is an array column name or a function that extracts vectors from a record batch. The axes are exactly
    orthonormal and the scores are uncorrelated. The result depends on the unique `key`, not on the physical data layout.
    """
    if n_components > width:
        raise ValueError(
            f"{width} dimensions have no {n_components} principal components"
        )
    if not (n_rows := train.count()):
        return Projection(
            np.zeros(width),
            np.ones(width),
            np.zeros((width, n_components)),
            np.zeros(n_components),
        )
    df, vectors_of = (
        (train, vector)
        if callable(vector)
        else (train.select(key, vector), lambda b: from_lists(b[1]))
    )
    block_size = min(
        n_components + max(int(OVERSAMPLING[0] * n_components), OVERSAMPLING[1]),
        width,
        n_rows,
    )
    initial_basis = np.random.default_rng(seed).standard_normal(
        (width, block_size), np.float32
    )
    with _ordered_aggregator(df, key, n_rows, vectors_of) as aggregate:
        _, means, sum_squares = aggregate(None, _compute_moments, _merge_moments)
        stddevs = np.where(
            sum_squares < n_rows * MIN_STDDEV**2, 1, np.sqrt(sum_squares / n_rows)
        )

        def apply_covariance(basis: np.ndarray) -> np.ndarray:
            return aggregate((means, stddevs, basis), _apply_scatter_matrix) / n_rows

        basis = _run_subspace_iteration(
            apply_covariance, initial_basis, n_components, rtol
        )
        covariance = (
            aggregate((means, stddevs, basis), _compute_projected_scatter) / n_rows
        )

    # The basis is broadcast in single precision, so re-orthonormalise it before computing the principal axes.
    inv_cholesky = np.linalg.inv(
        np.linalg.cholesky(np.matmul(basis.T, basis, dtype=float))
    )
    variances, rotation = np.linalg.eigh(inv_cholesky @ covariance @ inv_cholesky.T)
    variances = variances[::-1][:n_components]
    axes = basis @ (inv_cholesky.T @ rotation[:, ::-1][:, :n_components])
    rank_mask = variances > RANK_TOLERANCE * variances[0]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    padding = (0, n_components - len(variances))
    axes = np.pad(axes * signs * rank_mask, ((0, 0), padding))
    variances = np.pad(variances * rank_mask, padding)
    return Projection(means, stddevs, axes, variances)
