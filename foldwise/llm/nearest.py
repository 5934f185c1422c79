"""Exact top-k vector search that prunes with segment statistics at several resolutions.

Split two vectors into the same segments of l components. Given the mean m and standard deviation s of each segment,
their squared distance is at least the sum of l * ((m - m')^2 + (s - s')^2), and shorter segments give tighter bounds
(Hwang, Han and Ahn, 2012). The statistics have the same norm as the vector, so they also give an upper bound on the
inner product. A pair's exact score is computed only if it is not pruned at any resolution.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.frames import named
from foldwise.llm.texts import segment_indices
from foldwise.operators.ordering import top_n_per_group
from foldwise.runtime import materialize, parallelism

METRICS = ("inner_product", "euclidean")
# Segment length shrinks by this factor at each resolution, down to two components.
REFINEMENT_FACTOR = 4
# Limit on the average number of vector components per task, applied separately to queries and candidates.
BLOCK_VALUES = 1 << 22
# Minimum number of pairs to justify a task.
TASK_PAIRS = 1 << 20
QUERIES_PER_TILE = 256
CANDIDATES_PER_TILE = 2048
GATHER_VALUES = 1 << 16
# Below this fraction of unpruned pairs, evaluating them individually is cheaper than a matrix product.
SPARSE_DENSITY_THRESHOLD = 0.02
# Bounds are relaxed by this fraction of the squared norms, so rounding errors never prune a true neighbour.
ROUNDING_TOLERANCE = 1e-9


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations, scaled by sqrt(segment length), from coarse to fine resolution."""
    levels, length, width = [], 2, vectors.shape[1]
    while not levels or length < width:
        segments = np.pad(vectors, [(0, 0), (0, -width % length)]).reshape(
            len(vectors), -1, length
        )
        levels.append(
            math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        )
        length *= REFINEMENT_FACTOR
    return levels[::-1]


def _bounding_factors(
    queries: np.ndarray, candidates: np.ndarray, metric: str
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return query and candidate matrices per resolution, whose row inner products are lower bounds on pair costs."""
    norm_coeff = (metric == "euclidean") - ROUNDING_TOLERANCE
    cross_coeff = -2 if metric == "euclidean" else -1
    query_norms = np.column_stack(
        [norm_coeff * np.square(queries).sum(axis=1), np.ones(len(queries))]
    )
    candidate_norms = np.column_stack(
        [np.ones(len(candidates)), norm_coeff * np.square(candidates).sum(axis=1)]
    )
    return [
        (
            np.hstack([cross_coeff * query_stats, query_norms]),
            np.hstack([candidate_stats, candidate_norms]),
        )
        for query_stats, candidate_stats in zip(
            segment_statistics(queries), segment_statistics(candidates), strict=True
        )
    ]


def _costs(
    left: np.ndarray,
    right: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: str,
) -> np.ndarray:
    """Compute the squared distance or negated inner product for the selected pairs."""
    costs = np.empty(len(rows))
    batch_size = max(GATHER_VALUES // left.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        left_batch = left.take(rows[batch], axis=0)
        right_batch = right.take(columns[batch], axis=0)
        costs[batch] = (
            np.vecdot(left_batch - right_batch, left_batch - right_batch)
            if metric == "euclidean"
            else -np.vecdot(left_batch, right_batch)
        )
    return costs


def _survivors(
    factors: list[tuple[np.ndarray, np.ndarray]], limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a tile's pairs whose lower bound is within the query's cost limit at every resolution."""
    mask = np.ones((len(limits), len(factors[0][1])), bool)
    remaining_factors = list(factors)
    while (
        remaining_factors
        and np.count_nonzero(mask) > SPARSE_DENSITY_THRESHOLD * mask.size
    ):
        query_factors, candidate_factors = remaining_factors.pop(0)
        mask &= ~(query_factors @ candidate_factors.T > limits[:, None])
    rows, columns = np.divmod(np.flatnonzero(mask), mask.shape[1])
    for query_factors, candidate_factors in remaining_factors:
        within_limit = ~(
            -_costs(query_factors, candidate_factors, rows, columns, "inner_product")
            > limits[rows]
        )
        rows = rows[within_limit]
        columns = columns[within_limit]
    return rows, columns


def search_block(
    queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's k lowest costs and their candidate indices, padded with -1. Ties go to the lower index.

    `own` is the candidate index to exclude for each query. Tiles start small and grow, so cost limits tighten early.
    """
    factors = _bounding_factors(queries, candidates, metric)
    best_costs = np.full((len(queries), k), np.inf)
    best_indices = np.full((len(queries), k), -1)
    for query_start in range(0, len(queries), QUERIES_PER_TILE):
        query_slice, candidate_slice = slice(
            query_start, query_start + QUERIES_PER_TILE
        ), slice(0, k + 1)
        while candidate_slice.start < len(candidates):
            tile_factors = [
                (query_factors[query_slice], candidate_factors[candidate_slice])
                for query_factors, candidate_factors in factors
            ]
            rows, columns = _survivors(tile_factors, best_costs[query_slice, -1])
            rows = rows + query_start
            columns = columns + candidate_slice.start
            costs = _costs(queries, candidates, rows, columns, metric)
            is_better = (costs < best_costs[rows, -1]) & (columns != own[rows])
            updated_rows = np.unique(rows[is_better])
            rows = np.concatenate([np.repeat(updated_rows, k), rows[is_better]])
            costs = np.append(best_costs[updated_rows], costs[is_better])
            columns = np.append(best_indices[updated_rows], columns[is_better])
            order = np.lexsort((costs, rows))
            top_positions = order[
                np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
            ]
            best_costs[updated_rows], best_indices[updated_rows] = (
                costs[top_positions],
                columns[top_positions],
            )
            candidate_slice = slice(
                candidate_slice.stop,
                candidate_slice.stop + min(candidate_slice.stop, CANDIDATES_PER_TILE),
            )
    return best_costs, best_indices


def _pad_vectors(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    matrix = np.zeros((len(lists), width))
    matrix.flat[
        segment_indices(np.arange(len(lists)) * width, lists.value_lengths().to_numpy())
    ] = lists.flatten().to_numpy()
    return matrix


def _prepare_vectors(
    df: DataFrame, key: str, vector: str
) -> tuple[DataFrame, int, int]:
    """Materialize one valid vector per key, and return the DataFrame, row count and maximum vector length."""
    vectors = df.select(
        named(key).cast("long").alias("id"), named(vector).alias("vector")
    )
    valid_vectors = vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    deduplicated = materialize(
        valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    return (
        deduplicated,
        *deduplicated.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first(),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    metric: str = "inner_product",
    exclude_own: bool = True,
) -> DataFrame:
    """Return each query's top k candidates, or all if there are fewer, as (query_id, rank, neighbour_id, score).

    `score` is the inner product, highest first, or the Euclidean distance, lowest first. Ties go to the smaller key,
    and `exclude_own` excludes the candidate with the same key as the query. Rows with a null key, a null vector, or a
    null or non-finite component are dropped. Duplicate keys are deduplicated by keeping the smallest vector. Shorter
    vectors are zero-padded, so a single very long vector makes all the others equally expensive. Other columns are
    ignored, and empty input on either side gives an empty result.

    Both sides are hash-partitioned by key into blocks of bounded size, so duplicate vectors do not cause skew.
    Block pairs are assigned to tasks round-robin, and each emits up to k rows per query.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    query_vectors, n_queries, query_width = _prepare_vectors(queries, key, vector)
    candidate_vectors, n_candidates, width = _prepare_vectors(candidates, key, vector)
    width = max(width, query_width)

    # A few large candidate blocks give the tightest cost limits, so parallelism comes from splitting the queries.
    n_candidate_blocks = max(math.ceil(n_candidates * width / BLOCK_VALUES), 1)
    n_tasks = min(
        parallelism(queries.sparkSession), n_queries * n_candidates // TASK_PAIRS
    )
    n_query_blocks = max(
        math.ceil(n_queries * max(width, k) / BLOCK_VALUES),
        n_tasks // n_candidate_blocks,
        1,
    )
    n_tiles = n_query_blocks * n_candidate_blocks

    def replicate_to_tiles(
        df: DataFrame, first_tile_sql: str, count: int, step: int
    ) -> DataFrame:
        tiles_sql = f"explode(sequence(int({first_tile_sql}), int({first_tile_sql} + {(count - 1) * step}), {step})) AS tile"
        return df.selectExpr("id", "vector", tiles_sql).repartitionById(
            min(n_tiles, 4 * max(n_tasks, 1)), "tile"
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("id")
        query_ids = query_table["id"].to_numpy()
        candidate_ids = candidate_table["id"].to_numpy()
        costs = np.empty((0, k))
        best_indices = np.empty((0, k), int)
        if len(query_ids) and len(candidate_ids):
            excluded_indices = np.where(
                np.isin(query_ids, candidate_ids) & exclude_own,
                np.searchsorted(candidate_ids, query_ids),
                -1,
            )
            costs, best_indices = search_block(
                _pad_vectors(query_table["vector"], width),
                _pad_vectors(candidate_table["vector"], width),
                excluded_indices,
                k,
                metric,
            )
        is_match = best_indices >= 0
        matched_query_ids = query_ids[is_match.nonzero()[0]]
        return pa.table(
            {
                "query_id": matched_query_ids,
                "neighbour_id": candidate_ids[best_indices[is_match]],
                "cost": costs[is_match],
            }
        )

    query_tiles = replicate_to_tiles(
        query_vectors,
        f"pmod(xxhash64(id), {n_query_blocks}) * {n_candidate_blocks}",
        n_candidate_blocks,
        1,
    )
    candidate_tiles = replicate_to_tiles(
        candidate_vectors,
        f"pmod(xxhash64(id), {n_candidate_blocks})",
        n_query_blocks,
        n_candidate_blocks,
    )
    cogrouped = query_tiles.groupBy("tile").cogroup(candidate_tiles.groupBy("tile"))
    tile_results = cogrouped.applyInArrow(
        search_tile, "query_id long, neighbour_id long, cost double"
    )
    ranked = top_n_per_group(
        tile_results, ["query_id"], ["cost", "neighbour_id"], k, "rank"
    )
    score_sql = "sqrt(cost)" if metric == "euclidean" else "0 - cost"
    return ranked.selectExpr(
        "query_id", "rank", "neighbour_id", f"{score_sql} AS score"
    )
