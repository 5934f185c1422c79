import numpy as np
import pytest
from pyspark import TaskContext

from foldwise.llm import nearest
from foldwise.llm.jobs import embedding_neighbours
from foldwise.llm.jobs_sql import EMBEDDING_NEIGHBOURS
from foldwise.runtime import create_local_df
from tests.helpers import assert_same_table, run_sql
from tests.llm.corpus import add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def compute_pairwise_distances(
    queries: np.ndarray, candidates: np.ndarray, metric: str
) -> np.ndarray:
    return (
        np.square(queries[:, None] - candidates).sum(axis=2)
        if metric == "euclidean"
        else -queries @ candidates.T
    )


def test_embedding_neighbours_matches_sql(spark, small):
    assert_same_table(
        embedding_neighbours(spark, str(small)).toArrow(),
        run_sql(EMBEDDING_NEIGHBOURS, small),
    )


def test_finer_resolutions_give_tighter_lower_bounds():
    vectors = np.random.default_rng(0).normal(size=(60, 45))
    bounds = [
        compute_pairwise_distances(level, level, "euclidean")
        for level in [*nearest.segment_statistics(vectors), vectors]
    ]
    assert len(bounds) == 4 and (np.diff(bounds, axis=0) > -1e-9).all()


@pytest.mark.parametrize("metric", nearest.METRICS)
def test_search_is_exact_and_prunes_most_candidates_for_smooth_vectors(
    metric, monkeypatch
):
    vectors = np.random.default_rng(1).normal(size=(6000, 64)).cumsum(axis=1)
    unpruned_pairs = []
    original_filter = nearest._survivors
    monkeypatch.setattr(
        nearest,
        "_survivors",
        lambda *args: unpruned_pairs.append(original_filter(*args))
        or unpruned_pairs[-1],
    )
    _, top_indices = nearest.search_block(
        vectors[:40], vectors, np.full(40, -1), 5, metric
    )
    np.testing.assert_array_equal(
        top_indices,
        compute_pairwise_distances(vectors[:40], vectors, metric).argsort(axis=1)[
            :, :5
        ],
    )
    assert sum(len(rows) for rows, _ in unpruned_pairs) < 0.03 * 40 * 6000


@pytest.mark.parametrize("metric", nearest.METRICS)
def test_breaks_ties_by_smallest_id_across_blocks(spark, metric, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VALUES", 300)
    vectors = np.random.default_rng(2).integers(-2, 3, size=(300, 5)).astype(float)
    vectors[::3] = vectors[0]
    df = create_local_df(spark, SCHEMA, enumerate(vectors.tolist()))
    actual = sorted(
        nearest.top_k(df.filter("vec_id < 100"), df, 7, metric=metric).collect()
    )
    distances = compute_pairwise_distances(vectors[:100], vectors, metric)
    np.fill_diagonal(distances, np.inf)
    assert [row.neighbour_id for row in actual] == distances.argsort(
        axis=1, kind="stable"
    )[:, :7].ravel().tolist()


def test_every_task_gets_a_pair_of_blocks(spark, monkeypatch):
    def score_by_partition_id(queries, candidates, self_indices, k, metric):
        return np.full(
            (len(queries), k), -float(TaskContext.get().partitionId())
        ), np.zeros((len(queries), k), int)

    monkeypatch.setattr(nearest, "search_block", score_by_partition_id)
    monkeypatch.setattr(nearest, "parallelism", lambda session: 12)
    monkeypatch.setattr(nearest, "TASK_PAIRS", 1)
    df = spark.range(300).selectExpr("id AS vec_id", "array(1D) AS embedding")
    assert {row.score for row in nearest.top_k(df, df, 1).collect()} == set(range(12))


def test_handles_invalid_rows_duplicate_ids_and_empty_input(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (2, [8.0]), (3, [])]
    df = add_conflicting_columns(
        create_local_df(spark, SCHEMA, valid_rows + invalid_rows), "score"
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert sorted(nearest.top_k(df, df, 20).collect()) == expected
    assert (
        nearest.top_k(df, df.limit(0), 3).collect()
        == nearest.top_k(df.limit(0), df, 3).collect()
        == []
    )
