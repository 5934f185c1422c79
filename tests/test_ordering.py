import numpy as np
import pandas as pd
import pytest

from foldwise.operators import batches
from foldwise.operators.ordering import (
    BLOCK,
    restore_order,
    with_running_sums,
    with_blocks,
    with_position,
)
from tests.helpers import to_pandas, to_spark


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with half of the rows in one group, a null group and many tiny groups.

    The keys are too large to be represented exactly as doubles.
    """
    rng = np.random.default_rng(0)
    groups = (
        ["hot"] * 2000
        + [None] * 500
        + [f"g{group_id}" for group_id in rng.integers(400, size=1500)]
    )
    return pd.DataFrame(
        {
            "group": groups,
            "key": 2**62 + rng.permutation(4000),
            "amount": rng.integers(9, size=4000),
        }
    )


def test_running_sums_cross_block_boundaries(spark, skewed):
    actual = to_pandas(
        with_running_sums(to_spark(spark, skewed), ["group"], ["key"], ["amount"]),
        "key",
    )
    amounts = actual.groupby("group", dropna=False).amount
    assert (actual.amount_running == amounts.cumsum()).all()
    assert (actual.amount_total == amounts.transform("sum")).all()


def test_skewed_group_is_split_across_blocks(spark, skewed):
    blocks = to_pandas(with_blocks(to_spark(spark, skewed), ["group"], ["key"]), "key")
    assert blocks[BLOCK].value_counts().max() < len(skewed) / min(
        8, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("n_rows", [0, 1, 4000])
def test_positions_without_groups(spark, skewed, n_rows):
    df = to_spark(spark, skewed).where(f"key < {2**62 + n_rows}")
    actual = to_pandas(with_position(df, ["key"]), "key")
    assert actual.place.tolist() == list(range(n_rows))
    assert (actual.group_size == n_rows).all()


def test_restore_order_sorts_by_first_occurrence(spark):
    original_df = to_spark(
        spark, pd.DataFrame({"pid": [9, 2, 9, 5], "line": [1, 2, 3, 4]})
    )
    results_df = to_spark(spark, pd.DataFrame({"pid": [1, 2, 5, 9]}))
    assert [
        row.pid
        for row in restore_order(results_df, original_df, ["pid"], "line").collect()
    ] == [9, 2, 5, 1]


def test_large_partial_results_use_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 4)
    monkeypatch.setattr(batches, "COLLECTED_BYTES", 16)
    total = batches.aggregate_batches(
        spark.range(0, 1000, 1, 7), (1,), lambda batch: np.sum(batch[0].to_pylist())
    )
    assert total.tolist() == [499_500]
