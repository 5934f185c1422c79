import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from foldwise.operators import splits
from foldwise.operators.ordering import with_position
from foldwise.plans import sampling
from tests.helpers import load, to_pandas


@settings(deadline=None, database=None)
@given(st.integers(1, 3000), st.integers(-(2**63), 2**63 - 1), st.integers(0, 10_000))
def test_permute_positions_returns_a_permutation(n_rows, seed, shuffle_no):
    assert sorted(
        splits.permute_positions(np.arange(n_rows), n_rows, seed, shuffle_no)
    ) == list(range(n_rows))


def test_permuted_positions_are_uniformly_distributed():
    positions = splits.permute_positions(
        np.full(13_000, 5), 13, seed=1, shuffle_no=np.arange(13_000)
    )
    assert np.abs(np.bincount(positions) - 1000).max() < 120


@pytest.mark.parametrize(
    ("n_rows", "share", "held"),
    [(11, 0.2, 3), (10, 0.3, 3), (0, 0.2, 0), (30_000, 0.1, 3000)],
)
def test_holdout_size_is_exact(spark, monkeypatch, n_rows, share, held):
    monkeypatch.setattr(splits, "SORTED_DRAWS", 1)
    df = spark.range(n_rows)
    assert df.where(splits.holdout_split(df, "id", share, seed=3)).count() == held


@pytest.mark.parametrize(
    ("n_rows", "consecutive", "blocks"),
    [
        (
            11,
            [0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 2],
            [0, 0, 0, 1, 1, 1, 2, 2, 2, None, None],
        ),
        (2, [0, 1], [None, None]),
    ],
)
def test_ordered_fold_sizes(spark, n_rows, consecutive, blocks):
    folds_df = with_position(spark.range(n_rows), ["id"]).select(
        "id", splits.consecutive_fold(3), splits.block_fold(3)
    )
    assert sorted(map(tuple, folds_df.collect())) == list(
        zip(range(n_rows), consecutive, blocks, strict=True)
    )


def test_training_set_includes_rows_with_null_fold(spark):
    folds_df = spark.range(3).withColumn("fold", expr("nullif(id, 2)"))
    assert sorted(
        row.id for row in splits.get_fold_training_rows(folds_df, 0).collect()
    ) == [1, 2]


def test_undersampling_single_class_keeps_no_rows(spark):
    assert (
        splits.undersample(spark.range(5).withColumn("y", lit(1)), "id", "y", seed=0)
        .where("kept")
        .count()
        == 0
    )


def test_repeated_folds_are_exactly_sized_uncorrelated_and_independent_of_partitioning(
    spark,
):
    ids_df = spark.range(2003)
    actual = to_pandas(
        splits.repeated_kfold(ids_df, "id", 10, 3, seed=42), "repeat_no", "id"
    )
    assert actual.equals(
        to_pandas(
            splits.repeated_kfold(ids_df.repartition(5), "id", 10, 3, seed=42),
            "repeat_no",
            "id",
        )
    )
    assert (
        actual.groupby(["repeat_no", "fold"]).id.transform("size") == actual.fold_size
    ).all()
    assert (actual.fold_size == np.where(actual.fold < 3, 201, 200)).all()
    folds = actual.fold.to_numpy().reshape(3, -1)
    for same_fold in (
        folds[0] == folds[1],
        folds[1] == folds[2],
        folds[0, 1:] == folds[0, :-1],
    ):
        assert 0.07 < same_fold.mean() < 0.13


def test_repeated_folds_include_all_rows(spark, rough, tmp_path):
    assert sampling.repeated_shuffled_folds(spark, rough, tmp_path).count() == 10 * len(
        load(rough, "basis_samples")
    )


def test_epoch_batches(spark, rough, tmp_path):
    batches = to_pandas(
        sampling.epoch_batches(spark, rough, tmp_path), "epoch", "line_no"
    )
    split_sizes = load(rough, "triplet_lines").split.value_counts()
    assert batches[batches.epoch == 0].place.tolist() == list(
        range(split_sizes["test"])
    )
    permutations = batches[batches.epoch > 0].place.to_numpy().reshape(8, -1)
    assert (np.sort(permutations) == np.arange(split_sizes["train"])).all()
    assert len(np.unique(permutations, axis=0)) == 8
    batch_size = np.where(batches.split == "train", 128, 256)
    assert (batches.batch_no == batches.place // batch_size).all()
    assert (
        batches.n_batches == np.ceil(batches.split.map(split_sizes) / batch_size)
    ).all()


def test_undersampled_sets_are_balanced_and_independent_of_storage_layout(
    spark, rough, restored
):
    job = sampling.undersampled_training_sets
    roles, restored_roles = (
        to_pandas(job(spark, source), "target", "pid") for source in (rough, restored)
    )
    pd.testing.assert_frame_equal(roles, restored_roles)
    n_patients = len(load(rough, "patient_labels"))
    assert roles[roles.role == "holdout"].pid.value_counts().tolist() == [
        10
    ] * math.ceil(n_patients / 10)
    for _, group in roles[roles.role != "holdout"].groupby("target"):
        assert (group.label.isna() == (group.role == "unlabelled")).all()
        minority_count = min((group.label == label).sum() for label in (0, 1))
        assert [
            ((group.label == label) & (group.role == "kept")).sum() for label in (0, 1)
        ] == [minority_count] * 2
