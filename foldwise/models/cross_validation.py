"""Cross-validation and regularisation tuning for linear models.

The data is aggregated once into one factor per fold. All fits and test errors are computed from these
factors, so the number of scans does not grow with the number of folds, penalties or repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from foldwise.functions.arrow import as_matrix
from foldwise.models.factor import (
    Factor,
    compute_group_factors,
    compute_grouped_factors,
    merge_factors,
)
from foldwise.models.linear import LinearModel, elastic_net_path, require_rows
from foldwise.operators.splits import permute_positions
from foldwise.runtime import parallelism

REPEATS_PER_TASK = 1000
PATH_DECADES = 3


@dataclass(frozen=True)
class TuningResult:
    """The result of a grid search: each candidate's penalty and score, and the best model refitted on all rows."""

    model: LinearModel
    alphas: np.ndarray
    ratios: np.ndarray
    scores: np.ndarray
    winner: int

    @property
    def alpha(self) -> float:
        return float(self.alphas[self.winner])

    @property
    def ratio(self) -> float:
        return float(self.ratios[self.winner])

    @property
    def score(self) -> float:
        return float(self.scores[self.winner])


def fold_factors(
    folds_df: DataFrame, features: Sequence[str], label: str, k: int
) -> tuple[Factor, Factor]:
    """Return the training and test factors for each `fold`. Rows with a null fold are always used for training."""
    factors = compute_grouped_factors(
        folds_df, features, label, coalesce("fold", lit(k)), k + 1
    )
    return factors.complements()[:k], factors[:k]


def ridge_cv_rmse(
    train: Factor, test: Factor, alphas: Sequence[float], intercept: bool = True
) -> np.ndarray:
    """Return the RMSE per fold and alpha, or NaN for an empty fold. Alpha 0 is ordinary least squares."""
    return np.sqrt(test.mse(train.ridge(alphas, intercept)))


def assign_folds(batch: pa.RecordBatch, k: int, seed: int, repeat: int) -> np.ndarray:
    """Assign each row to a fold by its position for the given repeat, matching `splits.repeated_kfold`."""
    return (
        permute_positions(
            batch["place"].to_numpy(), batch["group_size"][0].as_py(), seed, repeat
        )
        % k
    )


def repeated_fold_factors(
    batch: pa.RecordBatch, k: int, seed: int, repeats: Sequence[int]
) -> np.ndarray:
    """Compute the factors per repeat and fold for a batch of (place, group_size, features, label) rows."""
    rows = as_matrix(batch.columns[2:])
    return np.stack(
        [
            compute_group_factors(rows, assign_folds(batch, k, seed, repeat), k)
            for repeat in repeats
        ]
    )


def repeated_cv_rmse(
    indexed_df: DataFrame,
    features: Sequence[str],
    label: str,
    alphas: Sequence[float],
    k: int,
    repeats: int,
    seed: int,
    intercept: bool = True,
) -> DataFrame:
    """Run repeated k-fold cross-validation, returning `n_rows` and mean `rmse` per `repeat_no` and 1-based `alpha_no`.

    The input comes from `with_position` and is never duplicated per repeat. Each task emits partial factors per
    repeat, and the fits are distributed across the cluster by repeat. `rmse` is null with fewer than k rows.
    """
    if repeats < 1:
        raise ValueError("at least one repeat is needed")
    df = indexed_df.select("place", "group_size", *features, label)
    shape = (k, len(features) + 2, len(features) + 2)

    def compute_partial_factors(repeat_ids: range) -> DataFrame:
        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            factors = (
                repeated_fold_factors(batch, k, seed, repeat_ids) for batch in batches
            )
            merged = reduce(merge_factors, factors, next(factors, None))
            if merged is not None:
                yield pa.record_batch(
                    {
                        "repeat_no": list(repeat_ids),
                        "folds": [folds.tobytes() for folds in merged],
                    }
                )

        return df.mapInArrow(aggregate_partition, "repeat_no bigint, folds binary")

    def score_repeat(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            np.frombuffer(part.as_buffer()).reshape(shape)
            for batch in batches
            for part in batch["folds"]
        )
        folds = Factor(reduce(merge_factors, parts))
        errors = ridge_cv_rmse(folds.complements(), folds, alphas, intercept).mean(
            axis=0
        )
        yield pa.record_batch(
            {
                "repeat_no": pa.repeat(key[0], len(errors)),
                "alpha_no": np.arange(1, len(errors) + 1, dtype=np.int32),
                "n_rows": np.full(len(errors), folds.count.sum()),
                "rmse": pa.array(errors, from_pandas=True),
            }
        )

    chunks = (
        range(repeats)[start : start + REPEATS_PER_TASK]
        for start in range(0, repeats, REPEATS_PER_TASK)
    )
    partials = reduce(DataFrame.union, map(compute_partial_factors, chunks))
    by_repeat = partials.repartition(
        min(parallelism(df.sparkSession), repeats), "repeat_no"
    ).groupBy("repeat_no")
    return by_repeat.applyInArrow(
        score_repeat, "repeat_no bigint, alpha_no int, n_rows bigint, rmse double"
    )


def _merge_train_test(train: Factor, test: Factor) -> Factor:
    return Factor(merge_factors(train.r[0], test.r[0]))


def tune_ridge(
    folds_df: DataFrame,
    features: Sequence[str],
    label: str,
    alphas: np.ndarray,
    k: int,
    intercept: bool = False,
) -> TuningResult:
    """Select the ridge alpha with the highest mean R-squared across folds. Ties go to the first alpha."""
    train, test = fold_factors(folds_df, features, label, k)
    scores = require_rows(test).r2(train.ridge(alphas, intercept)).mean(axis=0)
    best_index = int(scores.argmax())
    model = LinearModel.of(
        features,
        _merge_train_test(train, test).ridge([alphas[best_index]], intercept)[0],
    )
    return TuningResult(
        model, np.asarray(alphas), np.zeros(len(alphas)), scores, best_index
    )


def _tune_paths(
    train: Factor,
    test: Factor,
    features: Sequence[str],
    paths: dict[float, np.ndarray],
    intercept: bool,
) -> TuningResult:
    require_rows(test)
    errors = [
        test.mse(
            np.stack(
                [elastic_net_path(fold, alphas, ratio, intercept) for fold in train]
            )
        ).mean(axis=0)
        for ratio, alphas in paths.items()
    ]
    scores = np.concatenate(errors)
    alphas = np.concatenate(list(paths.values()))
    ratios = np.concatenate(
        [np.full(len(path), ratio) for ratio, path in paths.items()]
    )
    best_index = int(scores.argmin())
    (coef,) = elastic_net_path(
        _merge_train_test(train, test),
        [alphas[best_index]],
        ratios[best_index],
        intercept,
    )
    return TuningResult(
        LinearModel.of(features, coef), alphas, ratios, scores, best_index
    )


def tune_lasso(
    folds_df: DataFrame,
    features: Sequence[str],
    label: str,
    alphas: np.ndarray,
    k: int,
    intercept: bool = False,
) -> TuningResult:
    """Select the lasso alpha with the lowest mean MSE across folds."""
    return _tune_paths(
        *fold_factors(folds_df, features, label, k),
        features,
        {1.0: np.asarray(alphas)},
        intercept,
    )


def tune_elastic_net(
    folds_df: DataFrame,
    features: Sequence[str],
    label: str,
    ratios: Sequence[float],
    n_alphas: int,
    k: int,
    intercept: bool = False,
) -> TuningResult:
    """Select the alpha and L1 ratio with the lowest mean MSE across folds, as in `tune_lasso`.

    Each ratio's regularisation path spans three orders of magnitude below the alpha that zeroes all weights.
    """
    train, test = fold_factors(folds_df, features, label, k)
    full_factor = require_rows(_merge_train_test(train, test))
    a, b = full_factor.system(intercept)
    max_gradient = np.abs(a.T @ b).max() / full_factor.count
    paths = {
        ratio: max_gradient / ratio * np.logspace(0, -PATH_DECADES, n_alphas)
        for ratio in ratios
    }
    return _tune_paths(train, test, features, paths, intercept)
