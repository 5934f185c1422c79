"""A class-balanced linear SVM classifier, with scores based on distance to the decision boundary.

Newton's method on a smoothed hinge loss needs about ten passes, whereas first-order methods need hundreds.
The smoothing width is reduced until the duality gap of the unsmoothed objective is within tolerance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from foldwise.functions import sigmoid
from foldwise.models.linear import FitError, LinearModel
from foldwise.models.shards import Shards, shard_count, sharded
from foldwise.operators.splits import class_balance

ROWS_PER_SHARD = (2048, 262_144)
STEP_SIZES = 0.5 ** np.arange(24)
INITIAL_SMOOTHING_WIDTH = 0.5
WIDTH_REDUCTION_FACTOR = 4
DUALITY_GAP_TOLERANCE = 0.004
MAX_STEPS = 200


def _smoothed_hinge(
    violation: np.ndarray, smoothing_width: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return max(0, violation), smoothed within `smoothing_width` of zero, and its derivative."""
    slope = np.clip(violation / (2 * smoothing_width) + 0.5, 0, 1)
    return slope * (violation + smoothing_width * (1 - slope)), slope


def _get_signed_rows_and_costs(
    rows: np.ndarray, class_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert [label, x] rows to sign * [1, x] and look up each row's class cost."""
    label = rows[:, 0].astype(int)
    return (
        np.column_stack([np.ones(len(rows)), rows[:, 1:]]) * (2 * label[:, None] - 1),
        class_costs[label],
    )


def _compute_loss_derivatives(state: tuple, shard: int, rows: np.ndarray) -> np.ndarray:
    """Return a shard's loss, duality gap contribution, gradient and flattened Hessian as one vector."""
    coefficients, smoothing_width, class_costs = state
    signed, cost = _get_signed_rows_and_costs(rows, class_costs)
    violation = 1 - signed @ coefficients
    loss, slope = _smoothed_hinge(violation, smoothing_width)
    is_quadratic = np.abs(violation) < smoothing_width
    hessian = (
        (signed[is_quadratic].T * cost[is_quadratic])
        @ signed[is_quadratic]
        / (2 * smoothing_width)
    )
    return np.concatenate(
        [
            [cost @ loss, cost @ (violation.clip(0) - slope * violation)],
            -(cost * slope) @ signed,
            *hessian,
        ]
    )


def _compute_losses(state: tuple, shard: int, rows: np.ndarray) -> np.ndarray:
    candidates, smoothing_width, class_costs = state
    signed, cost = _get_signed_rows_and_costs(rows, class_costs)
    return cost @ _smoothed_hinge(1 - signed @ candidates.T, smoothing_width)[0]


def _minimize(shards: Shards, class_costs: np.ndarray) -> np.ndarray:
    size = shards.width
    coefficients = np.zeros(size)
    smoothing_width = INITIAL_SMOOTHING_WIDTH
    penalised = np.arange(size) > 0
    for _ in range(MAX_STEPS):
        sums = shards.aggregate(
            (coefficients, smoothing_width, class_costs), _compute_loss_derivatives
        )
        objective = sums[0] + coefficients**2 @ penalised / 2
        duality_gap = sums[1]
        gradient = sums[2 : 2 + size] + coefficients * penalised
        step = -np.linalg.solve(
            sums[2 + size :].reshape(size, size) + np.eye(size), gradient
        )
        if -gradient @ step > DUALITY_GAP_TOLERANCE**2 * objective:
            candidates = coefficients + STEP_SIZES[:, None] * step
            objectives = (
                shards.aggregate(
                    (candidates, smoothing_width, class_costs), _compute_losses
                )
                + candidates**2 @ penalised / 2
            )
            coefficients = candidates[objectives.argmin()]
        elif duality_gap > DUALITY_GAP_TOLERANCE * objective:
            smoothing_width /= WIDTH_REDUCTION_FACTOR
        else:
            return coefficients
    raise FitError("the search for a linear boundary did not converge")


def fit_linear_svm(
    df: DataFrame, key: str, features: Sequence[str], cost: float = 1.0
) -> LinearModel | None:
    """Minimise |w|^2 / 2 + cost * class-balanced hinge loss for a 0/1 `label`. Return None if a class is absent."""
    ((n_positive, n_negative, *_),) = class_balance(df, "label").collect()
    if not (n_positive and n_negative):
        return None
    n_rows = n_positive + n_negative
    width = len(features) + 1
    n_shards = shard_count(n_rows, width, *ROWS_PER_SHARD)
    with sharded(df, [key], array("label", *features), width, n_shards) as shards:
        return LinearModel.of(
            features,
            _minimize(shards, cost * n_rows / 2 / np.array([n_negative, n_positive])),
        )


def with_margin_scores(df: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add `margin`, the signed `distance` to the decision boundary, and its sigmoid `score`.

    All three columns are null if `model` is None or its weights are all zero.
    """
    weight_norm = math.hypot(*model.weights) if model else 0.0
    margins_df = df.withColumn(
        "margin", model.prediction() if weight_norm else lit(None).cast("double")
    )
    distances_df = margins_df.withColumn(
        "distance", col("margin") / (weight_norm or 1.0)
    )
    return distances_df.withColumn("score", sigmoid(col("distance")))
