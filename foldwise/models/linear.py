"""Least squares, ridge, lasso and elastic net. Each takes one pass over complete rows, which are not scaled."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from foldwise.functions import sql
from foldwise.models.factor import Factor, compute_table_factor, compute_target_factors
from foldwise.operators.columns import require_columns
from foldwise.sources.model_store import storable

DIAGONAL_LOAD = 1e-13
OPTIMALITY_TOLERANCE = 1e-11
MAX_STEPS_PER_WEIGHT = 100


class FitError(ValueError):
    """The training rows do not determine the model that was asked for."""


@storable
@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    features: tuple[str, ...]
    weights: np.ndarray
    intercept: float

    @classmethod
    def of(cls, features: Sequence[str], coefficients: np.ndarray) -> LinearModel:
        """The model with the coefficients [intercept, weights]."""
        return cls(tuple(features), np.array(coefficients[1:]), float(coefficients[0]))

    def prediction(self) -> Column:
        """The model as a native expression; null for a row with a gap."""
        terms = [
            f"{sql.number(w)} * {sql.quoted(name)}"
            for name, w in zip(self.features, self.weights, strict=True)
        ]
        return expr(sql.finite(f"({' + '.join([sql.number(self.intercept), *terms])})"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `prediction`."""
        require_columns(df, self.features, "the input of a fitted linear model")
        return df.withColumn("prediction", self.prediction())


def require_rows(factor: Factor) -> Factor:
    """Fail with a clear message if any of the row sets is empty."""
    if not factor.count.all():
        raise FitError(
            "there are too few usable rows to fit on, or to give each fold one"
        )
    return factor


def _solve_l1_quadratic(
    curvature: np.ndarray, pull: np.ndarray, penalty: float, start: np.ndarray
) -> np.ndarray:
    """Minimise w'Cw / 2 - pull'w + penalty * sum|w| exactly, by an active-set search (Lee et al., 2007).

    With the signs fixed, the minimum is a linear solve. A weight that would change sign on the way
    there is dropped, and when none does, the zero weight with the steepest slope is let in.
    """
    weights, signs = start.copy(), np.sign(start)
    for _ in range(MAX_STEPS_PER_WEIGHT * (len(pull) + 1)):
        active = np.flatnonzero(signs)
        goal = np.zeros_like(weights)
        goal[active] = np.linalg.solve(
            curvature[active][:, active], pull[active] - penalty * signs[active]
        )
        crossing = np.flatnonzero(goal * signs < 0)
        if len(crossing):
            shares = weights[crossing] / (weights[crossing] - goal[crossing])
            weights += shares.min() * (goal - weights)
            weights[crossing[shares.argmin()]] = signs[crossing[shares.argmin()]] = 0
            continue
        weights = goal
        slopes = np.where(signs == 0, pull - curvature @ weights, 0)
        if np.abs(slopes).max(initial=0) <= penalty + OPTIMALITY_TOLERANCE * np.abs(
            pull
        ).max(initial=0):
            return weights
        steepest = np.abs(slopes).argmax()
        signs[steepest] = np.sign(slopes[steepest])
    raise FitError("the search for sparse weights did not converge")


def elastic_net_path(
    factor: Factor, alphas: Sequence[float], ratio: float, intercept: bool
) -> np.ndarray:
    """One row of coefficients per alpha, for MSE / 2 + alpha * (ratio * sum|w| + (1 - ratio) * sum(w^2) / 2)."""
    a, b = require_rows(factor).system(intercept)
    curvature = a.T @ a / factor.count
    pull = a.T @ b / factor.count
    curvature += np.diag(DIAGONAL_LOAD * curvature.diagonal())
    path = np.zeros((len(alphas), len(pull)))
    weights = np.zeros(len(pull))
    for at in np.argsort(alphas)[::-1]:
        ridge = alphas[at] * (1 - ratio) * np.eye(len(pull))
        path[at] = weights = _solve_l1_quadratic(
            curvature + ridge, pull, alphas[at] * ratio, weights
        )
    return factor.coefficients(path, intercept)


def fit_ols(
    df: DataFrame, features: Sequence[str], label: str, intercept: bool = True
) -> LinearModel:
    """Least squares. If several fits are equally good, the one with the weights of least norm."""
    coefficients, _ = require_rows(
        compute_table_factor(df, features, label)
    ).least_squares(intercept)
    return LinearModel.of(features, coefficients)


def fit_normal_equations(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Least squares through the origin, which must have exactly one solution."""
    factor = compute_table_factor(df, features, label)
    coefficients, unique = factor.least_squares(intercept=False)
    if not unique:
        raise FitError(
            f"the weights are not unique: the features are linearly dependent over {factor.count} rows"
        )
    return LinearModel.of(features, coefficients)


def fit_ridge(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    alpha: float,
    intercept: bool = True,
) -> LinearModel:
    """Minimise SSE + alpha * sum(w^2). The intercept is not penalised, but a constant feature is."""
    return LinearModel.of(
        features,
        require_rows(compute_table_factor(df, features, label)).ridge(
            [alpha], intercept
        )[0],
    )


def fit_elastic_net(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    alpha: float,
    ratio: float = 0.5,
    intercept: bool = True,
) -> LinearModel:
    """Minimise MSE / 2 + alpha * (ratio * sum|w| + (1 - ratio) * sum(w^2) / 2)."""
    return LinearModel.of(
        features,
        elastic_net_path(
            compute_table_factor(df, features, label), [alpha], ratio, intercept
        )[0],
    )


def fit_elastic_nets(
    df: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    alpha: float,
    ratio: float = 0.5,
) -> dict[str, tuple[LinearModel, int]]:
    """For each label that is not null throughout: `fit_elastic_net` on the rows that have it, and their number."""
    factors = compute_target_factors(df, features, labels, lit(0), 1)[:, 0]
    return {
        label: (
            LinearModel.of(features, elastic_net_path(factor, [alpha], ratio, True)[0]),
            int(factor.count),
        )
        for label, factor in zip(labels, factors, strict=True)
        if factor.count
    }


def fit_lasso(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    alpha: float,
    intercept: bool = True,
) -> LinearModel:
    """Minimise MSE / 2 + alpha * sum|w|."""
    return fit_elastic_net(df, features, label, alpha, 1.0, intercept)
