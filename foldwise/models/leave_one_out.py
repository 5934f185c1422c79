"""Leave-one-out (LOO) errors for ridge regression with no intercept, computed without refitting.

A row with residual e has the LOO residual e / (1 - leverage). The first pass computes the QR factor,
and the second sums the squared LOO residuals for all penalties at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.polynomial.chebyshev import chebpts1, chebvander
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from foldwise.functions.arrow import as_matrix, map_vectors
from foldwise.models.cross_validation import (
    TuningResult,
    repeated_fold_factors,
    assign_folds,
)
from foldwise.models.factor import Factor, merge_factors, compute_table_factor
from foldwise.models.linear import LinearModel, require_rows
from foldwise.operators.batches import aggregate_batches

INTERPOLATION_ERROR = 1e-19


def _build_alpha_interpolation(alphas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the penalties to evaluate and the matrix that interpolates their errors to all `alphas`.

    As a function of ln(alpha), the error is analytic within pi of the real axis. Chebyshev interpolation
    therefore reaches machine precision with a few dozen nodes, regardless of how many alphas lie between them.
    """
    if alphas.min() <= 0:
        raise ValueError("leave-one-out penalties must be positive")
    log_alphas = np.log(alphas)
    midpoint = (log_alphas.max() + log_alphas.min()) / 2
    radius = np.ptp(log_alphas) / 2
    degree = (
        math.ceil(-math.log(INTERPOLATION_ERROR) / math.asinh(math.pi / radius))
        if radius
        else len(alphas)
    )
    if degree >= len(alphas):
        return alphas, np.eye(len(alphas))
    nodes = chebpts1(degree + 1)
    # The polynomials are orthogonal over these nodes, so no linear solve is needed. This also avoids OpenBLAS's
    # threaded LU, which can deadlock in a process that has forked to start the JVM.
    vander = chebvander(nodes, degree)
    interp_matrix = (
        vander
        / np.square(vander).sum(axis=0)
        @ chebvander((log_alphas - midpoint) / radius, degree).T
    )
    return np.exp(midpoint + radius * nodes), interp_matrix


def _interpolate_errors(
    node_errors: np.ndarray, interp_matrix: np.ndarray
) -> np.ndarray:
    mean_error = node_errors.mean(axis=-1, keepdims=True)
    return mean_error + (node_errors - mean_error) @ interp_matrix


@dataclass(frozen=True)
class Spectrum:
    """A training set in its SVD basis, where ridge shrinks each component independently."""

    directions: np.ndarray
    energies: np.ndarray
    pulls: np.ndarray

    @classmethod
    def of(cls, factor: Factor) -> Spectrum:
        a, b = factor.system(intercept=False)
        u, s, vt = np.linalg.svd(a, full_matrices=False)
        return cls(vt.T, s**2, s * (b @ u))

    def left_out_errors(self, rows: np.ndarray, alphas: Sequence[float]) -> np.ndarray:
        """Return the squared LOO error for each training row [x, y] and each alpha."""
        rotated = rows[:, :-1] @ self.directions
        inverse_eigenvalues = 1 / (self.energies[:, None] + alphas)
        residuals = rows[:, -1:] - rotated @ (self.pulls[:, None] * inverse_eigenvalues)
        residuals /= 1 - rotated**2 @ inverse_eigenvalues
        return np.square(residuals, out=residuals)


def compute_loo_curve(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    factor: Factor,
    alphas: np.ndarray,
) -> np.ndarray:
    """Compute the LOO mean squared error for each alpha. `factor` must be the QR factor of `df`."""
    spectrum = Spectrum.of(require_rows(factor))
    nodes, interp_matrix = _build_alpha_interpolation(np.asarray(alphas))

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        return spectrum.left_out_errors(as_matrix(batch.columns), nodes).sum(axis=0)

    return (
        _interpolate_errors(
            aggregate_batches(
                df.select(*features, label), nodes.shape, summarize_batch
            ),
            interp_matrix,
        )
        / factor.count
    )


def loo_squared_error(
    features: Sequence[str], label: str, factor: Factor, alpha: float
) -> Column:
    """Return a column with each training row's squared error under a model fitted on all other rows."""
    spectrum = Spectrum.of(factor)
    return map_vectors(
        lambda rows: spectrum.left_out_errors(rows, [alpha]),
        "double",
        array(*features, label),
    )[0]


def tune_ridge_loo(
    df: DataFrame, features: Sequence[str], label: str, alphas: np.ndarray
) -> tuple[TuningResult, Column]:
    """Select the alpha with the lowest LOO error. Return the tuning result and `loo_squared_error` at that alpha."""
    factor = compute_table_factor(df, features, label)
    errors = compute_loo_curve(df, features, label, factor, alphas)
    best_index = int(errors.argmin())
    model = LinearModel.of(
        features, factor.ridge([alphas[best_index]], intercept=False)[0]
    )
    result = TuningResult(
        model, np.asarray(alphas), np.zeros(len(alphas)), errors, best_index
    )
    return result, loo_squared_error(features, label, factor, result.alpha)


def nested_cv_rmse(
    indexed_df: DataFrame,
    features: Sequence[str],
    label: str,
    alphas: np.ndarray,
    k: int,
    repeats: int,
    seed: int,
) -> list[tuple[int, int, int, float, float]]:
    """Return (repeat, fold, test row count, selected alpha, test RMSE) for each repeat and outer fold.

    `indexed_df` must come from `with_position`. Alpha is selected by LOO error on each outer fold's
    training set. The first pass computes all QR factors, and the second runs all inner searches.
    """
    df = indexed_df.select("place", "group_size", *features, label)
    shape = (repeats, k, len(features) + 2, len(features) + 2)
    factors = aggregate_batches(
        df,
        shape,
        lambda batch: repeated_fold_factors(batch, k, seed, range(repeats)),
        merge_factors,
    )
    test_factors = require_rows(Factor(factors))
    train_factors = test_factors.complements()
    spectra = {
        split: Spectrum.of(train_factors[split]) for split in np.ndindex(repeats, k)
    }
    nodes, interp_matrix = _build_alpha_interpolation(np.asarray(alphas))

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        values = as_matrix(batch.columns[2:])
        sse = np.zeros((repeats, k, len(nodes)))
        folds = [assign_folds(batch, k, seed, repeat) for repeat in range(repeats)]
        for (repeat, fold), spectrum in spectra.items():
            sse[repeat, fold] = spectrum.left_out_errors(
                values[folds[repeat] != fold], nodes
            ).sum(axis=0)
        return sse

    best_indices = _interpolate_errors(
        aggregate_batches(df, (repeats, k, len(nodes)), summarize_batch), interp_matrix
    ).argmin(axis=-1)
    results = []
    for split in np.ndindex(repeats, k):
        alpha = float(alphas[best_indices[split]])
        (mse,) = test_factors[split].mse(
            train_factors[split].ridge([alpha], intercept=False)
        )
        results.append((*split, int(test_factors[split].count), alpha, math.sqrt(mse)))
    return results
