"""QR factors of regression data, used to fit linear models and compute their errors.

For the augmented matrix M = [1, x, y], the QR factor R satisfies |R v| = |M v| for every v. Its size does
not depend on the row count, and factors of two datasets are merged by stacking and refactorising them
(Demmel et al., 2012). Unlike a Gram matrix, it does not square the condition number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from foldwise.functions.arrow import as_matrix, group_indices_by_label
from foldwise.operators.batches import aggregate_batches

RANK_TOLERANCE = 1e-11


def merge_factors(*factors: np.ndarray) -> np.ndarray:
    """Merge the QR factors of disjoint datasets into the factor of their union."""
    return np.linalg.qr(np.concatenate(factors, axis=-2), mode="r")


def compute_group_factors(
    rows: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """Compute one QR factor per group from a batch of [x, y] rows."""
    size = rows.shape[1] + 1
    factors = np.zeros((n_groups, size, size))
    for group, indices in group_indices_by_label(groups):
        factor = np.linalg.qr(
            np.column_stack([np.ones(len(indices)), rows[indices]]), mode="r"
        )
        factors[group, : len(factor)] = factor
    return factors


@dataclass(frozen=True)
class Factor:
    """The QR factor of one dataset, or a batch of factors stacked along the leading axes.

    Coefficients are always [intercept, weights], with an intercept of 0 when none is fitted.
    """

    r: np.ndarray

    @classmethod
    def of_moments(
        cls, n_rows: int, means: np.ndarray, covariance: np.ndarray
    ) -> Factor:
        """Build a factor from the count, means and population covariance of [x, y] rows."""
        scales = np.sqrt(covariance.diagonal())
        divisors = np.where(scales > 0, scales, 1)
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(divisors, divisors)
        )
        centred = np.sqrt(eigenvalues.clip(0))[:, None] * eigenvectors.T * scales
        return cls(
            merge_factors(np.append(1, means)[None], np.pad(centred, ((0, 0), (1, 0))))
            * np.sqrt(n_rows)
        )

    def __getitem__(self, index) -> Factor:
        return Factor(self.r[index])

    @property
    def count(self) -> np.ndarray:
        """The row count, recovered as the squared norm of the intercept column."""
        return np.rint(self.r[..., 0, 0] ** 2).astype(np.int64)

    @property
    def label_variation(self) -> np.ndarray:
        """The total sum of squares (SST) of y; exactly 0 if y is constant up to rounding error."""
        squares = self.r[..., -1] ** 2
        sst = squares[..., 1:].sum(axis=-1)
        return np.where(sst > RANK_TOLERANCE**2 * squares[..., 0], sst, 0.0)

    def total(self) -> Factor:
        """Merge the factors along the last batch axis."""
        return Factor(merge_factors(*np.moveaxis(self.r, -3, 0)))

    def complements(self) -> Factor:
        """For each fold along the last batch axis, return the merged factor of all other folds."""
        folds = list(np.moveaxis(self.r, -3, 0))
        prefixes, suffixes = ([np.zeros_like(folds[0])] for _ in range(2))
        for prefix_fold, suffix_fold in zip(folds[:-1], folds[:0:-1], strict=True):
            prefixes.append(merge_factors(prefixes[-1], prefix_fold))
            suffixes.append(merge_factors(suffixes[-1], suffix_fold))
        return Factor(
            merge_factors(
                np.stack(prefixes, axis=-3), np.stack(suffixes[::-1], axis=-3)
            )
        )

    def system(self, intercept: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return a reduced system (A, b) with the same SSE as the full data. Dropping the first row centres it."""
        rows = self.r[..., 1:, :] if intercept else self.r
        return rows[..., 1:-1], rows[..., -1]

    def coefficients(self, weights: np.ndarray, intercept: bool) -> np.ndarray:
        """Prepend the optimal intercept to each row of `weights`, or 0 if `intercept` is False."""
        r0 = self.r[..., :1, :]
        bias = (r0[..., -1] - (r0[..., 1:-1] * weights).sum(axis=-1)) / np.where(
            r0[..., 0] == 0, 1, r0[..., 0]
        )
        return np.concatenate(
            [bias[..., None] if intercept else np.zeros_like(bias[..., None]), weights],
            axis=-1,
        )

    def squared_errors(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the sum of squared errors (SSE) on this dataset for each row of `coefficients`."""
        return (
            (self.r[..., :-1] @ coefficients.swapaxes(-1, -2) - self.r[..., -1:]) ** 2
        ).sum(axis=-2)

    def mse(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the mean squared error for each row of `coefficients`, or NaN if the dataset is empty."""
        return (
            self.squared_errors(coefficients)
            / np.where(self.count > 0, self.count, np.nan)[..., None]
        )

    def r2(self, coefficients: np.ndarray) -> np.ndarray:
        """Return R^2 = 1 - SSE / SST for each row of `coefficients`, or NaN if y is constant."""
        sst = self.label_variation
        return (
            1
            - self.squared_errors(coefficients)
            / np.where(sst > 0, sst, np.nan)[..., None]
        )

    def ridge(self, alphas: Sequence[float], intercept: bool) -> np.ndarray:
        """Return the coefficients that minimise SSE + alpha * |weights|^2, one row per alpha."""
        penalties = np.asarray(alphas, float)[:, None]
        ols_coefficients = (
            0.0 if penalties.all() else self.least_squares(intercept)[0][..., None, :]
        )
        if not penalties.any():
            return ols_coefficients.repeat(len(penalties), axis=-2)
        a, b = self.system(intercept)
        u, s, vt = np.linalg.svd(a, full_matrices=False)
        shrunk = (
            s[..., None, :]
            * (b[..., None, :] @ u)
            / np.where(penalties > 0, s[..., None, :] ** 2 + penalties, 1)
        )
        return np.where(
            penalties > 0, self.coefficients(shrunk @ vt, intercept), ols_coefficients
        )

    def least_squares(self, intercept: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the least-squares coefficients with minimum-norm weights, and whether the solution is unique.

        Features are normalised before the rank is determined, so the rank does not depend on their units.
        """
        a, b = self.system(intercept)
        scales = np.linalg.norm(self.r[..., 1:-1], axis=-2, keepdims=True)
        scales = np.where(scales > 0, scales, 1)
        u, s, vt = np.linalg.svd(a / scales, full_matrices=False)
        rank_mask = s > RANK_TOLERANCE
        directions = vt / scales
        weights = (
            (b[..., None, :] @ u)
            * (rank_mask / np.where(rank_mask, s, 1))[..., None, :]
        ) @ directions
        if not rank_mask.all():
            null_space = directions * ~rank_mask[..., None]
            weights = weights - weights @ np.linalg.pinv(null_space) @ null_space
        return self.coefficients(weights, intercept)[..., 0, :], rank_mask.all(axis=-1)


def compute_target_factors(
    df: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    group: Column | str,
    n_groups: int,
) -> Factor:
    """Compute a QR factor per label and group (0 to n_groups - 1) in one pass, without shuffling the rows.

    Features must have no missing values. Each row contributes only to the factors of its non-null labels.
    """

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        x, ys = np.split(as_matrix(batch.columns[1:]), [len(features)], axis=1)
        groups, factors = batch[0].to_numpy(), []
        for y in ys.T:
            has_label = ~np.isnan(y)
            factors.append(
                compute_group_factors(
                    np.column_stack([x, y])[has_label], groups[has_label], n_groups
                )
            )
        return np.stack(factors)

    shape = (len(labels), n_groups, len(features) + 2, len(features) + 2)
    return Factor(
        aggregate_batches(
            df.select(group, *features, *labels), shape, summarize_batch, merge_factors
        )
    )


def compute_grouped_factors(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    group: Column | str,
    n_groups: int,
) -> Factor:
    """Compute one QR factor per group for a single label."""
    return compute_target_factors(df, features, [label], group, n_groups)[0]


def compute_table_factor(df: DataFrame, features: Sequence[str], label: str) -> Factor:
    """Compute the QR factor of the entire DataFrame."""
    return compute_grouped_factors(df, features, label, lit(0), 1)[0]


def compute_gram_matrices(
    df: DataFrame, variables: Sequence[str], group: Column | str, n_groups: int
) -> np.ndarray:
    """Compute the Gram matrix of [1, variables] per group, for tools that do not accept a QR factor."""

    def summarize_batch(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.column_stack([np.ones(len(batch)), as_matrix(batch.columns[1:])])
        gram_matrices = np.zeros(shape)
        for group_id, indices in group_indices_by_label(batch[0].to_numpy()):
            gram_matrices[group_id] = rows[indices].T @ rows[indices]
        return gram_matrices

    shape = (n_groups, len(variables) + 1, len(variables) + 1)
    return aggregate_batches(df.select(group, *variables), shape, summarize_batch)
