"""Brute-force, single-machine reference implementations of the distributed operators."""

import numpy as np
import pandas as pd


def ridge(
    x: np.ndarray, y: np.ndarray, alpha: float, intercept: bool
) -> tuple[np.ndarray, float]:
    x_mean, y_mean = (
        (x.mean(axis=0), y.mean()) if intercept else (np.zeros(x.shape[1]), 0.0)
    )
    x_augmented = np.vstack([x - x_mean, np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(x_augmented, np.append(y - y_mean, np.zeros(x.shape[1])))[
        0
    ]
    return weights, y_mean - x_mean @ weights


def fold_mse(
    x: np.ndarray,
    y: np.ndarray,
    test_idx: np.ndarray,
    alpha: float,
    intercept: bool = True,
) -> float:
    weights, bias = ridge(
        np.delete(x, test_idx, axis=0), np.delete(y, test_idx), alpha, intercept
    )
    return np.mean((x[test_idx] @ weights + bias - y[test_idx]) ** 2)


def left_out_errors(x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    return np.array(
        [
            fold_mse(x, y, np.array([row]), alpha, intercept=False)
            for row in range(len(y))
        ]
    )


def elastic_net_kkt_violation(
    x, y, weights, bias: float, alpha: float, l1_ratio: float
) -> float:
    """Return the largest violation of the KKT conditions, which only the true minimizer satisfies."""
    neg_gradient = (
        x.T @ (y - x @ weights - bias) / len(y) - alpha * (1 - l1_ratio) * weights
    )
    violations = np.where(
        weights != 0,
        np.abs(neg_gradient - alpha * l1_ratio * np.sign(weights)),
        np.abs(neg_gradient) - alpha * l1_ratio,
    )
    return violations.max()


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, alpha: float, l1_ratio: float
) -> np.ndarray:
    """Fit elastic net weights without an intercept using ADMM."""
    gram_inverse = np.linalg.inv(
        x.T @ x / len(y) + (alpha * (1 - l1_ratio) + 0.05) * np.eye(x.shape[1])
    )
    xty = x.T @ y / len(y)
    sparse_weights = 0.0
    dual = 0.0
    for _ in range(5000):
        dense_weights = gram_inverse @ (xty + 0.05 * (sparse_weights - dual)) + dual
        dual = dense_weights.clip(-alpha * l1_ratio / 0.05, alpha * l1_ratio / 0.05)
        sparse_weights = dense_weights - dual
    return sparse_weights


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def r2(labels, scores) -> float:
    has_label = np.isfinite(np.asarray(labels))
    labels = np.asarray(labels)[has_label]
    scores = np.asarray(scores)[has_label]
    return 1 - np.mean((scores - labels) ** 2) / labels.var()


def find_nearest_donors(
    points: pd.DataFrame, train: pd.DataFrame, k: int
) -> list[tuple]:
    """Return (key, feature, donor_no, donor, distance, donor_value) rows from an exhaustive k-NN search."""
    results, train_values = [], train.to_numpy()
    for key, point in zip(points.index, points.to_numpy(), strict=True):
        mean_sq_diff = (
            np.ma.masked_invalid((train_values - point) ** 2)
            .mean(axis=1)
            .filled(np.nan)
        )
        ranking = np.lexsort((train.index, mean_sq_diff.round(9)))
        for col in np.flatnonzero(np.isnan(point)):
            donor_rows = ranking[
                ~np.isnan(train_values[ranking, col] + mean_sq_diff[ranking])
            ][:k]
            results += [
                (
                    key,
                    points.columns[col],
                    rank,
                    train.index[row],
                    np.sqrt(len(point) * mean_sq_diff[row]),
                    train_values[row, col],
                )
                for rank, row in enumerate(donor_rows, 1)
            ]
    return sorted(results)


def yeo_johnson(x: np.ndarray, exponent: float) -> np.ndarray:
    power = np.where(x >= 0, exponent, 2 - exponent)
    return np.sign(x) * ((1 + np.abs(x)) ** power - 1) / power


def yeo_johnson_log_likelihood(x: np.ndarray, exponent: float) -> float:
    return -np.log(yeo_johnson(x, exponent).var()) / 2 + (exponent - 1) * np.mean(
        np.sign(x) * np.log1p(np.abs(x))
    )


def resize_bilinear(image: np.ndarray, size: int) -> np.ndarray:
    def build_weights(length: int) -> np.ndarray:
        positions = np.clip(
            (np.arange(size) + 0.5) * length / size - 0.5, 0, length - 1
        )
        return np.maximum(0, 1 - np.abs(positions[:, None] - np.arange(length)))

    return np.einsum(
        "ih,hwc,jw->ijc",
        build_weights(image.shape[0]),
        image,
        build_weights(image.shape[1]),
        optimize=True,
    )


def maximize_svm_dual(kernel, targets, lower, upper, epsilon: float = 0.0) -> float:
    """Return a tight lower bound on the SVM objective by solving the dual with sequential minimal optimization."""
    weights = np.zeros(len(targets))
    gradient = np.array(targets, float)
    for _ in range(20_000):
        grad_up = np.where(
            weights < upper, gradient - epsilon * np.where(weights >= 0, 1, -1), -np.inf
        )
        grad_down = np.where(
            weights > lower, gradient - epsilon * np.where(weights > 0, 1, -1), np.inf
        )
        i, j = grad_up.argmax(), grad_down.argmin()
        if grad_up[i] - grad_down[j] < 1e-4:
            break
        max_increase = (upper[i] if weights[i] >= 0 else 0) - weights[i]
        max_decrease = weights[j] - (lower[j] if weights[j] <= 0 else 0)
        curvature = kernel[i, i] + kernel[j, j] - 2 * kernel[i, j] + 1e-12
        step = min((grad_up[i] - grad_down[j]) / curvature, max_increase, max_decrease)
        weights[[i, j]] += [step, -step]
        gradient -= step * (kernel[i] - kernel[j])
    return (
        targets @ weights
        - epsilon * np.abs(weights).sum()
        - weights @ kernel @ weights / 2
    )
