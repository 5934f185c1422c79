"""Chain an imputer, a scaler and a kernel classifier, fitting every stage on the chain's own training rows.

Multiple chains can be fitted together, for example one per target and fold. Each has its own means, standard
deviations and landmarks, but fitting them all takes the same number of passes over the data as fitting one.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_prepend, col, concat, expr, lit, nanvl, xxhash64

from foldwise.functions import sql
from foldwise.functions.arrow import from_lists, map_vectors, group_indices_by_label
from foldwise.models.kernel import (
    KernelModel,
    Problem,
    fit_coefficients,
    squared_distances,
)
from foldwise.models.landmarks import Accuracy, View, choose_landmarks
from foldwise.models.shards import shard_count, sharded
from foldwise.operators.batches import aggregate_batches
from foldwise.operators.columns import require_columns
from foldwise.operators.scaling import MIN_STDDEV
from foldwise.sources.model_store import storable

ROWS_PER_SHARD = (512, 4096)
# Compute kernels in chunks small enough to stay in the CPU cache between the distance and exponential steps.
ROWS_PER_CHUNK = 256

log = logging.getLogger(__name__)


def _to_double_array(columns: Sequence[str]) -> Column:
    return expr(f"cast(array({sql.column_list(columns)}) AS array<double>)")


@dataclass(frozen=True)
class ChainSpec:
    """Settings for one chain, trained unweighted on rows whose `label` is 0 or 1. Gamma defaults to 1 / n_features."""

    label: str
    cost: float = 1.0
    gamma: float | None = None
    output: str = "margin"


@storable
@dataclass(frozen=True)
class FittedChain:
    """A fitted imputer, scaler and classifier. Features with no training values have a scale of 0 and are ignored."""

    names: tuple[str, ...]
    means: np.ndarray
    scales: np.ndarray
    classifier: KernelModel | None
    output: str

    def figures(self, raw_features: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each row's standardised features and its margin (NaN if there is no classifier)."""
        points = View((), self.means, self.scales).points(raw_features)
        margins = (
            self.classifier.predict(points)
            if self.classifier
            else np.full(len(raw_features), np.nan)
        )
        return np.column_stack([np.linalg.norm(points, axis=1), margins])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the margin column: higher for class 1, and null if a class was missing from the training data."""
        require_columns(df, self.names, "the input of a fitted chain")
        margin = map_vectors(self.figures, "double", _to_double_array(self.names))[1]
        return df.withColumn(self.output, nanvl(margin, lit(None)))


def score_by_chain(
    df: DataFrame, chains: Sequence[FittedChain], chain_index: Column
) -> DataFrame:
    """Add `input_length` and `margin`, scoring each row with the chain selected by `chain_index`."""

    def score_batch(rows: np.ndarray) -> np.ndarray:
        scores = np.empty((len(rows), 2))
        for chain, row_indices in group_indices_by_label(rows[:, 0]):
            scores[row_indices] = chains[chain].figures(rows[row_indices, 1:])
        return scores

    indexed_features = array_prepend(_to_double_array(chains[0].names), chain_index)
    scored = df.withColumn(
        "_figures", map_vectors(score_batch, "double", indexed_features)
    )
    return scored.selectExpr(
        *df.columns, "_figures[0] AS input_length", "nanvl(_figures[1], NULL) AS margin"
    )


def _moments(batch: pa.RecordBatch) -> np.ndarray:
    """Compute the row count, valid count, mean and sum of squared deviations per chain and feature."""
    values, labels = map(from_lists, batch.columns)
    moments = np.zeros((4, labels.shape[1], values.shape[1]))
    for chain, label in enumerate(labels.T):
        masked = np.ma.masked_invalid(values[~np.isnan(label)])
        if len(masked):
            # Shift by an observed value so that the mean of a constant feature is exact.
            mean = masked.max(axis=0) + (masked - masked.max(axis=0)).mean(axis=0)
            moments[0, chain] = len(masked)
            moments[1:, chain] = (
                masked.count(axis=0),
                mean.filled(0),
                np.square(masked - mean).sum(axis=0).filled(0),
            )
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merged, delta = left + right, right[2] - left[2]
    right_weight = right[1] / merged[1].clip(1)
    merged[2], merged[3] = (
        left[2] + right_weight * delta,
        merged[3] + left[1] * right_weight * delta**2,
    )
    return merged


@dataclass(frozen=True)
class _SingleCandidateProblem(Problem):
    """A one-candidate problem that writes its kernel into all but the last column of `space`, a buffer of ones."""

    space: np.ndarray

    def kernels(
        self, rows: np.ndarray, candidates: np.ndarray | slice = slice(None)
    ) -> Iterator[np.ndarray]:
        kernel = self.space[: len(rows)]
        points = rows[:, : self.landmarks.shape[1]]
        for start in range(0, len(rows), ROWS_PER_CHUNK):
            distances = squared_distances(
                points[start : start + ROWS_PER_CHUNK], self.landmarks
            )
            distances *= -self.gammas[0]
            np.exp(distances, out=kernel[start : start + ROWS_PER_CHUNK, :-1])
        yield kernel


@dataclass(frozen=True)
class _ChainProblem(Problem):
    """A problem with one candidate per chain, each fitting a single model on its own view and `landmarks`."""

    views: Sequence[View]

    def landmarks_of(self, candidate: int) -> np.ndarray:
        return self.landmarks[candidate]

    def _alone(
        self, chains: Sequence[int], rows: np.ndarray
    ) -> Iterator[tuple[Problem, np.ndarray]]:
        """Yield each chain's subproblem and its rows in the expected layout, all outside the held-out fold.

        Buffers are reused across chains, because allocating new ones would cost more than the computation itself.
        """
        fields, (_, n_landmarks, n_features) = vars(self).copy(), self.landmarks.shape
        del fields["views"]
        base_problem = _SingleCandidateProblem(
            **fields, space=np.ones((len(rows), n_landmarks + 1))
        )
        features = np.ascontiguousarray(rows[:, :n_features])
        buffer = np.ones((len(rows), n_features + 2))
        for chain in chains:
            view = self.views[chain]
            row_indices = np.flatnonzero(~np.isnan(rows[:, view.label]))
            chain_rows = buffer[: len(row_indices)]
            chain_rows[:, :n_features] = replace(view, label=None).points(
                features.take(row_indices, axis=0)
            )
            chain_rows[:, n_features] = rows[row_indices, view.label]
            yield replace(
                base_problem,
                landmarks=self.landmarks[chain],
                gammas=self.gammas[[chain]],
            ), chain_rows

    def products(self, _: None, shard: int, rows: np.ndarray) -> np.ndarray:
        subproblems = self._alone(range(len(self.views)), rows)
        return np.concatenate(
            [
                problem.products(None, shard, chain_rows)
                for problem, chain_rows in subproblems
            ]
        )

    def losses(
        self, state: tuple[np.ndarray, ...], shard: int, rows: np.ndarray
    ) -> np.ndarray:
        (chains, _, coefficients, widths), zero_index, chain_losses = (
            state,
            np.zeros(1, int),
            [],
        )
        for (problem, chain_rows), coef in zip(
            self._alone(chains, rows), coefficients, strict=True
        ):
            chain_losses.append(
                problem.losses(
                    (zero_index, zero_index, coef[None], widths), shard, chain_rows
                )
            )
        return np.concatenate(chain_losses)


def _fit_classifiers(
    df: DataFrame,
    views: Sequence[View],
    costs: np.ndarray,
    row_counts: np.ndarray,
    accuracy: Accuracy,
    seed: int,
) -> list[KernelModel]:
    """Fit one classifier per view on a DataFrame with `key`, `features` and `labels` columns."""
    ((n_rows, width),) = df.selectExpr(
        "count(*)", "max(size(features) + size(labels))"
    ).collect()
    keyed_df = df.selectExpr("*", "xxhash64(labels) AS kind")
    vector = concat("features", "labels")
    with sharded(
        keyed_df,
        ["key", "kind"],
        vector,
        width,
        shard_count(n_rows, width, *ROWS_PER_SHARD),
    ) as shards:
        selected = [
            selection.points
            for selection in choose_landmarks(shards, views, accuracy, seed)
        ]
        # Pad with duplicate landmarks so all chains have the same number of weights; this does not affect the fit.
        landmarks = np.stack(
            [
                points[np.arange(max(map(len, selected))) % len(points)]
                for points in selected
            ]
        )
        gammas = np.array([view.gammas[0] for view in views])
        balanced = np.zeros(1, bool)
        half = np.full(1, 0.5)
        label_stats = row_counts.mean(keepdims=True), half, half
        problem = _ChainProblem(
            landmarks, costs, gammas, balanced, 0, *label_stats, None, views
        )
        coefficients, converged = fit_coefficients(problem, shards)
    if not converged.all():
        log.warning(
            "%d of %d chains have not converged", np.sum(~converged), len(views)
        )
    return [
        KernelModel(*args, coef[:-1], coef[-1])
        for *args, (coef,) in zip(landmarks, gammas, coefficients, strict=True)
    ]


def fit_chains(
    df: DataFrame,
    feature_cols: Sequence[str],
    specs: Sequence[ChainSpec],
    key: str | None = None,
    accuracy: Accuracy | None = None,
    seed: int = 42,
) -> list[FittedChain]:
    """Fit a mean imputer, a standard scaler and a Gaussian-kernel support-vector classifier for each spec.

    Rows are partitioned by their unique `key`, or by a hash of their features if no key is given. Pass a key to avoid
    skew when many rows are duplicates.
    """
    labels = ", ".join(
        f"IF(`{spec.label}` IN (0, 1), double(`{spec.label}`), NULL)" for spec in specs
    )
    columns = (
        col(key) if key else xxhash64(_to_double_array(feature_cols)),
        _to_double_array(feature_cols),
        expr(f"array({labels})"),
    )
    train_df = df.select(*columns).toDF("key", "features", "labels")
    # Treat the labels as extra features, so the same pass shows whether both classes are present.
    shape = (4, len(specs), len(feature_cols) + len(specs))
    combined_df = train_df.selectExpr("concat(features, labels)", "labels")
    row_counts, valid_counts, means, sum_squares = aggregate_batches(
        combined_df, shape, _moments, _merge_moments
    )
    stddevs = np.sqrt(sum_squares / row_counts.clip(1))
    feature_slice = slice(len(feature_cols))
    scales = (valid_counts > 0) / np.where(stddevs < MIN_STDDEV, 1, stddevs)

    def build_view(chain: int) -> View:
        gamma = specs[chain].gamma or 1 / max(
            np.count_nonzero(valid_counts[chain, feature_slice]), 1
        )
        # Round to single precision, because the last digits of the sums depend on the physical data layout.
        rounded = (
            stat[chain, feature_slice].astype(np.float32).astype(float)
            for stat in (means, scales)
        )
        return View([gamma], *rounded, len(feature_cols) + chain)

    trainable, classifiers = (
        np.flatnonzero(sum_squares.diagonal(len(feature_cols))).tolist(),
        {},
    )
    if trainable:
        views = list(map(build_view, trainable))
        costs = np.array([specs[chain].cost for chain in trainable])
        models = _fit_classifiers(
            train_df,
            views,
            costs,
            row_counts[trainable, 0],
            accuracy or Accuracy(),
            seed,
        )
        classifiers = dict(zip(trainable, models, strict=True))
    return [
        FittedChain(
            tuple(feature_cols),
            means[chain, feature_slice],
            scales[chain, feature_slice],
            classifiers.get(chain),
            spec.output,
        )
        for chain, spec in enumerate(specs)
    ]
