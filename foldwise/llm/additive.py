"""A generalised additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Each term is a lookup table over the bins of one or two features. Boosting cycles through the terms and adds a
shallow tree to each table, so the trees themselves are never stored and scoring takes one addition per term.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 64
PAIR_BINS = 16
LEARNING_RATE = 0.1
# Added to each leaf's Hessian sum to prevent large updates in leaves with few rows.
LEAF_L2_PENALTY = 2.0
# One in this many rows is held out. Boosting stops after EARLY_STOPPING_PATIENCE cycles with no gain above MIN_GAIN.
VALIDATION_STRIDE = 7
EARLY_STOPPING_PATIENCE = 5
MIN_GAIN = 1e-5

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: an intercept, bin edges per feature, and a log-odds table per feature or feature pair."""

    intercept: float
    edges: tuple[np.ndarray, ...]
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        bins = _bin_features(features, self.edges)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.take(_cell_indices(bins, term))
        return _sigmoid(logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T, strict=True)
    ]


def _term_shape(term: Term) -> tuple[int, int]:
    return (BINS, 1) if len(term) == 1 else (PAIR_BINS, PAIR_BINS)


def _cell_indices(bins: Sequence[np.ndarray], term: Term) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    first, second = (bins[feature] // (BINS // PAIR_BINS) for feature in term)
    return first * PAIR_BINS + second


def _histogram(
    cells: np.ndarray, term: Term, labels: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Sum the residuals and log-loss Hessians in each cell."""
    predicted, (height, width) = _sigmoid(logits), _term_shape(term)
    stats = (labels - predicted, predicted * (1 - predicted))
    return np.reshape(
        [np.bincount(cells, stat, height * width) for stat in stats], (2, height, width)
    )


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + LEAF_L2_PENALTY)


def _fit_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return its Newton step for each cell."""
    totals = histogram.sum(axis=(1, 2))
    left_sums = histogram.sum(axis=2).cumsum(axis=1)[:, :-1]
    gains = (
        _leaf_gain(left_sums)
        + _leaf_gain(totals[:, None] - left_sums)
        - _leaf_gain(totals)
    )
    if depth == 0 or gains.max(initial=0) <= 0:
        return np.full(histogram.shape[1:], totals[0] / (totals[1] + LEAF_L2_PENALTY))
    return np.concatenate(
        [
            _fit_tree(child, depth - 1)
            for child in np.split(histogram, [gains.argmax() + 1], axis=1)
        ]
    )


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the four-leaf gain of each split on the first feature, using each child's best split on the second."""
    prefix_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    children = (prefix_sums[:, :-1], prefix_sums[:, -1:] - prefix_sums[:, :-1])
    return sum(
        (_leaf_gain(child) + _leaf_gain(child[:, :, -1:] - child)).max(axis=1)
        for child in children
    )


def _fit_pair_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits on one feature, then the other. A greedy tree would miss a pure interaction."""
    gains = [_split_gains(histogram), _split_gains(histogram.mT)]
    transposed = int(gains[1].max() > gains[0].max())
    children = np.split(
        histogram.mT if transposed else histogram,
        [gains[transposed].argmax() + 1],
        axis=1,
    )
    steps = np.concatenate([_fit_tree(child.mT, 1).T for child in children])
    return steps.T if transposed else steps


def _boost(
    terms: Sequence[Term],
    bins: Sequence[np.ndarray],
    labels: np.ndarray,
    logits: np.ndarray,
    max_cycles: int,
) -> tuple[dict[Term, np.ndarray], np.ndarray]:
    """Run cyclic boosting and return the tables and logits from the cycle with the lowest validation loss."""
    train = slice(len(labels) - len(labels) // VALIDATION_STRIDE)
    validation = slice(train.stop % len(labels), None)
    cells = {term: _cell_indices(bins, term) for term in terms}
    tables = {term: np.zeros(_term_shape(term)) for term in terms}

    def compute_validation_loss(scores: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * labels[validation]) * scores[validation]).mean()

    best_state = ({}, logits)
    best_loss = compute_validation_loss(logits)
    stalled_cycles = 0
    for _ in range(max_cycles):
        for term in terms:
            histogram = _histogram(
                cells[term][train], term, labels[train], logits[train]
            )
            step = LEARNING_RATE * (
                _fit_tree(histogram) if len(term) == 1 else _fit_pair_tree(histogram)
            )
            tables[term], logits = tables[term] + step, logits + step.take(cells[term])
        if (loss := compute_validation_loss(logits)) < best_loss - MIN_GAIN:
            best_state = (dict(tables), logits)
            best_loss = loss
            stalled_cycles = 0
        elif (stalled_cycles := stalled_cycles + 1) == EARLY_STOPPING_PATIENCE:
            break
    return best_state


def fit_additive(
    features: np.ndarray, labels: np.ndarray, *, pairs: int = 8, max_cycles: int = 200
) -> AdditiveModel:
    """Fit the model on randomly ordered rows with 0/1 labels. With empty input, the model always predicts 0.5.

    Main effects are boosted first. Feature pairs are then ranked by how much of the residual their best tree
    explains, and the top `pairs` are boosted in the same way.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, (np.empty(0),) * features.shape[1], {})
    edges = tuple(np.quantile(features, np.arange(1, BINS) / BINS, axis=0).T)
    bins = _bin_features(features, edges)
    main_terms = [(feature,) for feature in range(features.shape[1])]
    main_effects, logits = _boost(
        main_terms, bins, labels, np.full(len(labels), intercept), max_cycles
    )

    def score_interaction(pair: Term) -> float:
        histogram = _histogram(_cell_indices(bins, pair), pair, labels, logits)
        return max(_split_gains(histogram).max(), _split_gains(histogram.mT).max())

    top_pairs = sorted(
        combinations(range(features.shape[1]), 2), key=score_interaction, reverse=True
    )[:pairs]
    interactions, _ = _boost(top_pairs, bins, labels, logits, max_cycles)
    return AdditiveModel(intercept, edges, main_effects | interactions)
