"""A generalised additive classifier with pairwise interactions, represented as lookup tables.

A row's log-odds are the sum of one table entry per feature and one per selected feature pair. The tables are
trained by cyclic gradient boosting of shallow trees, with a low learning rate so that term order has little
effect. See Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_FEATURE_BINS = 64
_PAIR_BINS = 16
_RIDGE = 0.3
_MIN_LEAF_HESSIAN = 0.02


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features. ``cuts`` holds each feature's bin edges."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus the sum of its term contributions."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _sigmoid(log_odds)

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        rounds: int = 80,
        learning_rate: float = 0.05,
        max_pairs: int = 6,
    ) -> AdditiveModel:
        """Fit a main effect for each feature, then the pairwise interactions that best explain the residuals.

        With fewer than two classes, return an intercept-only model that predicts the smoothed positive rate.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return cls(intercept, ())
        log_odds = np.full(len(labels), intercept)
        fine_edges = [_bin_edges(values, _FEATURE_BINS) for values in samples.T]
        main_effects = [
            _empty_term((feature,), fine_edges) for feature in range(samples.shape[1])
        ]
        _boost(main_effects, samples, labels, log_odds, rounds, learning_rate)

        coarse_edges = [_bin_edges(values, _PAIR_BINS) for values in samples.T]
        interactions = [
            _empty_term(features, coarse_edges)
            for features in combinations(range(samples.shape[1]), 2)
        ]
        grad_hess = _gradients_and_hessians(labels, log_odds)
        interactions.sort(
            key=lambda term: -_best_quadrant_gain(
                _histogram(term, term.cells(samples), grad_hess)
            )
        )
        _boost(
            interactions[:max_pairs], samples, labels, log_odds, rounds, learning_rate
        )
        return cls(intercept, (*main_effects, *interactions[:max_pairs]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, bin_count: int) -> np.ndarray:
    """Return bin edges near the quantiles and in the widest gaps, each midway between adjacent observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, bin_count) / bin_count, method="lower")
    widest_gaps = np.argsort(np.diff(distinct), kind="stable")[-(bin_count // 8) :]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _empty_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    cuts = tuple(edges[feature] for feature in features)
    return Term(
        features, cuts, np.zeros([len(feature_edges) + 1 for feature_edges in cuts])
    )


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the log loss for each sample."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(
    term: Term, cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the gradient and Hessian sums for each cell of a term, stacked along axis 0."""
    return np.array(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in grad_hess
        ]
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    rounds: int,
    learning_rate: float,
) -> None:
    """Fit one shallow tree per term in each round, updating the term tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(rounds):
        for term, cells in zip(terms, cells_by_term):
            hist = _histogram(term, cells, _gradients_and_hessians(labels, log_odds))
            update = learning_rate * (
                _fit_feature_tree(hist, depth=2)
                if len(term.features) == 1
                else _fit_quadrant_tree(hist)
            )
            term.table[:] += update
            log_odds += update.ravel()[cells]


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return a leaf's gain from its gradient and Hessian sums, or -inf if the Hessian sum is below the minimum."""
    return np.where(
        sums[1] >= _MIN_LEAF_HESSIAN, sums[0] ** 2 / (sums[1] + _RIDGE), -np.inf
    )


def _leaf_value(hist: np.ndarray) -> np.ndarray:
    """Return a single Newton step for the leaf, repeated across all of its cells."""
    return np.full(hist.shape[1:], hist[0].sum() / (hist[1].sum() + _RIDGE))


def _fit_feature_tree(hist: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return its value for each bin."""
    left_sums = hist.cumsum(axis=1)
    gains = _leaf_gain(left_sums) + _leaf_gain(left_sums[:, -1:] - left_sums)
    if not depth or gains.max() <= _leaf_gain(left_sums[:, -1]):
        return _leaf_value(hist)
    return np.concatenate(
        [
            _fit_feature_tree(child, depth - 1)
            for child in np.split(hist, [gains.argmax() + 1], axis=1)
        ]
    )


def _quadrant_gains(hist: np.ndarray) -> np.ndarray:
    """Return the gain from splitting both features immediately after each cell."""
    top_left = hist.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return (
        _leaf_gain(top_left)
        + _leaf_gain(top - top_left)
        + _leaf_gain(left - top_left)
        + _leaf_gain(total - top - left + top_left)
    )


def _best_quadrant_gain(hist: np.ndarray) -> float:
    return float(_quadrant_gains(hist).max())


def _fit_quadrant_tree(hist: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return its value for each cell."""
    gains = _quadrant_gains(hist)
    if gains.max() == -np.inf:
        return _leaf_value(hist)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    halves = np.split(hist, [row + 1], axis=1)
    return np.block(
        [
            [_leaf_value(quadrant) for quadrant in np.split(half, [column + 1], axis=2)]
            for half in halves
        ]
    )
