"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature pair.
Cyclic boosting updates each table in turn with a shallow tree scaled by the learning rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Main effects get `cycles` passes, then so do the top `pairs` interactions."""

    cycles: int = 80
    learning_rate: float = 0.05
    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8
    tree_depth: int = 2
    leaf_penalty: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup `table` with one axis per feature in `features`, binned by that feature's `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> Term:
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, X: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, X[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        X: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit by minimising log loss on 0/1 labels. With no training rows, the model always predicts 0.5."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(X):
            return cls(intercept, [])
        log_odds = np.full(len(X), intercept)
        main_edges = [_edges(column, config.bins) for column in X.T]
        main_effects = [
            Term.empty((feature,), main_edges) for feature in range(X.shape[1])
        ]
        _boost(main_effects, X, labels, log_odds, config)

        interaction_edges = [_edges(column, config.pair_bins) for column in X.T]
        bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(interaction_edges, X.T)
        ]
        derivatives = _compute_derivatives(labels, log_odds)

        def score_interaction(term: Term) -> float:
            cells = np.ravel_multi_index(
                [bins[feature] for feature in term.features], term.table.shape
            )
            return _fit_interaction_tree(
                _build_histogram(term, cells, derivatives), config.leaf_penalty
            )[0]

        candidates = (
            Term.empty(pair, interaction_edges)
            for pair in combinations(range(X.shape[1]), 2)
        )
        interactions = sorted(candidates, key=score_interaction, reverse=True)[
            : config.pairs
        ]
        _boost(interactions, X, labels, log_odds, config)
        return cls(intercept, main_effects + interactions)

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(X), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(X)]
        return _logistic(log_odds)


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Compute bin edges as the midpoints between each quantile and the next larger value."""
    values = np.unique(column)
    indices = np.unique(
        np.searchsorted(
            values, np.quantile(column, np.arange(bins) / bins, method="lower")
        )
    )
    indices = indices[indices < len(values) - 1]
    return (values[indices] + values[indices + 1]) / 2


def _boost(
    terms: list[Term],
    X: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating the term tables and `log_odds` in place."""
    cells_by_term = [term.cells(X) for term in terms]
    for _ in range(config.cycles):
        for term, cells in zip(terms, cells_by_term):
            histogram = _build_histogram(
                term, cells, _compute_derivatives(labels, log_odds)
            )
            if term.table.ndim == 1:
                leaf_values = _fit_univariate_tree(
                    histogram, config.tree_depth, config.leaf_penalty
                )
            else:
                leaf_values = _fit_interaction_tree(histogram, config.leaf_penalty)[1]
            term.table[...] += config.learning_rate * leaf_values
            log_odds += config.learning_rate * leaf_values.ravel()[cells]


def _fit_univariate_tree(
    histogram: np.ndarray, depth: int, penalty: float
) -> np.ndarray:
    """Fit a greedy regression tree on one feature and return the leaf value for each bin."""
    if not depth or histogram.shape[1] == 1:
        return np.full(histogram.shape[1], _leaf_value(histogram.sum(axis=1), penalty))
    left_sums = histogram.cumsum(axis=1)
    split = 1 + np.argmax(
        _gain(left_sums[:, :-1], penalty)
        + _gain(left_sums[:, -1:] - left_sums[:, :-1], penalty)
    )
    return np.concatenate(
        [
            _fit_univariate_tree(child, depth - 1, penalty)
            for child in np.split(histogram, [split], axis=1)
        ]
    )


def _fit_interaction_tree(
    histogram: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features and return its gain and per-cell leaf values."""
    prefix_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    top = prefix_sums[:, :, -1:]
    left = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    quadrant_sums = [
        prefix_sums,
        top - prefix_sums,
        left - prefix_sums,
        total - top - left + prefix_sums,
    ]
    gains = sum(_gain(quadrant, penalty) for quadrant in quadrant_sums)
    split_row, split_column = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [
            _leaf_value(quadrant[:, split_row, split_column], penalty)
            for quadrant in quadrant_sums
        ]
    )
    rows, columns = np.indices(gains.shape)
    return (
        gains[split_row, split_column],
        leaf_values[2 * (rows > split_row) + (columns > split_column)],
    )


def _build_histogram(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            for values in derivatives
        ]
    )


def _compute_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient (residual) and Hessian of the log loss for each row."""
    probabilities = _logistic(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _leaf_value(sums: np.ndarray, penalty: float) -> np.ndarray:
    return sums[0] / (sums[1] + penalty)


def _gain(sums: np.ndarray, penalty: float) -> np.ndarray:
    return sums[0] * _leaf_value(sums, penalty)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
