"""A generalised additive model with pairwise interactions, based on Lou, Caruana, Gehrke and Hooker (KDD 2013).

The log odds are an intercept plus one lookup table entry per term. Cyclic gradient boosting fits the main effects by
adding a shallow tree over each feature's bins to that feature's table. Feature pairs are then ranked by the gain of
their best four-quadrant split on the residuals, and the top pairs are boosted in the same way.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from wakeline.llm.labelled import prior_log_odds, sigmoid

TREE_DEPTH = 2
# Added to each leaf's Hessian sum to shrink the values of leaves with few samples.
L2_REGULARISATION = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    cycles: int = 60
    learning_rate: float = 0.05
    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature, indexed by that feature's bins as defined by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def empty(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> "Term":
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, settings: BoostingSettings
    ) -> "AdditiveModel":
        """Fit by minimising logistic loss on labels in [0, 1]. With no training rows, the model always predicts 0.5."""
        intercept = prior_log_odds(labels)
        if not len(rows):
            return cls(intercept, ())
        log_odds = np.full(len(rows), intercept)
        features = range(rows.shape[1])
        main_edges, pair_edges = (
            [_compute_bin_edges(values, num_bins) for values in rows.T]
            for num_bins in (settings.bins, settings.pair_bins)
        )
        main_effects = [Term.empty((feature,), main_edges) for feature in features]
        _boost(main_effects, rows, labels, log_odds, settings)

        probs = sigmoid(log_odds)
        interactions = [
            Term.empty(pair, pair_edges) for pair in combinations(features, 2)
        ]
        interactions.sort(
            key=lambda term: -_fit_interaction_tree(
                *_build_gradient_histograms(term, term.cells(rows), labels, probs)
            )[0]
        )
        _boost(interactions[: settings.pairs], rows, labels, log_odds, settings)
        return cls(intercept, (*main_effects, *interactions[: settings.pairs]))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return sigmoid(log_odds)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges at midpoints between adjacent distinct values, after each quantile and in the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(num_bins) / num_bins, method="lower")
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 4]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingSettings,
) -> None:
    """Run cyclic gradient boosting, updating the terms' tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(settings.cycles):
        for term, cells in zip(terms, cells_by_term):
            histograms = _build_gradient_histograms(
                term, cells, labels, sigmoid(log_odds)
            )
            tree = (
                _fit_main_effect_tree(*histograms, TREE_DEPTH)
                if len(term.features) == 1
                else _fit_interaction_tree(*histograms)[1]
            )
            term.table[...] += settings.learning_rate * tree
            log_odds += settings.learning_rate * tree.take(cells)


def _build_gradient_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> list[np.ndarray]:
    """Sum the residuals (negative gradients) and Hessians of the loss for each table cell."""
    derivatives = labels - probs, probs * (1 - probs)
    return [
        np.bincount(cells, values, term.table.size).reshape(term.table.shape)
        for values in derivatives
    ]


def _compute_leaf_value(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return residual / (hessian + L2_REGULARISATION)


def _fit_main_effect_tree(
    residual: np.ndarray, hessian: np.ndarray, max_depth: int
) -> np.ndarray:
    """Greedily fit a tree up to ``max_depth`` and return its prediction for each bin."""
    if not max_depth or len(residual) == 1:
        return np.full(
            len(residual), _compute_leaf_value(residual.sum(), hessian.sum())
        )
    child_sums = [
        np.stack([values.cumsum(), values.sum() - values.cumsum()])[:, :-1]
        for values in (residual, hessian)
    ]
    split_index = (child_sums[0] * _compute_leaf_value(*child_sums)).sum(
        axis=0
    ).argmax() + 1
    children = slice(split_index), slice(split_index, None)
    return np.concatenate(
        [
            _fit_main_effect_tree(residual[child], hessian[child], max_depth - 1)
            for child in children
        ]
    )


def _fit_interaction_tree(
    residual: np.ndarray, hessian: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features, and return its gain and per-cell predictions."""

    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        low_low = values.cumsum(axis=0).cumsum(axis=1)
        low_high = low_low[:, -1:] - low_low
        high_low = low_low[-1:] - low_low
        return np.array(
            [
                [low_low, low_high],
                [high_low, low_low[-1, -1] - low_low - low_high - high_low],
            ]
        )

    residual_sums = sum_quadrants(residual)
    leaf_values = _compute_leaf_value(residual_sums, sum_quadrants(hessian))
    gains = (residual_sums * leaf_values).sum(axis=(0, 1))
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return (
        float(gains.max()),
        leaf_values[
            (rows > row).astype(int), (columns > column).astype(int), row, column
        ],
    )
