"""A generalised additive model with pairwise interactions, trained with cyclic boosting.

The log-odds are a sum of *terms*, each a lookup table over the bins of one or two features. Terms are updated
round-robin: a shallow tree is fitted to the residuals using only that term's features, scaled by the learning rate and
added to the table. Each table can therefore be interpreted as its features' effect. See Lou, Caruana, Gehrke and
Hooker, "Accurate Intelligible Models with Pairwise Interactions" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

from orderloom.llm.labelled import sigmoid

# Added to each leaf's Hessian to prevent extreme values in leaves with few rows.
_L2_PENALTY = 2.0


class BoostingConfig(NamedTuple):
    """Hyperparameters. Boosting stops after ``cycles``, or after ``patience`` cycles without validation improvement."""

    bins: int = 64
    leaves: int = 3
    pairs: int = 8
    rate: float = 0.1
    cycles: int = 150
    patience: int = 10
    bags: int = 4


@dataclass(frozen=True)
class AdditiveModel:
    edges: list[np.ndarray]
    intercept: float
    terms: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        bins = _bin_features(self.edges, features)
        logits = np.full(len(features), self.intercept)
        for columns, table in self.terms.items():
            logits += table[tuple(bins[list(columns)])]
        return sigmoid(logits)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit and average several models, each holding out a different validation fold for early stopping.

    If either class is missing, return an intercept-only model that predicts the smoothed positive rate.
    """
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if not 0 < labels.sum() < len(labels):
        return AdditiveModel([], intercept, {})
    quantiles = np.linspace(0, 1, config.bins + 1)[1:-1]
    edges = [
        np.unique(np.quantile(column, quantiles, method="midpoint"))
        for column in features.T
    ]
    bins = _bin_features(edges, features)
    sizes = [len(feature_edges) + 1 for feature_edges in edges]

    fold_ids = np.arange(len(labels)) % config.bags
    bags = [
        _BoostingRun(bins, sizes, labels, intercept, fold_ids != fold)
        for fold in range(config.bags)
    ]
    main_effects = [
        bag.boost([(column,) for column in range(len(edges))], config) for bag in bags
    ]
    pairs = sorted(
        combinations(range(len(edges)), 2), key=bags[0].promise, reverse=True
    )[: config.pairs]
    fitted = [
        tables | bag.boost(pairs, config) for tables, bag in zip(main_effects, bags)
    ]
    return AdditiveModel(
        edges,
        intercept,
        {term: np.mean([bag[term] for bag in fitted], axis=0) for term in fitted[0]},
    )


def _bin_features(edges: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, features.T)
        ]
    )


class _BoostingRun:
    """A single boosting run that trains on the rows in ``train_mask`` and validates on the rest."""

    def __init__(
        self,
        bins: np.ndarray,
        sizes: list[int],
        labels: np.ndarray,
        intercept: float,
        train_mask: np.ndarray,
    ):
        self.bins = bins
        self.sizes = sizes
        self.labels = labels
        self.learns = train_mask
        self.logits = np.full(len(labels), intercept)

    def boost(
        self, terms: list[tuple[int, ...]], config: BoostingConfig
    ) -> dict[tuple[int, ...], np.ndarray]:
        cells = {term: self._cells(term) for term in terms}
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        best = (self._loss(), 0, tables, self.logits)
        for cycle in range(1, config.cycles + 1):
            for term in terms:
                grad, hess = self._histograms(term, cells[term])
                tree = (
                    _fit_tree(grad, hess, config.leaves)
                    if len(term) == 1
                    else _find_best_pair_split(grad, hess)[1]
                )
                tables = tables | {term: tables[term] + config.rate * tree}
                self.logits = self.logits + config.rate * tree.ravel()[cells[term]]
            if (loss := self._loss()) < best[0]:
                best = (loss, cycle, tables, self.logits)
            elif cycle - best[1] >= config.patience:
                break
        _, _, tables, self.logits = best
        return tables

    def promise(self, pair: tuple[int, int]) -> float:
        """Return the gain of the best four-quadrant split of a feature pair."""
        return _find_best_pair_split(*self._histograms(pair, self._cells(pair)))[0]

    def _shape(self, term: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(self.sizes[column] for column in term)

    def _cells(self, term: tuple[int, ...]) -> np.ndarray:
        return np.ravel_multi_index(tuple(self.bins[list(term)]), self._shape(term))

    def _histograms(self, term: tuple[int, ...], cells: np.ndarray) -> list[np.ndarray]:
        """Sum the log-likelihood gradient and negative Hessian over the training rows in each cell."""
        probs = sigmoid(self.logits)
        shape = self._shape(term)
        derivatives = (self.labels - probs, probs * (1 - probs))
        return [
            np.bincount(cells, deriv * self.learns, np.prod(shape)).reshape(shape)
            for deriv in derivatives
        ]

    def _loss(self) -> float:
        return np.logaddexp(
            0, (1 - 2 * self.labels[~self.learns]) * self.logits[~self.learns]
        ).sum()


def _leaf_gain(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return grad**2 / (hess + _L2_PENALTY)


def _fit_tree(grad: np.ndarray, hess: np.ndarray, max_leaves: int) -> np.ndarray:
    """Grow a tree greedily, best split first, and return the leaf value for each bin."""
    prefix_sums = np.pad(np.cumsum([grad, hess], axis=1), ((0, 0), (1, 0)))
    splits = [0, len(grad)]
    for _ in range(max_leaves - 1):
        gains = np.zeros(len(grad))
        for low, high in pairwise(splits):
            left = prefix_sums[:, low:high] - prefix_sums[:, [low]]
            total = prefix_sums[:, [high]] - prefix_sums[:, [low]]
            gains[low:high] = (
                _leaf_gain(*left) + _leaf_gain(*total - left) - _leaf_gain(*total)
            )
        splits = sorted({*splits, int(gains.argmax())})
    leaf_grad, leaf_hess = np.diff(prefix_sums[:, splits])
    return np.repeat(leaf_grad / (leaf_hess + _L2_PENALTY), np.diff(splits))


def _find_best_pair_split(
    grad: np.ndarray, hess: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain of the best joint split on two features, and the resulting leaf value for each cell."""
    prefix_sums = np.cumsum(np.cumsum([grad, hess], axis=1), axis=2)
    top = prefix_sums[:, :, -1:]
    left = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    quadrants = np.stack(
        [
            prefix_sums,
            top - prefix_sums,
            left - prefix_sums,
            total - top - left + prefix_sums,
        ],
        axis=1,
    )
    gains = _leaf_gain(*quadrants).sum(axis=0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaf_grad, leaf_hess = quadrants[:, :, row, column]
    rows, columns = np.indices(grad.shape)
    return (
        gains[row, column],
        (leaf_grad / (leaf_hess + _L2_PENALTY))[2 * (rows > row) + (columns > column)],
    )
