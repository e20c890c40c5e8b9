"""A generalised additive model with pairwise interactions (GA2M, Lou et al., 2013).

A row's log-odds are a sum of lookup table entries, one per feature and one per selected feature
pair. The tables are trained by cyclic boosting: for each term in turn, a shallow tree is fitted to
the binned gradients, scaled by the learning rate and added to the term's table.
"""

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

# Number of adjacent bins per feature that are merged in an interaction table.
PAIR_COARSENING_FACTOR = 4
L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. Main effects, then the top ``pairs`` interactions, get ``cycles`` rounds."""

    bins: int = 128
    pairs: int = 6
    cycles: int = 60
    depth: int = 2
    learning_rate: float = 0.08


@dataclass
class AdditiveModel:
    """Per-feature bin ``edges`` and a lookup table for each main effect or interaction term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(self.cells(bins, term))
        return _logistic(log_odds)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return each row's bin index, as one array per feature."""
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def shape(self, term: tuple[int, ...]) -> tuple[int, ...]:
        """Return the shape of a term's lookup table."""
        return tuple(
            len(self.edges[feature]) // _coarsening_factor(term) + 1 for feature in term
        )

    def cells(self, bins: list[np.ndarray], term: tuple[int, ...]) -> np.ndarray:
        """Return each row's index into a term's flattened lookup table."""
        return np.ravel_multi_index(
            [bins[f] // _coarsening_factor(term) for f in term], self.shape(term)
        )


def fit(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a binary classifier on 0/1 labels. With no training rows, it always predicts 0.5."""
    if not len(labels):
        return AdditiveModel([], 0.0)
    quantiles = np.linspace(0, 1, config.bins + 1)[:-1]
    edges = [np.unique(np.quantile(column, quantiles)) for column in features.T]
    model = AdditiveModel(
        edges, float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), model.intercept)

    def build_histograms(term: tuple[int, ...], cells: np.ndarray) -> list[np.ndarray]:
        """Sum the log-likelihood's gradient and negative Hessian per cell of a term's table."""
        probs = _logistic(log_odds)
        shape = model.shape(term)
        derivatives = (labels - probs, probs * (1 - probs))
        return [
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in derivatives
        ]

    def boost(terms: list[tuple[int, ...]]) -> None:
        cells_by_term = {term: model.cells(bins, term) for term in terms}
        for term in terms * config.cycles:
            histograms = build_histograms(term, cells_by_term[term])
            tree = (
                _fit_main_effect_tree(*histograms, config.depth)
                if len(term) == 1
                else _fit_interaction_tree(*histograms)[0]
            )
            step = config.learning_rate * tree
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.take(cells_by_term[term])

    def score_interaction(pair: tuple[int, ...]) -> float:
        return _fit_interaction_tree(*build_histograms(pair, model.cells(bins, pair)))[
            1
        ]

    feature_indices = range(features.shape[1])
    boost([(feature,) for feature in feature_indices])
    boost(
        sorted(combinations(feature_indices, 2), key=score_interaction, reverse=True)[
            : config.pairs
        ]
    )
    return model


def _fit_main_effect_tree(
    gradient: np.ndarray, hessian: np.ndarray, max_depth: int
) -> np.ndarray:
    """Fit a single-feature tree up to ``max_depth`` and return the leaf value for each bin."""
    cum_grad = gradient.cumsum()
    cum_hess = hessian.cumsum()
    if max_depth == 0 or len(gradient) == 1:
        return np.full(len(gradient), _newton_step(cum_grad[-1], cum_hess[-1]))
    split = [
        (
            _gain(cum_grad, cum_hess)
            + _gain(cum_grad[-1] - cum_grad, cum_hess[-1] - cum_hess)
        )[:-1].argmax()
        + 1
    ]
    children = zip(np.split(gradient, split), np.split(hessian, split))
    return np.concatenate(
        [_fit_main_effect_tree(*child, max_depth - 1) for child in children]
    )


def _fit_interaction_tree(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features; return its cell values and gain.

    The splits are chosen jointly because neither reveals a pure interaction on its own.
    """

    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        top_left = values.cumsum(0).cumsum(1)
        top = top_left[:, -1:]
        left = top_left[-1:]
        total = top_left[-1, -1]
        bottom_right = total - top - left + top_left
        return np.array([[top_left, top - top_left], [left - top_left, bottom_right]])

    grad_sums = sum_quadrants(gradient)
    hess_sums = sum_quadrants(hessian)
    gains = _gain(grad_sums, hess_sums).sum(axis=(0, 1))
    split = np.unravel_index(gains.argmax(), gains.shape)
    leaf_indices = (
        (bins > threshold).astype(int)
        for bins, threshold in zip(np.indices(gains.shape), split)
    )
    return _newton_step(grad_sums, hess_sums)[*leaf_indices, *split], gains[split]


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient / (hessian + L2_REGULARIZATION)


def _gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient * _newton_step(gradient, hessian)


def _coarsening_factor(term: tuple[int, ...]) -> int:
    return PAIR_COARSENING_FACTOR if len(term) > 1 else 1


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
