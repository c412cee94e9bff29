"""A generalised additive model with pairwise interactions (Lou et al., 2013).

The log-odds are a sum of lookup tables, one per feature and one per selected feature pair.
Tables are fitted by cyclic gradient boosting, using shallow trees on binned features and a low learning rate.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

# L2 regularisation term added to each leaf's Hessian sum to shrink the leaf value.
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: main effect and interaction bin counts, number of interactions, and boosting schedule."""

    bins: int = 48
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 120
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """Lookup table of log-odds contributions for a feature or feature pair, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        base_log_odds = np.full(len(samples), self.intercept)
        return logistic(
            sum(
                (term.table.ravel()[term.cells(samples)] for term in self.terms),
                base_log_odds,
            )
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to 0/1 labels. Given a single class, it always predicts that class; given no samples, 0."""
    if not labels.any() or labels.all():
        return AdditiveModel(np.inf if labels.any() else -np.inf, ())
    intercept = float(np.log(labels.mean() / (1 - labels.mean())))
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])
    main_edges = [_compute_bin_edges(column, config.bins) for column in samples.T]
    main_effects = [_empty_term((feature,), main_edges) for feature in features]
    _boost(main_effects, samples, labels, log_odds, config)

    def compute_gain(term: Term) -> float:
        return _find_best_tree(
            _enumerate_trees(term.table.shape), term.cells(samples), labels, log_odds
        )[0]

    pair_edges = [_compute_bin_edges(column, config.pair_bins) for column in samples.T]
    interactions = [
        _empty_term(pair, pair_edges) for pair in itertools.combinations(features, 2)
    ]
    interactions = sorted(interactions, key=compute_gain, reverse=True)[: config.pairs]
    _boost(interactions, samples, labels, log_odds, config)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges, half quantile-based and half uniform (for sparse tails), each midway between two values."""
    distinct = np.unique(values)
    levels = np.linspace(0, 1, num_bins // 2 + 1)[:-1]
    candidates = np.concatenate(
        [
            np.quantile(values, levels),
            np.interp(levels, [0, 1], np.quantile(values, [0.001, 0.999])),
        ]
    )
    upper_idx = np.unique(np.searchsorted(distinct, candidates, "right"))
    upper_idx = upper_idx[(upper_idx > 0) & (upper_idx < len(distinct))]
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


def _empty_term(features: tuple[int, ...], edges_by_feature: list[np.ndarray]) -> Term:
    term_edges = tuple(edges_by_feature[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting with shrinkage, updating each term's table and ``log_odds`` in place."""
    precomputed = [
        (term, _enumerate_trees(term.table.shape), term.cells(samples))
        for term in terms
    ]
    for _, (term, trees, cells) in itertools.product(range(config.cycles), precomputed):
        step = config.learning_rate * _find_best_tree(trees, cells, labels, log_odds)[1]
        term.table[...] += step.reshape(term.table.shape)
        log_odds += step[cells]


def _enumerate_trees(shape: tuple[int, ...]) -> np.ndarray:
    """Return a (tree, leaf, cell) membership mask for all two-split trees. 2D tables get one split per axis."""
    bins = np.indices(shape).reshape(len(shape), -1)
    splits = [
        pair
        for pair in itertools.product(range(shape[0]), range(shape[-1]))
        if len(shape) > 1 or pair[0] <= pair[1]
    ]
    leaves = np.array(
        [
            len(shape) * (bins[0] > first) + (bins[-1] > second)
            for first, second in splits
        ]
    )
    return (leaves[:, None, :] == np.arange(len(shape) + 2)[:, None]).astype(float)


def _find_best_tree(
    trees: np.ndarray, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> tuple:
    """Return the gain and per-cell Newton step of the highest-gain tree under logistic loss."""
    probs = logistic(log_odds)
    num_cells = trees.shape[-1]
    neg_gradient = np.tensordot(trees, np.bincount(cells, labels - probs, num_cells), 1)
    hessian = (
        np.tensordot(trees, np.bincount(cells, probs * (1 - probs), num_cells), 1)
        + _LEAF_L2_PENALTY
    )
    gains = (neg_gradient**2 / hessian).sum(axis=1)
    best_idx = gains.argmax()
    return (
        gains[best_idx],
        (neg_gradient[best_idx] / hessian[best_idx]) @ trees[best_idx],
    )
