"""Cumulative-link regression on sparse rows: P(grade > k) = sigmoid(weights . row - threshold k).

This is McCullagh's proportional-odds model (JRSS B 1980). With two grades it reduces to logistic regression.
It is fitted on a sample of labelled rows; callers are responsible for limiting the sample size.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_ITERATIONS = 300
_LIKELIHOOD_RATIO_THRESHOLD = 20.0
_MIN_RELEVANCE = 0.1


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix: the entry count of each row, and the feature index and value of each entry."""

    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        products = np.append(weights[self.features] * self.values, 0.0)
        return np.where(
            self.sizes > 0,
            np.add.reduceat(products, np.cumsum(self.sizes) - self.sizes),
            0.0,
        )

    def column_sums(self, row_factors: np.ndarray, num_features: int) -> np.ndarray:
        """Return the column sums, with each row weighted by its factor."""
        return np.bincount(
            self.features,
            np.repeat(row_factors, self.sizes) * self.values,
            num_features,
        )

    def rescaled(self, factors: np.ndarray) -> "SparseRows":
        """Scale each feature by its factor, dropping features whose factor is 0 and reindexing the rest."""
        is_selected = factors[self.features] != 0
        row_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)[is_selected]
        features = self.features[is_selected]
        new_indices = np.cumsum(factors != 0) - 1
        sizes = np.bincount(row_indices, minlength=len(self.sizes))
        return SparseRows(
            sizes, new_indices[features], self.values[is_selected] * factors[features]
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective``, which returns its value and gradient, using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (np.ones(1), np.array([1 + np.linalg.norm(gradient)]))
        )
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := objective(params + direction))[
            0
        ] > loss + _SUFFICIENT_DECREASE * (gradient @ direction):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        improvement, params, (loss, gradient) = (
            loss - trial[0],
            params + direction,
            trial,
        )
        if improvement <= _CONVERGENCE_TOLERANCE * loss:
            break
    return params


def _block_boundaries(blocks: list[SparseRows]) -> np.ndarray:
    return np.cumsum([len(block.sizes) for block in blocks])[:-1]


def _compute_feature_relevance(
    blocks: list[SparseRows], levels: np.ndarray, num_features: int
) -> np.ndarray:
    """Score from 0 to 1 how strongly each feature's presence depends on the level, using a likelihood-ratio test."""
    level_probs = np.bincount(levels) / max(len(levels), 1)
    observed = np.zeros((len(level_probs), num_features))
    for block, block_levels in zip(blocks, np.split(levels, _block_boundaries(blocks))):
        np.add.at(
            observed.ravel(),
            np.repeat(block_levels, block.sizes) * num_features + block.features,
            1,
        )
    observed_to_expected = np.divide(
        observed,
        level_probs[:, None] * observed.sum(axis=0),
        out=np.ones_like(observed),
        where=observed > 0,
    )
    g_statistic = 2 * (observed * np.log(observed_to_expected)).sum(axis=0)
    return g_statistic**2 / (g_statistic**2 + _LIKELIHOOD_RATIO_THRESHOLD**2)


def fit_ordinal(
    blocks: list[SparseRows], levels: np.ndarray, num_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model to zero-based ``levels`` and return its weights and increasing thresholds.

    Rows are processed in blocks to limit memory use. Every level up to the highest must occur.
    Thresholds stay ordered because the gaps between them are fitted in log space.
    ``penalty`` is the ridge (L2) regularization strength, relative to the summed log-likelihood.
    """
    level_probs = np.bincount(levels) / max(len(levels), 1)
    cumulative_probs = np.cumsum(level_probs)[:-1]
    if not len(cumulative_probs):
        return np.zeros(num_features), np.empty(0)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    boundaries = _block_boundaries(blocks)

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.concatenate(
                [
                    params[num_features : num_features + 1],
                    np.exp(params[num_features + 1 :]),
                ]
            )
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        scores = np.concatenate([block.times(weights) for block in blocks])
        cutpoints = np.concatenate([[-np.inf], unpack_thresholds(params), [np.inf]])
        prob_at_least = sigmoid(scores - cutpoints[levels])
        prob_above = sigmoid(scores - cutpoints[levels + 1])
        # The likelihood is prob_at_least - prob_above, factored for numerical stability in the tails.
        gap_factor = -np.expm1(cutpoints[levels] - cutpoints[levels + 1])
        losses = (
            np.logaddexp(0, cutpoints[levels] - scores)
            + np.logaddexp(0, scores - cutpoints[levels + 1])
            - np.log(gap_factor)
        )
        grad_cutpoints = np.bincount(
            levels, 1 / gap_factor - prob_at_least, len(cutpoints)
        )
        grad_cutpoints += np.bincount(
            levels + 1, 1 - prob_above - 1 / gap_factor, len(cutpoints)
        )
        grad_gaps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.concatenate(
            [[1.0], np.exp(params[num_features + 1 :])]
        )
        grad_scores = np.split(prob_at_least + prob_above - 1, boundaries)
        grad_weights = sum(
            block.column_sums(factors, num_features)
            for block, factors in zip(blocks, grad_scores)
        )
        gradient = np.concatenate([grad_weights + penalty * weights, grad_gaps])
        return losses.sum() + penalty / 2 * (weights @ weights), gradient

    fitted_params = _minimize(
        objective,
        np.concatenate(
            [
                np.zeros(num_features),
                initial_thresholds[:1],
                np.log(np.diff(initial_thresholds)),
            ]
        ),
    )
    return fitted_params[:num_features], unpack_thresholds(fitted_params)


def fit_with_feature_selection(
    blocks: list[SparseRows], levels: np.ndarray, num_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`fit_ordinal`, but penalize features with low univariate relevance more and drop the weakest.

    With long rows, the model would otherwise overfit thousands of rare features and mask the few informative ones.
    """
    scale = _compute_feature_relevance(blocks, levels, num_features)
    scale[scale < _MIN_RELEVANCE * scale.max()] = 0
    selected = np.flatnonzero(scale)
    weights, thresholds = fit_ordinal(
        [block.rescaled(scale) for block in blocks], levels, len(selected), penalty
    )
    scale[selected] *= weights
    return scale, thresholds
