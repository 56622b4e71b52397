"""Cumulative-link regression (McCullagh 1980): ``P(grade >= g) = sigmoid(score - threshold[g])``."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd

from tractwise.llm.arrays import Ragged, bounded_slices

_L2_PENALTY = 0.02
# A feature is selected when its score test statistic (roughly chi-square with one degree of freedom) exceeds this.
_MIN_EVIDENCE = 6.0


class OrdinalModel(NamedTuple):
    """Weights of hashed ``features``, shared by all ``grades``, and increasing thresholds for all but the lowest."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return ``P(grade >= g)`` for each score and each grade ``g``."""
        return _sigmoid(
            scores[:, None] - np.append(-np.inf, self.thresholds)[: len(self.grades)]
        )


def fit_ordinal(
    examples: Ragged,
    feature_values: np.ndarray,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    always_below: int,
) -> OrdinalModel:
    """Fit an ordinal model to rows of hashed features and their ``feature_values`` by penalised maximum likelihood.

    Features with ids below ``always_below`` are always included. The rest are added by forward selection, strongest
    first, while they explain the residuals. This concentrates the weight on a few informative words, so long texts do
    not accumulate noise.
    """
    levels, level_indices = np.unique(grades, return_inverse=True)
    features = np.unique(examples.values)
    if len(levels) < 2:
        return OrdinalModel(features[:0], np.zeros(0), levels, np.zeros(0))
    feature_index = pd.Index(features)
    is_selected = features < always_below
    chunks = [
        (rows, examples.offsets[rows.start : rows.stop + 1])
        for rows in bounded_slices(examples.sizes, 1 << 20)
    ]
    columns = np.concatenate(
        [
            feature_index.get_indexer(examples.values[offsets[0] : offsets[-1]]).astype(
                np.int32
            )
            for _, offsets in chunks
        ]
    )

    def sum_by_feature(per_example: np.ndarray) -> np.ndarray:
        expanded_chunks = (
            (
                columns[offsets[0] : offsets[-1]],
                per_example[rows].repeat(np.diff(offsets)),
            )
            for rows, offsets in chunks
        )
        return sum(np.bincount(*chunk, len(features)) for chunk in expanded_chunks)

    weights = np.zeros(len(features))
    gaps = np.zeros(len(levels) - 1)
    max_new_features = 32
    while True:
        is_active = is_selected[columns]
        active_entries = Ragged(columns, examples.offsets).where(is_active)
        sparse_matrix = (
            active_entries.rows,
            (np.cumsum(is_selected) - 1)[active_entries.values],
            feature_values[is_active],
        )
        weights[is_selected], gaps, scores = _fit_selected_features(
            *sparse_matrix, level_indices, sample_weights, weights[is_selected], gaps
        )
        prob_ge, prob_gt = _tail_probabilities(
            scores, _gaps_to_thresholds(gaps), level_indices
        )
        gradient = sum_by_feature(sample_weights * (prob_ge + prob_gt - 1))
        information = sum_by_feature(
            sample_weights * (prob_ge * (1 - prob_ge) + prob_gt * (1 - prob_gt))
        )
        test_statistics = np.where(is_selected, 0, gradient**2 / (information + 1))
        top_features = np.argsort(-test_statistics, kind="stable")[:max_new_features]
        if not len(
            new_features := top_features[test_statistics[top_features] > _MIN_EVIDENCE]
        ):
            return OrdinalModel(
                features[is_selected],
                weights[is_selected],
                levels,
                _gaps_to_thresholds(gaps),
            )
        is_selected[new_features], max_new_features = True, 4 * max_new_features


def _fit_selected_features(
    rows, columns, feature_values, level_indices, sample_weights, weights, gaps
) -> tuple[np.ndarray, ...]:
    """Fit the model to a sparse COO matrix and return the weights, threshold gaps and resulting scores."""

    def compute_scores(parameters: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows, parameters[columns] * feature_values, len(level_indices)
        )

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weight_params, gap_params = np.split(parameters, [len(weights)])
        prob_ge, prob_gt = _tail_probabilities(
            compute_scores(parameters), _gaps_to_thresholds(gap_params), level_indices
        )
        likelihood = np.maximum(prob_ge - prob_gt, 1e-300)
        weight_gradient = np.bincount(
            columns,
            (sample_weights * (prob_ge + prob_gt - 1))[rows] * feature_values,
            len(weights),
        )
        lower_terms, upper_terms = (
            np.bincount(
                level_indices,
                sample_weights * tail * (1 - tail) / likelihood,
                len(gap_params) + 1,
            )
            for tail in (prob_ge, prob_gt)
        )
        gap_gradient = np.cumsum((lower_terms[1:] - upper_terms[:-1])[::-1])[
            ::-1
        ] * np.append(1, np.exp(gap_params[1:]))
        loss = (
            _L2_PENALTY / 2 * weight_params @ weight_params
            - sample_weights @ np.log(likelihood)
        )
        return loss, np.append(
            weight_gradient + _L2_PENALTY * weight_params, gap_gradient
        )

    fitted_params = _minimize_lbfgs(compute_loss_and_gradient, np.append(weights, gaps))
    return *np.split(fitted_params, [len(weights)]), compute_scores(fitted_params)


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Convert an unconstrained first threshold and log increments to thresholds that are always in increasing order."""
    return np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))


def _tail_probabilities(
    scores: np.ndarray, thresholds: np.ndarray, level_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``P(grade >= g)`` and ``P(grade > g)`` for each example's observed grade ``g``."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return _sigmoid(scores - cutpoints[level_indices]), _sigmoid(
        scores - cutpoints[level_indices + 1]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize_lbfgs(
    objective: Callable,
    point: np.ndarray,
    max_iterations: int = 150,
    history_size: int = 20,
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    (loss, gradient), history = objective(point), []
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, gradient_delta in reversed(history):
            alphas.append(step @ direction / (step @ gradient_delta))
            direction = direction - alphas[-1] * gradient_delta
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for step, gradient_delta in history:
            direction = (
                direction
                + (alphas.pop() - gradient_delta @ direction / (step @ gradient_delta))
                * step
            )
        step = direction / max(1, np.abs(direction).max() / 2)
        while (trial := objective(point + step))[
            0
        ] > loss + 1e-4 * step @ gradient and np.abs(step).max() > 1e-12:
            step = step / 2
        if loss - trial[0] < 1e-7 * loss:
            break
        if step @ (trial[1] - gradient) > 0:
            history = [*history[1 - history_size :], (step, trial[1] - gradient)]
        point, (loss, gradient) = point + step, trial
    return point
