"""The cumulative-link (proportional odds) model: P(grade >= g) = sigmoid(weights . features - threshold of g)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wattshed.llm.hashed_text import SparseRows

L1_PENALTY = 1.0
FEATURES_PER_STEP = 16
# Smooth the L1 penalty over this width around zero so that it is twice differentiable.
_L1_SMOOTHING = 0.01
_NEWTON_TOLERANCE = 0.01
# Process the matrix in this many chunks to keep temporary arrays small relative to it.
_PARTS = 16


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model: ascending ``grades``, ascending thresholds for all but the first grade, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def tails(self, matrix: SparseRows, n_rows: int) -> np.ndarray:
        """Return P(grade >= g) for each row and each g in ``grades``."""
        rows, columns, values = _select_feature_entries(matrix, self.features)
        scores = np.bincount(rows, values * self.weights[columns], n_rows)
        return _sigmoid(scores[:, None] - np.r_[-np.inf, self.thresholds])


def fit_ordinal(
    matrix: SparseRows, ratings: np.ndarray, max_weights: int
) -> OrdinalModel:
    """Fit an L1-regularized maximum-likelihood model to ``ratings``, with at most ``max_weights`` weights.

    Features join the active set in small batches, largest absolute gradient first, while their gradient exceeds
    the penalty. The model is refitted with Newton's method after each batch. All other features have zero weight,
    so they add no noise to long texts.
    """
    grades, levels, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    n_below = np.cumsum(counts)[:-1]
    model = OrdinalModel(
        grades,
        np.log(n_below / (len(ratings) - n_below)),
        np.empty(0, np.int64),
        np.empty(0),
    )
    candidates = np.unique(matrix.features)
    scores = np.zeros(len(ratings))
    chunks = [
        SparseRows(*arrays)
        for arrays in zip(*[np.array_split(array, _PARTS) for array in matrix])
    ]
    columns = [
        np.searchsorted(candidates, chunk.features).astype(np.int32) for chunk in chunks
    ]
    while len(grades) > 1 and (n_remaining := max_weights - len(model.features)):
        p_below, p_above = _tail_probabilities(scores, model.thresholds, levels)
        grad_terms = (
            chunk.values * (p_above - p_below)[chunk.rows] for chunk in chunks
        )
        abs_grad = np.abs(
            sum(
                np.bincount(cols, terms, len(candidates))
                for cols, terms in zip(columns, grad_terms)
            )
        )
        eligible = np.flatnonzero(
            (abs_grad > L1_PENALTY) & ~np.isin(candidates, model.features)
        )
        if not len(eligible):
            break
        selected = eligible[
            np.argsort(-abs_grad[eligible], kind="stable")[
                : min(FEATURES_PER_STEP, n_remaining)
            ]
        ]
        features = np.union1d(model.features, candidates[selected])
        weights = np.zeros(len(features))
        design = np.zeros((len(ratings), len(features)))
        weights[np.searchsorted(features, model.features)] = model.weights
        for rows, cols, values in (
            _select_feature_entries(chunk, features) for chunk in chunks
        ):
            np.add.at(design, (rows, cols), values)
        weights, thresholds = _minimize_newton(
            design, levels, weights, model.thresholds
        )
        model = OrdinalModel(grades, thresholds, features, weights)
        scores = design @ weights
    return model


def _select_feature_entries(
    matrix: SparseRows, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mask = np.isin(matrix.features, features)
    return (
        matrix.rows[mask],
        np.searchsorted(features, matrix.features[mask]),
        matrix.values[mask],
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _tail_probabilities(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted probabilities of a grade below, and above, the observed grade."""
    cutpoints = np.r_[-np.inf, thresholds, np.inf]
    return _sigmoid(cutpoints[levels] - scores), _sigmoid(
        scores - cutpoints[levels + 1]
    )


def _minimize_newton(
    design: np.ndarray, levels: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the penalized negative log-likelihood with Newton's method and a backtracking line search.

    Each rating contributes a logistic loss for its lower threshold and another for its upper threshold, minus
    ln(1 - exp(-gap)), where gap is the distance between the two. The last term keeps the thresholds ordered.
    """
    n_weights = len(weights)
    n_thresholds = len(thresholds)
    identity = np.eye(n_thresholds)
    has_lower = levels > 0
    has_upper = levels < n_thresholds
    lower = identity[levels[has_lower] - 1]
    upper = identity[levels[has_upper]]
    margins = np.block([[-design[has_lower], lower], [design[has_upper], -upper]])
    gaps = np.hstack(
        [np.zeros((n_thresholds - 1, n_weights)), np.diff(identity, axis=0)]
    )
    gap_counts = np.bincount(levels)[1:-1]
    penalty = np.r_[np.full(n_weights, L1_PENALTY), np.full(n_thresholds, 1e-6)]

    def loss(params: np.ndarray) -> float:
        if (gaps @ params <= 0).any():
            return np.inf
        nll = np.logaddexp(0, margins @ params).sum() - gap_counts @ np.log(
            -np.expm1(-gaps @ params)
        )
        return nll + penalty @ np.hypot(params, _L1_SMOOTHING)

    params = np.r_[weights, thresholds]
    while True:
        p_error = _sigmoid(margins @ params)
        gap_grad = np.exp(-gaps @ params) / -np.expm1(-gaps @ params)
        shrinkage = penalty / np.hypot(params, _L1_SMOOTHING)
        gradient = (
            p_error @ margins - (gap_counts * gap_grad) @ gaps + shrinkage * params
        )
        hessian = (margins.T * (p_error * (1 - p_error))) @ margins + (
            gaps.T * (gap_counts * gap_grad * (1 + gap_grad))
        ) @ gaps
        step = np.linalg.solve(hessian + np.diag(shrinkage), gradient)
        current_loss = loss(params)
        while loss(params - step) > current_loss:
            step /= 2
        params = params - step
        if gradient @ step < _NEWTON_TOLERANCE:
            return params[:n_weights], params[n_weights:]
