"""An optimizer that updates logistic regression coefficients from the loss and gradient aggregated by Spark."""

from __future__ import annotations

import math
from collections import deque
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 10_000
# A model has converged when the relative decrease in its objective over PATIENCE accepted steps is within TOLERANCE.
PATIENCE = 3
TOLERANCE = 5e-5
LBFGS_HISTORY_SIZE = 8
FIRST_STEP = 0.25
STEP_CUT = 0.3
SMALLEST_STEP = 1e-2
# Approximates p * (1 - p) in the Hessian diagonal.
TYPICAL_VARIANCE = 0.1


class Moments(NamedTuple):
    """The row count and the per-feature sums and sums of squares."""

    n_rows: int
    sums: np.ndarray
    squares: np.ndarray


class OWLQNOptimizer:
    """Orthant-wise L-BFGS (Andrew and Gao, 2007) with a diagonal preconditioner, for a single model.

    Coefficients are a classes x (features + 1) matrix whose last column holds the intercepts. The caller
    evaluates the summed log loss and its gradient at `trial` and passes them to `advance`, repeating until
    `trial` is None. `point` always holds the best coefficients so far.
    """

    def __init__(
        self,
        class_sizes: np.ndarray,
        moments: Moments,
        C: float,
        l1_ratio: float,
        max_iter: int = MAX_ITERATIONS,
    ) -> None:
        if C <= 0 or not 0 <= l1_ratio <= 1:
            raise ValueError(
                f"Expected C > 0 and an l1_ratio from 0 to 1, not {C} and {l1_ratio}"
            )
        n_rows, sums, squares = moments
        is_penalised = np.append(np.ones(len(sums)), 0.0).astype(np.float32)
        self._l1 = l1_ratio / C * is_penalised
        self._l2 = (1 - l1_ratio) / C * is_penalised
        self._means = np.append(sums / n_rows, 0.0).astype(np.float32)
        centred_squares = np.append(
            np.maximum(squares - sums**2 / n_rows, 1e-6 * squares), n_rows
        )
        self._inverse_curvature = (
            1 / (TYPICAL_VARIANCE * centred_squares + self._l2 + 1e-12)
        ).astype(np.float32)

        self.point = np.zeros((len(class_sizes), len(is_penalised)), dtype=np.float32)
        self.point[:, -1] = np.log(class_sizes + 1e-6)
        self.trial = self.point
        self._iterations_left = max_iter
        self._objectives = deque([math.inf], maxlen=PATIENCE + 1)
        self._history = deque(maxlen=LBFGS_HISTORY_SIZE)
        self._gradient = self._direction = self._orthant = None
        self._step_size = 1.0

    def advance(self, loss: float, loss_gradient: np.ndarray) -> None:
        """Accept `trial` if it lowers the objective, otherwise backtrack, then set the next `trial`."""
        magnitudes = np.abs(self.trial)
        objective = loss + (magnitudes * (self._l1 + magnitudes * self._l2 / 2)).sum(
            dtype=float
        )
        self._iterations_left -= 1
        if objective < self._objectives[-1]:
            self._accept(objective, loss_gradient + self._l2 * self.trial)
        else:
            self._step_size *= STEP_CUT
            if self._step_size < SMALLEST_STEP and self._history:
                self._history.clear()
                self._aim()

        has_converged = (
            self._objectives[0] - self._objectives[-1]
            <= TOLERANCE * self._objectives[-1]
        )
        if (
            has_converged
            or self._step_size < SMALLEST_STEP**2
            or not self._iterations_left
        ):
            self.trial = None
        else:
            candidate = self.point + self._step_size * self._direction
            self.trial = self._least_penalised(
                candidate * (candidate * self._orthant >= 0)
            )

    def _accept(self, objective: float, gradient: np.ndarray) -> None:
        if self._gradient is not None:
            step = self.trial - self.point
            grad_delta = gradient - self._gradient
            if (curvature := np.vdot(step, grad_delta)) > 0:
                self._history.append((step, grad_delta, curvature))
        self.point, self._gradient = self.trial, gradient
        self._objectives.append(objective)
        self._aim()

    def _aim(self) -> None:
        """Set the search direction and the orthant that L1-penalised coefficients must stay in.

        A zero coefficient stays zero unless the magnitude of its gradient exceeds the L1 penalty.
        """
        is_zero = self.point == 0
        soft_thresholded = self._gradient - np.clip(self._gradient, -self._l1, self._l1)
        pseudo_gradient = np.where(
            is_zero, soft_thresholded, self._gradient + self._l1 * np.sign(self.point)
        )
        is_free = ~is_zero | (pseudo_gradient != 0)
        self._direction = (
            -self._times_inverse_hessian(pseudo_gradient, is_free) * is_free
        )
        self._orthant = np.where(is_zero, -pseudo_gradient, self.point) * self._l1
        self._step_size = 1.0

    def _times_inverse_hessian(
        self, pseudo_gradient: np.ndarray, is_free: np.ndarray
    ) -> np.ndarray:
        """Apply the L-BFGS two-loop recursion, with an initial Hessian that assumes centred, uncorrelated features."""

        def precondition(vector: np.ndarray) -> np.ndarray:
            centred = (
                (vector - self._means * vector[:, -1:])
                * self._inverse_curvature
                * is_free
            )
            centred[:, -1] -= centred @ self._means
            return centred

        residual, alphas = pseudo_gradient.copy(), []
        for step, grad_delta, curvature in reversed(self._history):
            alphas.append(np.vdot(step, residual) / curvature)
            residual -= alphas[-1] * grad_delta
        scale = FIRST_STEP
        if self._history:
            _, grad_delta, curvature = self._history[-1]
            scale = curvature / max(
                np.vdot(grad_delta, precondition(grad_delta)), 1e-30
            )
        product = scale * precondition(residual)
        for (step, grad_delta, curvature), alpha in zip(
            self._history, reversed(alphas)
        ):
            product += (alpha - np.vdot(grad_delta, product) / curvature) * step
        return product

    def _least_penalised(self, point: np.ndarray) -> np.ndarray:
        """Shift each feature's coefficients equally across classes to minimise the penalty.

        Such shifts leave the probabilities and the loss unchanged, so gradient steps would converge on them very
        slowly. The optimal shift is a median (Li and Osher, "A new median formula with applications to PDE based
        denoising", 2009).
        """
        if not self._l1.any():
            return point
        shift_candidates = point
        if self._l2.any():
            offsets = (
                self._l1[0]
                / self._l2[0]
                * np.linspace(-1, 1, len(point) + 1, dtype=np.float32)
            )
            shift_candidates = np.vstack((point, point.mean(axis=0) + offsets[:, None]))
        active_features = np.flatnonzero(point[:, :-1].any(axis=0))
        point[:, active_features] -= np.sort(
            shift_candidates[:, active_features], axis=0
        )[len(shift_candidates) // 2]
        return point
