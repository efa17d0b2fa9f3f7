"""Damped Newton solver for regularised linear models, using one Spark pass per iteration.

These models have at most a few hundred weights, so aggregating the full Hessian in each pass is affordable.
The solver converges in tens of passes where a gradient method needs hundreds, and related problems,
such as a model's cross-validation folds, can share each pass.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

import numpy as np

from marketlens.ml.batches import RowAggregator

# Takes a problem index, its weights and a batch of rows, and returns `sum_loss_terms` for that batch.
LossTermsFn = Callable[..., np.ndarray]


class NotConvergedWarning(UserWarning):
    """The solver reached its iteration limit and returned the best weights found so far."""


def add_intercept(design: np.ndarray) -> np.ndarray:
    """Append a column of ones to the design matrix."""
    return np.column_stack([design, np.ones(len(design))])


def pad_penalty_for_intercept(penalty: np.ndarray) -> np.ndarray:
    """Append a zero row and column to the penalty matrix so that the intercept is not penalised."""
    return np.pad(penalty, (0, 1))


def sum_loss_terms(
    design: np.ndarray,
    loss: np.ndarray,
    first_deriv: np.ndarray,
    second_deriv: np.ndarray,
) -> np.ndarray:
    """Aggregate per-row losses and their derivatives w.r.t. the model output into a flat [loss, gradient, Hessian] array.

    Modifies `design` in place to avoid a copy.
    """
    gradient = first_deriv @ design
    design *= np.sqrt(second_deriv)[:, None]
    return np.concatenate([[loss.sum()], gradient, (design.T @ design).ravel()])


def minimise(
    aggregator: RowAggregator,
    loss_fn: LossTermsFn,
    initial_weights: np.ndarray,
    penalty: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Find the weights w that minimise `total loss + w @ penalty @ w / 2`, for one problem per row of `initial_weights`.

    A problem has converged once the expected decrease from its next step, relative to its objective, is within `tolerance`.
    Emits a `NotConvergedWarning` if `max_iterations` is reached first.
    """
    weights = initial_weights.astype(float)
    steps = np.zeros(initial_weights.shape)
    objectives = np.full(len(initial_weights), np.inf)
    expected_decreases = np.full(len(initial_weights), np.inf)
    unconverged = list(range(len(initial_weights)))
    for _ in range(max_iterations):
        trials = {problem: weights[problem] + steps[problem] for problem in unconverged}
        for (problem, trial), loss_terms in zip(
            trials.items(), _evaluate_loss_terms(aggregator, loss_fn, trials)
        ):
            objective = loss_terms[0] + trial @ penalty @ trial / 2
            if objective < objectives[problem]:
                weights[problem], objectives[problem] = trial, objective
                steps[problem], expected_decreases[problem] = _newton_step(
                    loss_terms, trial, penalty
                )
            else:
                steps[problem] /= 4
                expected_decreases[problem] /= 4
        unconverged = [
            problem
            for problem in unconverged
            if expected_decreases[problem] > tolerance * max(1.0, objectives[problem])
        ]
        if not unconverged:
            return weights
    warnings.warn(
        f"The fit has not converged in {max_iterations} passes.",
        NotConvergedWarning,
        stacklevel=2,
    )
    return weights


def _evaluate_loss_terms(
    aggregator: RowAggregator, loss_fn: LossTermsFn, trials: dict[int, np.ndarray]
) -> np.ndarray:
    return aggregator(
        lambda *batch: np.stack(
            [loss_fn(problem, trial, *batch) for problem, trial in trials.items()]
        )
    )


def _newton_step(
    loss_terms: np.ndarray, weights: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the Newton step and the decrease in the objective predicted by the local quadratic approximation."""
    num_weights = len(weights)
    gradient = loss_terms[1 : num_weights + 1] + penalty @ weights
    hessian = loss_terms[num_weights + 1 :].reshape(num_weights, num_weights) + penalty
    # A small damping term keeps the system non-singular when columns are duplicated or the loss is flat.
    damping = 1e-12 * (1 + np.trace(hessian) / num_weights)
    step = -np.linalg.solve(hessian + damping * np.eye(num_weights), gradient)
    return step, -gradient @ step / 2
