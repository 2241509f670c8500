"""L-BFGS optimiser that updates the weights between passes over the training data."""

import logging
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from starsift.errors import ConvergenceError

log = logging.getLogger(__name__)

Preconditioner = Callable[[np.ndarray], np.ndarray]

# Iterations that recompute the preconditioner; the curvature changes most early in the fit.
_PRECONDITIONER_UPDATE_PASSES = (0, 4, 10, 25, 60)
_HISTORY_SIZE = 20
_STEP_SIZES = tuple(0.25**exponent for exponent in range(10))
_SUFFICIENT_DECREASE = 1e-4


def minimise(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    build_preconditioner: Callable[[np.ndarray], Preconditioner],
    max_iter: int,
    tolerance: float,
    must_converge: bool = True,
    l1: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Minimise a smooth convex function plus an L1 penalty weighted by ``l1``, using L-BFGS.

    As in OWL-QN (Andrew and Gao), a penalised coordinate is clipped to zero if a step would
    change its sign. The search converges when the expected decrease is at most ``tolerance``
    times the objective. Reaching ``max_iter`` first raises :class:`ConvergenceError` if
    ``must_converge`` is set.
    """

    def evaluate_with_l1(candidate: np.ndarray) -> tuple[float, np.ndarray]:
        smooth_value, smooth_gradient = evaluate(candidate)
        return smooth_value + (l1 * np.abs(candidate)).sum(), smooth_gradient

    value, gradient = evaluate_with_l1(x)
    history = deque(maxlen=_HISTORY_SIZE)
    for iteration in range(max_iter):
        if iteration in _PRECONDITIONER_UPDATE_PASSES:
            precondition = build_preconditioner(x)
        # A coordinate stays at zero until its gradient's magnitude exceeds its L1 penalty.
        pseudo_gradient = gradient + np.where(
            x != 0, l1 * np.sign(x), -np.clip(gradient, -l1, l1)
        )
        orthant = np.where(x != 0, np.sign(x), -np.sign(pseudo_gradient))
        direction = -_two_loop_recursion(pseudo_gradient, history, precondition)
        if (
            expected_decrease := -(pseudo_gradient * direction).sum()
        ) <= tolerance * value:
            return x
        for step_size in _STEP_SIZES:
            new_x = x + step_size * direction
            new_x[(l1 > 0) & (new_x * orthant <= 0)] = 0.0
            new_value, new_gradient = evaluate_with_l1(new_x)
            if (
                new_value
                <= value - _SUFFICIENT_DECREASE * step_size * expected_decrease
            ):
                break
        else:
            if not history:
                raise ConvergenceError(
                    "No step along the gradient lowers the objective"
                )
            history.clear()
            continue
        if ((new_x - x) * (new_gradient - gradient)).sum() > 0:
            history.append((new_x - x, new_gradient - gradient))
        x = new_x
        value = new_value
        gradient = new_gradient
    if must_converge:
        raise ConvergenceError(
            f"The fit was still improving after its {max_iter} iterations"
        )
    log.warning("The fit was still improving after its %d iterations", max_iter)
    return x


def _two_loop_recursion(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    precondition: Preconditioner,
) -> np.ndarray:
    """Multiply ``gradient`` by the approximate inverse Hessian (Nocedal's two-loop recursion).

    ``history`` holds ``(s, y)`` pairs: each earlier step and the resulting change in gradient.
    """
    result, alphas = gradient, []
    for s, y in reversed(history):
        alphas.append((s * result).sum() / (s * y).sum())
        result = result - alphas[-1] * y
    result = precondition(result)
    if history:
        s, y = history[-1]
        result *= (s * y).sum() / (y * precondition(y)).sum()
    for (s, y), alpha in zip(history, reversed(alphas)):
        result += (alpha - (y * result).sum() / (s * y).sum()) * s
    return result
