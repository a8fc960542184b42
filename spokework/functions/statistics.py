"""Local numerical routines applied to the results of distributed aggregations."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)


def two_sided_p_value(t: float, degrees_of_freedom: int) -> float:
    """Return the two-sided p-value of `t` under Student's t-distribution.

    With t = sqrt(df) * tan(angle), the density is proportional to cos(angle) ** (df - 1). This
    function is smooth, so Gaussian quadrature computes both the tail and total area accurately.
    """
    power = degrees_of_freedom - 1

    def integrate_tail(start: float) -> float:
        stop = min(math.pi / 2, start + 12 / math.sqrt(degrees_of_freedom))
        angles = start + (_NODES + 1) * (stop - start) / 2
        density = np.exp(-power / 2 * np.log1p(np.tan(angles) ** 2))
        return float(_WEIGHTS @ density) * (stop - start)

    return integrate_tail(
        math.atan(abs(t) / math.sqrt(degrees_of_freedom))
    ) / integrate_tail(0.0)


def t_test(
    estimate: float, variance: float, degrees_of_freedom: int
) -> tuple[float | None, float | None, float | None]:
    """Return a coefficient's standard error, t-value and p-value, each None if undefined."""
    if not 0 <= variance < math.inf:
        return None, None, None
    if variance == 0:
        return 0.0, None, None
    std_error = math.sqrt(variance)
    t_value = estimate / std_error
    return std_error, t_value, two_sided_p_value(t_value, degrees_of_freedom)


def invert_gram(gram: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return a generalized inverse of the Gram matrix X'X and whether the matrix has full rank.

    Columns are normalized first, so the units of the variables do not affect the result.
    """
    norms = np.sqrt(np.diag(gram))
    scale = np.outer(*2 * [np.where(norms > 0, norms, 1.0)])
    tolerance = 1e-12
    inverse = np.linalg.pinv(gram / scale, tolerance, hermitian=True) / scale
    eigenvalues = np.linalg.eigvalsh(gram / scale)
    return inverse, bool(eigenvalues[0] > tolerance * eigenvalues[-1])


class LeastSquaresResult(NamedTuple):
    """Final parameters, squared error and convergence status of a least-squares fit."""

    parameters: np.ndarray
    squared_error: float
    converged: bool


def fit_least_squares(
    model: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    observed: np.ndarray,
    initial_parameters: np.ndarray,
    max_steps: int,
    tolerance: float = 1e-13,
) -> LeastSquaresResult:
    """Fit `model` to `observed` with the Levenberg-Marquardt algorithm (Marquardt, 1963).

    `model` returns the predictions and their Jacobian. Damping decreases when a step achieves the
    error reduction predicted by the linearization and increases otherwise (Nielsen, 1999). The
    fit has converged when no step improves the squared error by a relative `tolerance`.
    """
    parameters = np.asarray(initial_parameters, dtype=float)
    damping = 1e-2
    converged = False
    with np.errstate(all="ignore"):
        predicted, jacobian = model(parameters)
        error = float(np.sum((observed - predicted) ** 2))
        curvature = np.zeros(len(parameters))
        for _ in range(max_steps):
            gram, neg_gradient = jacobian.T @ jacobian, jacobian.T @ (
                observed - predicted
            )
            curvature = np.maximum(curvature, np.diag(gram))
            damping_diag = damping * np.where(curvature > 0, curvature, 1.0)
            step = np.linalg.solve(gram + np.diag(damping_diag), neg_gradient)
            trial_predicted, trial_jacobian = model(parameters + step)
            trial_error = float(np.sum((observed - trial_predicted) ** 2))
            if trial_error < error and np.isfinite(trial_jacobian).all():
                reduction, expected_reduction = error - trial_error, step @ (
                    neg_gradient + damping_diag * step
                )
                converged = bool(reduction <= tolerance * error and damping < 1)
                damping = max(
                    damping
                    * max(1 / 3, 1 - (2 * reduction / expected_reduction - 1) ** 3),
                    1e-12,
                )
                parameters, error = parameters + step, trial_error
                predicted, jacobian = trial_predicted, trial_jacobian
            else:
                damping *= 4
                converged = bool(damping > 1e8)
            if converged:
                break
    return LeastSquaresResult(parameters, error, converged)
