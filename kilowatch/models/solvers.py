"""Linear regression solvers that operate on `Moments` whose last column is the label.

Spark has already aggregated the data into a small matrix, so these only solve a system with one
equation per feature. Constant features get coefficient 0, as do all features if the label is
constant.
"""

import logging
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from kilowatch.operators.moments import Moments

# Per-meter models are fitted on executors, so pickle this module by value to ship it with tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

PENALTY = 0.1
MIN_TRAINING_ROWS = 50

_MAX_SWEEPS = 20_000


@dataclass(frozen=True)
class Fit:
    """Fitted coefficients and intercept, in the units of the input columns."""

    coefficients: np.ndarray
    intercept: float

    def terms(self, features: tuple[str, ...]) -> list[tuple[str, float]]:
        """Return (feature name, coefficient) pairs, followed by the `intercept` term."""
        return [
            *zip(features, self.coefficients.tolist()),
            ("intercept", self.intercept),
        ]

    def toward(self, other: "Fit", step: float) -> "Fit":
        """Linearly interpolate from this fit to `other`, extrapolating if `step` exceeds 1."""
        return Fit(
            self.coefficients + step * (other.coefficients - self.coefficients),
            self.intercept + step * (other.intercept - self.intercept),
        )

    def mse(self, moments: Moments) -> float:
        """Compute the mean squared error on any dataset from its moments alone."""
        residual_coefs = np.append(-self.coefficients, 1.0)
        variance = max(
            residual_coefs @ moments.scatter @ residual_coefs / moments.weight, 0.0
        )
        return float(variance + (residual_coefs @ moments.mean - self.intercept) ** 2)

    def rmse(self, moments: Moments) -> float:
        """Compute the root mean squared error."""
        return self.mse(moments) ** 0.5

    def r_squared(self, moments: Moments) -> float | None:
        """Return 1 - SSE / SST using the label mean in `moments`, or None for a constant label."""
        return (
            float(1 - self.mse(moments) / moments.deviation[-1] ** 2)
            if moments.varies[-1]
            else None
        )


def _fit_with_solver(
    moments: Moments, solve: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Fit:
    """Fit by calling `solve` with the feature correlation matrix and feature-label correlations."""
    coefficients = np.zeros(len(moments.mean) - 1)
    non_constant = np.flatnonzero(moments.varies[:-1])
    if moments.varies[-1] and non_constant.size:
        correlation = moments.correlation
        stddev = moments.deviation
        standardised = solve(
            correlation[np.ix_(non_constant, non_constant)],
            correlation[non_constant, -1],
        )
        coefficients[non_constant] = standardised * stddev[-1] / stddev[non_constant]
    return Fit(coefficients, float(moments.mean[-1] - coefficients @ moments.mean[:-1]))


def least_squares(moments: Moments) -> Fit:
    """Minimise the mean squared error, using the minimum-norm solution for collinear features."""
    return _fit_with_solver(
        moments,
        lambda corr_xx, corr_xy: np.linalg.lstsq(corr_xx, corr_xy, rcond=1e-13)[0],
    )


def ridge(moments: Moments, penalty: float = PENALTY) -> Fit:
    """Minimise MSE + (penalty / std_y) * sum((coefficient * std_x)^2), matching Spark ML's ridge."""

    def solve(corr_xx: np.ndarray, corr_xy: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            corr_xx + penalty / moments.deviation[-1] * np.eye(len(corr_xy)), corr_xy
        )

    return _fit_with_solver(moments, solve)


def lasso(moments: Moments, penalty: float = PENALTY) -> Fit:
    """Minimise `lasso_objective` by cyclic coordinate descent."""

    def solve(corr_xx: np.ndarray, corr_xy: np.ndarray) -> np.ndarray:
        threshold = penalty / moments.deviation[-1]
        weights = np.zeros(len(corr_xy))
        for _ in range(_MAX_SWEEPS):
            previous_weights = weights.copy()
            for index in range(len(weights)):
                unpenalised = corr_xy[index] - corr_xx[index] @ weights + weights[index]
                weights[index] = unpenalised - min(
                    max(unpenalised, -threshold), threshold
                )
            if np.abs(weights - previous_weights).max() < 1e-12:
                return weights
        log.warning("the lasso fit had not settled after %d sweeps", _MAX_SWEEPS)
        return weights

    return _fit_with_solver(moments, solve)


def lasso_objective(fit: Fit, moments: Moments, penalty: float = PENALTY) -> float:
    """Return MSE / 2 + penalty * sum(|coefficient * std_x|)."""
    return fit.mse(moments) / 2 + penalty * float(
        np.abs(fit.coefficients) @ moments.deviation[:-1]
    )
