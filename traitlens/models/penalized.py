"""Ridge and lasso regression on standardised features, computed from moments.

Both are solved from the correlation matrix, so they need one pass over the data instead of one
per iteration. The target is not scaled, and the intercept (the target mean) is not penalised.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from traitlens.models.linear import INTERCEPT
from traitlens.models.moments import Moments

_CONVERGENCE_TOLERANCE = 1e-12
_MAX_SWEEPS = 100_000


class PenalizedFit(NamedTuple):
    """The coefficient estimates on the standardised scale and the final objective value."""

    estimates: dict[str, float]
    objective: float


def fit_ridge(
    moments: Moments, target: str, features: Sequence[str], penalty: float
) -> PenalizedFit:
    """Minimise RSS / 2n + penalty * sum(b^2). The penalty must be positive."""
    problem = _standardise(moments, target, features)
    regularised_gram = problem.gram + 2 * penalty * np.eye(len(features))
    slopes = np.linalg.solve(regularised_gram, problem.covariance)
    return problem.solution(slopes, penalty * np.square(slopes).sum())


def fit_lasso(
    moments: Moments, target: str, features: Sequence[str], penalty: float
) -> PenalizedFit:
    """Minimise RSS / 2n + penalty * sum(|b|) by coordinate descent (Friedman et al. 2010)."""
    problem = _standardise(moments, target, features)
    slopes = np.zeros(len(features))
    for _ in range(_MAX_SWEEPS):
        previous_slopes = slopes.copy()
        for index, correlations in enumerate(problem.gram):
            unpenalised_slope = (
                problem.covariance[index] - correlations @ slopes + slopes[index]
            )
            slopes[index] = unpenalised_slope - min(
                max(unpenalised_slope, -penalty), penalty
            )
        if (
            np.abs(slopes - previous_slopes).max(initial=0)
            <= _CONVERGENCE_TOLERANCE * problem.target_deviation
        ):
            return problem.solution(slopes, penalty * np.abs(slopes).sum())
    raise ArithmeticError(
        f"the lasso for {target} did not converge in {_MAX_SWEEPS} sweeps"
    )


class _StandardisedProblem(NamedTuple):
    features: Sequence[str]
    gram: np.ndarray
    covariance: np.ndarray
    target_mean: float
    target_deviation: float

    def solution(self, slopes: np.ndarray, penalty_term: float) -> PenalizedFit:
        explained_variance = 2 * self.covariance @ slopes - slopes @ self.gram @ slopes
        objective = (self.target_deviation**2 - explained_variance) / 2 + penalty_term
        estimates = dict(zip(self.features, slopes.tolist(), strict=True))
        return PenalizedFit({INTERCEPT: self.target_mean} | estimates, float(objective))


def _standardise(
    moments: Moments, target: str, features: Sequence[str]
) -> _StandardisedProblem:
    """Build the standardised problem. Constant features get zero correlations, so a zero slope."""
    moments = moments.select([*features, target])
    corr = np.nan_to_num(moments.correlation())
    target_std = float(moments.deviation[-1])
    return _StandardisedProblem(
        features,
        corr[:-1, :-1],
        corr[-1, :-1] * target_std,
        float(moments.mean[-1]),
        target_std,
    )
