"""Ordinary least squares (OLS) regression and inference statistics, computed from moments."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from traitlens.functions.distributions import f_tail, t_two_sided
from traitlens.functions.sql import literal, quote
from traitlens.models.moments import Moments

INTERCEPT = "(Intercept)"

# A feature is collinear if earlier ones leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11

# Relative differences below this tolerance are treated as floating-point error.
ROUNDING_TOLERANCE = 1e-14


class Coefficient(NamedTuple):
    """The estimate and t-test for one model term. Undefined statistics are NaN."""

    term: str
    estimate: float = math.nan
    std_error: float = math.nan
    t_value: float = math.nan
    p_value: float = math.nan


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A fitted OLS model with an intercept.

    Attributes:
        target: The target column.
        features: The requested feature columns.
        estimated: The features with a fitted coefficient; the rest were dropped as collinear.
        n_rows: The number of training rows.
        target_mean: The training mean of the target.
        means: The training means of the estimated features.
        slopes: The unstandardised coefficients of the estimated features.
        whitener: The lower triangular W for which W'W is the inverse of their scatter matrix.
        rss: The residual sum of squares.
        tss: The total sum of squares of the target about its mean.
    """

    target: str
    features: tuple[str, ...]
    estimated: tuple[str, ...]
    n_rows: int
    target_mean: float
    means: np.ndarray
    slopes: np.ndarray
    whitener: np.ndarray
    rss: float
    tss: float

    @property
    def intercept(self) -> float:
        """The prediction when all features are 0."""
        return self.target_mean - float(self.means @ self.slopes)

    @property
    def df(self) -> int:
        """The residual degrees of freedom."""
        return self.n_rows - len(self.estimated) - 1

    @property
    def error_variance(self) -> float:
        """The squared residual standard error."""
        return _safe_divide(self.rss, self.df)

    @property
    def r2(self) -> float:
        """The fraction of the target's variance explained by the model."""
        return 1 - _safe_divide(self.rss, self.tss)

    @property
    def adjusted_r2(self) -> float:
        """R squared, adjusted for the number of features."""
        return 1 - (1 - self.r2) * _safe_divide(self.n_rows - 1, self.df)

    def f_test(self) -> tuple[float, float]:
        """Return the F statistic and p-value against the intercept-only model."""
        n_features = len(self.estimated)
        f = _safe_divide(
            _safe_divide(self.tss - self.rss, n_features), self.error_variance
        )
        return f, math.nan if math.isnan(f) else f_tail(f, n_features, self.df)

    def coefficients(self) -> list[Coefficient]:
        """Return the intercept and feature coefficients with t-tests; NaN for collinear ones."""
        intercept_factor = 1 / self.n_rows + np.square(self.whitener @ self.means).sum()
        factors = [intercept_factor, *np.square(self.whitener).sum(axis=0)]
        terms = {term: Coefficient(term) for term in (INTERCEPT, *self.features)}
        estimates = zip(
            (INTERCEPT, *self.estimated), (self.intercept, *self.slopes), factors
        )
        for term, estimate, factor in estimates:
            std_error = math.sqrt(self.error_variance * factor)
            t = _safe_divide(estimate, std_error)
            p = math.nan if math.isnan(t) else t_two_sided(t, self.df)
            terms[term] = Coefficient(term, float(estimate), std_error, t, p)
        return list(terms.values())

    def variance_inflation(self) -> dict[str, float]:
        """Return the variance inflation factor (VIF) of each estimated feature."""
        sum_squares = np.square(np.linalg.inv(self.whitener)).sum(axis=1)
        factors = np.maximum(sum_squares * np.square(self.whitener).sum(axis=0), 1)
        return dict(zip(self.estimated, factors.tolist(), strict=True))

    def rmse_on(self, moments: Moments) -> float:
        """Compute the model's RMSE from the moments of an evaluation set."""
        return rmse(
            moments.select([*self.estimated, self.target]), self.intercept, self.slopes
        )

    def prediction_sql(self, overrides: Mapping[str, str] | None = None) -> str:
        """Build the prediction SQL. ``overrides`` maps features to replacement expressions."""
        inputs = [(overrides or {}).get(name, quote(name)) for name in self.estimated]
        return f"({literal(self.intercept)} + {_weighted_sum_sql(self.slopes, inputs)})"

    def leverage(self, matrix: np.ndarray) -> np.ndarray:
        """Compute the leverage x'(X'X)^-1 x for each row of a matrix of the estimated features.

        This equals 1/n plus the squared whitened distance from the training means.
        """
        return 1 / self.n_rows + np.square((matrix - self.means) @ self.whitener.T).sum(
            axis=1
        )


def fit(moments: Moments, target: str, features: Sequence[str]) -> LinearModel | None:
    """Fit an OLS model of the target on the features, or return None if there are no rows.

    The Cholesky factorisation processes features in the given order and skips any that is,
    within tolerance, a linear combination of the intercept and the earlier features.
    """
    if not moments.n:
        return None
    moments = moments.select([*features, target])
    residual_scatter = moments.scatter
    factor = np.zeros_like(moments.scatter)
    pivots: list[int] = []
    for index in range(len(features)):
        if (
            len(pivots) < moments.n - 1
            and has_residual_variance(moments, residual_scatter)[index]
        ):
            factor[:, index], residual_scatter = cholesky_step(residual_scatter, index)
            pivots.append(index)
    whitener = np.tril(np.linalg.inv(np.tril(factor[np.ix_(pivots, pivots)])))
    tss = float(moments.scatter[-1, -1])
    rss = float(residual_scatter[-1, -1])
    return LinearModel(
        target=target,
        features=tuple(features),
        estimated=tuple(features[index] for index in pivots),
        n_rows=moments.n,
        target_mean=float(moments.mean[-1]),
        means=moments.mean[pivots],
        slopes=whitener.T @ factor[-1, pivots],
        whitener=whitener,
        rss=(
            rss
            if rss > ROUNDING_TOLERANCE * tss and len(pivots) < moments.n - 1
            else 0.0
        ),
        tss=tss,
    )


def cholesky_step(
    residual_scatter: np.ndarray, index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot on ``index`` and return the Cholesky factor column and updated residual scatter."""
    loading = residual_scatter[:, index] / math.sqrt(residual_scatter[index, index])
    return loading, residual_scatter - np.outer(loading, loading)


def has_residual_variance(moments: Moments, residual_scatter: np.ndarray) -> np.ndarray:
    """Return a mask of the columns whose residual variance exceeds floating-point error."""
    tolerance = COLLINEARITY_TOLERANCE * np.diag(
        moments.scatter
    ) + moments.n * np.square(ROUNDING_TOLERANCE * moments.mean)
    return np.diag(residual_scatter) > tolerance


def rmse(moments: Moments, intercept: float, slopes: Sequence[float] = ()) -> float:
    """Compute the root mean squared error of predicting the last column from the others."""
    weights = np.array([*slopes, -1.0])
    variance = _safe_divide(max(weights @ moments.scatter @ weights, 0), moments.n)
    return math.sqrt(variance + (intercept + weights @ moments.mean) ** 2)


def _weighted_sum_sql(weights: Sequence[float], exprs: Sequence[str]) -> str:
    terms = [
        f"{literal(weight)} * {expr}"
        for weight, expr in zip(weights, exprs, strict=True)
    ]
    return " + ".join(terms) or "0D"


def _safe_divide(numerator: float, denominator: float) -> float:
    return float(numerator / denominator) if denominator else math.nan
