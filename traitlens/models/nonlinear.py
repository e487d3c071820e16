"""A trait model that supports nonlinear effects, interactions and missing feature values.

The model is a ridge regression on a basis expansion. Each feature is standardised and passed
through tanh, which limits the influence of outliers and lets effects saturate. The basis contains
these values, their squares, missing-value indicators and all pairwise interactions. Each
interaction has an adaptive penalty that decreases if the data support it and increases otherwise.
Training takes two passes for all traits together, whereas boosted trees would take hundreds.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.functions.sql import quote
from traitlens.models.moments import (
    Moments,
    RawMoments,
    RowSet,
    collect_moments,
    merge_each,
    compute_moments,
)
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.runtime.batches import to_numpy_matrix, reduce_batches
from traitlens.runtime.literals import create_small_dataframe
from traitlens.schema import NEUTRAL_SCORE
from traitlens.sources.outputs import current_path, replace_table

# An effect is mostly saturated at this many standard deviations from the mean.
_SQUASH_WIDTH = 2.0

# Approximate effect size, in standard errors, that an interaction needs to be retained by refits.
_INTERACTION_EVIDENCE = 3.0
_REFITS = 8

_MODEL_SCHEMA = """
    trait string, features array<string>, centres array<double>, widths array<double>,
    intercept double, weights array<double>
"""


@dataclass(frozen=True, eq=False)
class Basis:
    """A basis expansion, defined by the centre and scale (``widths``) of each feature."""

    features: tuple[str, ...]
    centres: np.ndarray
    widths: np.ndarray

    def expand(self, features: np.ndarray) -> np.ndarray:
        """Expand a feature matrix into basis terms, treating non-finite values as missing."""
        missing = ~np.isfinite(features)
        scaled = np.where(missing, 0, np.tanh((features - self.centres) / self.widths))
        left, right = np.triu_indices(len(self.features), 1)
        return np.hstack(
            [scaled, scaled**2, missing, scaled[:, left] * scaled[:, right]]
        )


@dataclass(frozen=True, eq=False)
class NonlinearModel:
    """A linear model fitted on a nonlinear basis expansion."""

    basis: Basis
    intercept: float
    weights: np.ndarray

    def prediction(self) -> Column:
        """Return the prediction column, which is finite even when features are missing."""

        @F.arrow_udf("double")
        def predict_batch(*features: pa.Array) -> pa.Array:
            return pa.array(
                self.intercept
                + self.basis.expand(to_numpy_matrix(features)) @ self.weights
            )

        return predict_batch(*map(quote, self.basis.features))


def fit_nonlinear_models(
    training_df: DataFrame, spec: ModelSpec = TRAIT_SPEC, shrinkage_rows: float = 500
) -> dict[str, NonlinearModel]:
    """Fit one model per trait on all rows that have a score for that trait.

    ``shrinkage_rows`` is the penalty weight in rows, so its effect decreases with more data.
    A trait with no scores gets a model that predicts the neutral score.
    """
    pair_moments = collect_moments(
        training_df,
        {
            (target, feature): RowSet([feature, target])
            for target in spec.targets.values()
            for feature in spec.features
        },
    )
    bases = [
        _choose_basis([pair_moments[target, feature] for feature in spec.features])
        for target in spec.targets.values()
    ]
    columns = [*spec.features, *spec.targets.values()]
    summaries = reduce_batches(
        training_df.selectExpr(*map(quote, columns)),
        lambda batch: _compute_basis_moments(bases, to_numpy_matrix(batch.columns)),
        merge_each,
        empty=_compute_basis_moments(bases, np.empty((0, len(columns)))),
    )
    return {
        trait: _fit_from_moments(basis, summary, shrinkage_rows)
        for trait, basis, summary in zip(spec.targets, bases, summaries, strict=True)
    }


def predict_nonlinear(
    df: DataFrame, models: dict[str, NonlinearModel], spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Add a ``predicted_<score>`` column for each trait."""
    return df.withColumns(
        {
            f"predicted_{score}": models[trait].prediction()
            for trait, score in spec.targets.items()
        }
    )


def save_nonlinear_models(
    spark: SparkSession, models: dict[str, NonlinearModel], path: str
) -> None:
    """Save the models as a table with one row per trait, replacing any previous version."""
    rows = [
        (trait, *astuple(m.basis), m.intercept, m.weights)
        for trait, m in models.items()
    ]
    replace_table(create_small_dataframe(spark, rows, _MODEL_SCHEMA), path)


def load_nonlinear_models(spark: SparkSession, path: str) -> dict[str, NonlinearModel]:
    """Load the latest models written by ``save_nonlinear_models``."""
    models = {}
    for row in (
        spark.read.schema(_MODEL_SCHEMA).parquet(current_path(spark, path)).collect()
    ):
        basis = Basis(tuple(row.features), np.array(row.centres), np.array(row.widths))
        models[row.trait] = NonlinearModel(basis, row.intercept, np.array(row.weights))
    return models


def _choose_basis(pair_moments: Sequence[Moments]) -> Basis:
    """Build a trait's basis from the moments of each (feature, target) pair."""
    widths = [
        _SQUASH_WIDTH * m.deviation[0] if m.varies[0] else np.inf for m in pair_moments
    ]
    features, centres = zip(
        *((m.columns[0], m.mean[0]) for m in pair_moments), strict=True
    )
    return Basis(features, np.array(centres), np.array(widths))


def _compute_basis_moments(
    bases: Sequence[Basis], matrix: np.ndarray
) -> list[RawMoments]:
    features, scores = np.hsplit(matrix, [-len(bases)])
    return [
        compute_moments(np.column_stack([basis.expand(features), score]))
        for basis, score in zip(bases, scores.T, strict=True)
    ]


def _fit_from_moments(
    basis: Basis, summary: RawMoments, shrinkage_rows: float
) -> NonlinearModel:
    terms = [f"term_{index}" for index in range(len(summary[1]) - 1)]
    moments = Moments((*terms, "score"), *summary)
    if not moments.n:
        return NonlinearModel(basis, NEUTRAL_SCORE, np.zeros(len(terms)))
    n_interactions = math.comb(len(basis.features), 2)
    slopes = _adaptive_ridge(
        moments, shrinkage_rows, first_adaptive=len(terms) - n_interactions
    )
    weights = (
        slopes
        * moments.deviation[-1]
        / np.where(moments.varies, moments.deviation, np.inf)[:-1]
    )
    return NonlinearModel(
        basis, float(moments.mean[-1] - weights @ moments.mean[:-1]), weights
    )


def _adaptive_ridge(
    moments: Moments, shrinkage_rows: float, first_adaptive: int
) -> np.ndarray:
    """Fit an adaptive ridge regression for the last column and return standardised slopes.

    Each refit gives the terms from ``first_adaptive`` onwards an extra penalty inversely
    proportional to their squared slopes (compare Frommlet and Nuel 2016).
    """
    corr = np.nan_to_num(moments.correlation())
    gram, target_corr = corr[:-1, :-1], corr[-1, :-1]
    penalties = np.zeros(len(target_corr))
    for _ in range(_REFITS):
        slopes = np.linalg.solve(
            gram + np.diag(shrinkage_rows + penalties) / moments.n, target_corr
        )
        residual_var = max(1 - 2 * target_corr @ slopes + slopes @ gram @ slopes, 0)
        squared_slopes = slopes[first_adaptive:] ** 2 + np.finfo(float).eps
        penalties[first_adaptive:] = (
            (_INTERACTION_EVIDENCE / 2) ** 2 * residual_var / squared_slopes
        )
    return slopes
