"""Build human-readable summary tables for fitted models."""

from pyspark.sql import DataFrame, SparkSession

from traitlens.models.scoring import residuals
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.models.training import TraitModels
from traitlens.operators.ordering import exact_quantiles
from traitlens.operators.reshape import aggregate
from traitlens.runtime.literals import create_small_dataframe

RESIDUAL_QUANTILES = {
    "resid_min": 0.0,
    "resid_q1": 0.25,
    "resid_median": 0.5,
    "resid_q3": 0.75,
    "resid_max": 1.0,
}

_COEFFICIENT_SCHEMA = """
    trait string, term string, estimate double, std_error double, t_value double, p_value double
"""
_FIT_SCHEMA = """
    trait string, n_rows bigint, n_features int, df bigint, r2 double, adj_r2 double,
    residual_se double, f_stat double, f_p_value double
"""


def coefficient_table(spark: SparkSession, models: TraitModels) -> DataFrame:
    """Return one row per trait and term, with its estimate and t-test."""
    rows = [
        (trait, *term)
        for trait, model in models.items()
        for term in model.coefficients()
    ]
    return create_small_dataframe(spark, rows, _COEFFICIENT_SCHEMA)


def summary_table(
    df: DataFrame, models: TraitModels, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Return each model's size, R squared, residual error, F-test and exact residual quartiles."""
    rows = []
    for trait, model in models.items():
        r2_scores = (model.r2, model.adjusted_r2) if model.estimated else (0.0, 0.0)
        counts = (model.n_rows, len(model.estimated), model.df)
        rows.append(
            (trait, *counts, *r2_scores, model.error_variance**0.5, *model.f_test())
        )
    residuals_df = residuals(df, models, spec)
    quartiles_df = exact_quantiles(
        residuals_df, ["trait"], "residual", RESIDUAL_QUANTILES
    )
    return create_small_dataframe(df.sparkSession, rows, _FIT_SCHEMA).join(
        quartiles_df, "trait", "left"
    )


def approximate_residual_quartiles(
    df: DataFrame,
    models: TraitModels,
    spec: ModelSpec = TRAIT_SPEC,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return each model's residual range and quartiles, with rank error at most n / accuracy."""
    stats_df = aggregate(
        residuals(df, models, spec),
        ["trait"],
        n="count(*)",
        resid_min="min(residual)",
        quartiles=f"percentile_approx(residual, array(0.25, 0.5, 0.75), {accuracy})",
        resid_max="max(residual)",
    )
    return stats_df.selectExpr(
        "trait",
        "n",
        "resid_min",
        "quartiles[0] AS resid_q1",
        "quartiles[1] AS resid_median",
        "quartiles[2] AS resid_q3",
        "resid_max",
    )
