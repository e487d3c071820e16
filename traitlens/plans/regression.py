"""Jobs that fit, summarise and validate the linear trait models."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from traitlens.models import reports, scoring, validation
from traitlens.models.linear import INTERCEPT, Coefficient, LinearModel, fit
from traitlens.models.penalized import fit_lasso, fit_ridge
from traitlens.models.selection import (
    collect_complete_case_moments,
    get_retained_features,
    prune,
)
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.models.training import (
    TraitModels,
    fit_per_trait,
    fit_jointly,
    save_models,
    train,
)
from traitlens.operators.features import build_entity_table
from traitlens.plans.features import modelling_table
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.storage import materialize, resolve_output_folder
from traitlens.schema import FEATURE_GROUPS, FEATURES, MEASUREMENTS, TRAITS
from traitlens.sources.tables import Tables

# The last two are perfectly collinear with npos_to_npsng, so they get no estimate.
HAND_PICKED_FEATURES = (
    "gender",
    "time_speaking",
    "prop_sw",
    "npos_to_npsng",
    "prop_negative",
    "prop_positive",
)


def build_features_and_models(
    spark: SparkSession, data_dir: str, spec: ModelSpec
) -> tuple[DataFrame, TraitModels]:
    """Return the materialized feature table and the trait models trained on it."""
    features_df = materialize(modelling_table(spark, data_dir))
    _, models = train(features_df, spec)
    return features_df, models


def fit_trait_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: ModelSpec = TRAIT_SPEC,
) -> DataFrame:
    """Fit each trait on its own selected features, save ``models`` and return the coefficients."""
    _, models = build_features_and_models(spark, data_dir, spec)
    save_models(spark, models, f"{resolve_output_folder(spark, output)}/models")
    return reports.coefficient_table(spark, models)


def trait_model_summary(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Report goodness of fit per model: R squared, residual error, F test, residual quartiles."""
    return reports.summary_table(
        *build_features_and_models(spark, data_dir, spec), spec
    )


def approx_residual_quartiles(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Compute each model's approximate residual quartiles without sorting the residuals."""
    return reports.approximate_residual_quartiles(
        *build_features_and_models(spark, data_dir, spec), spec
    )


def trait_model_residuals(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Return each labelled vlogger's fitted value, residual and influence for outlier detection."""
    return scoring.compute_influence(
        *build_features_and_models(spark, data_dir, spec), spec
    )


def variance_inflation(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Compute variance inflation factors to measure collinearity left after pairwise pruning."""
    _, models = build_features_and_models(spark, data_dir, spec)
    rows = [
        (trait, feature, vif)
        for trait, model in models.items()
        for feature, vif in model.variance_inflation().items()
    ]
    return create_small_dataframe(
        spark, rows, "trait string, feature string, vif double"
    )


def fit_chosen_features(
    spark: SparkSession,
    data_dir: str,
    trait: str = "Agr",
    features: Sequence[str] = HAND_PICKED_FEATURES,
) -> DataFrame:
    """Fit one trait on the given features. Linearly dependent features get no estimate."""
    model = fit_per_trait(modelling_table(spark, data_dir), {trait: features}).get(
        trait
    )
    n_rows = model.n_rows if model else 0
    rows = [(c.term, c.estimate, c.std_error, n_rows) for c in _terms(model, features)]
    return create_small_dataframe(
        spark, rows, "term string, estimate double, std_error double, n_rows bigint"
    )


def fit_multi_response(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Fit all traits on the same measurements and the same set of vloggers."""
    tables = Tables(spark, data_dir)
    features_df = build_entity_table(tables["audiovisual"], tables["trait_scores"])
    models = fit_jointly(features_df, replace(TRAIT_SPEC, features=tuple(features)))
    rows = []
    for trait in TRAITS:
        model = models.get(trait)
        fit_stats = (model.r2, model.n_rows) if model else (None, 0)
        rows += [
            (trait, c.term, c.estimate, c.std_error, *fit_stats)
            for c in _terms(model, features)
        ]
    schema = """
        trait string, term string, estimate double, std_error double, r2 double, n_rows bigint
    """
    return create_small_dataframe(spark, rows, schema)


def compare_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the variance in each trait explained by gender, measurements, style and sentiment."""
    moments = collect_complete_case_moments(
        modelling_table(spark, data_dir), TRAIT_SPEC
    )
    results = []
    for trait, trait_moments in moments.by_trait.items():
        for group, features in (FEATURE_GROUPS | {"all": FEATURES}).items():
            model = fit(trait_moments, TRAITS[trait], features)
            r2_scores = (model.r2, model.adjusted_r2) if model else (None, None)
            results.append(
                (
                    trait,
                    group,
                    trait_moments.n,
                    len(model.estimated) if model else 0,
                    *r2_scores,
                )
            )
    schema = """
        trait string, feature_group string, n_rows bigint, n_features int, r2 double, adj_r2 double
    """
    return create_small_dataframe(spark, results, schema)


def ridge_trait_models(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec = TRAIT_SPEC,
    penalty: float = 0.05,
) -> DataFrame:
    """Fit each trait on all features with a ridge penalty, so no feature pruning is needed."""
    moments = collect_complete_case_moments(modelling_table(spark, data_dir), spec)
    results = []
    for trait, trait_moments in moments.by_trait.items():
        if trait_moments.n:
            ridge = fit_ridge(
                trait_moments, spec.targets[trait], spec.features, penalty
            )
            results += [(trait, *term) for term in ridge.estimates.items()]
    return create_small_dataframe(
        spark, results, "trait string, term string, estimate double"
    )


def lasso_trait_models(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec = TRAIT_SPEC,
    penalty: float = 0.02,
) -> DataFrame:
    """Fit a sparse lasso model per trait on the features retained after pruning."""
    moments = collect_complete_case_moments(modelling_table(spark, data_dir), spec)
    retained_features = get_retained_features(prune(moments.features, spec.cutoff))
    results = []
    for trait, trait_moments in moments.by_trait.items():
        if trait_moments.n:
            lasso = fit_lasso(
                trait_moments, spec.targets[trait], retained_features, penalty
            )
            results += [
                (trait, *term, lasso.objective, trait_moments.n)
                for term in lasso.estimates.items()
            ]
    schema = (
        "trait string, term string, estimate double, objective double, n_rows bigint"
    )
    return create_small_dataframe(spark, results, schema)


def cross_validate_trait_models(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Estimate each model's out-of-sample error, repeating feature selection in every fold."""
    train_df = materialize(modelling_table(spark, data_dir, having=spec.label))
    return validation.cross_validate(train_df, spec)


def sweep_selection_thresholds(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[float] = (0.6, 0.75, 0.9),
    thresholds: Sequence[float] = (0.05, 0.1, 0.2, 0.3),
) -> DataFrame:
    """Compare pruning cutoffs and screening thresholds by their error on held-out vloggers."""
    return validation.sweep_thresholds(
        modelling_table(spark, data_dir), cutoffs, thresholds
    )


def _terms(model: LinearModel | None, features: Sequence[str]) -> list[Coefficient]:
    """Return the coefficients, or placeholders without statistics if no model was fitted."""
    return (
        model.coefficients()
        if model
        else [Coefficient(t) for t in (INTERCEPT, *features)]
    )
