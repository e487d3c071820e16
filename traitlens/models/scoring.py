"""Score rows with fitted linear models, without a shuffle."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlens.functions.distributions import t_critical
from traitlens.functions.sql import NULL_DOUBLE, literal, alias_all, quote, stack
from traitlens.functions.values import count_missing
from traitlens.models.linear import LinearModel
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.models.training import TraitModels
from traitlens.runtime.batches import to_numpy_matrix

BASELINE = "(Baseline)"

# With leverage this close to 1, a row determines its own fit and Cook's distance is undefined.
_FULL_LEVERAGE = 1 - 1e-10


def predict(
    df: DataFrame,
    models: TraitModels,
    spec: ModelSpec = TRAIT_SPEC,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one prediction column per trait, null if its model or a needed feature is missing."""
    predictions = {
        target: models[trait].prediction_sql() if trait in models else NULL_DOUBLE
        for trait, target in spec.targets.items()
    }
    return df.selectExpr(quote(spec.key), *keep, *alias_all(predictions))


def predict_with_imputation(
    df: DataFrame, models: TraitModels, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Predict each trait for each row, imputing null features with their training means.

    ``expected`` is the prediction and ``n_filled`` is the number of imputed features.
    """

    def build_exprs(model: LinearModel) -> dict[str, str]:
        means = zip(model.estimated, model.means, strict=True)
        imputed = {
            name: f"coalesce({quote(name)}, {literal(mean)})" for name, mean in means
        }
        return {
            "expected": model.prediction_sql(imputed),
            "n_filled": count_missing(imputed),
        }

    return _explode_by_trait(
        df, models, spec, build_exprs, {"expected": NULL_DOUBLE, "n_filled": "0"}
    )


def predict_with_intervals(
    df: DataFrame,
    models: TraitModels,
    spec: ModelSpec = TRAIT_SPEC,
    level: float = 0.95,
) -> DataFrame:
    """Return the prediction, its standard error and the prediction interval per row and trait."""

    def build_exprs(model: LinearModel) -> dict[str, str]:
        if not model.df:
            return {"expected": model.prediction_sql()}
        return {
            "expected": model.prediction_sql(),
            "leverage": quote(_leverage_column(model)),
            "variance": literal(model.error_variance),
            "t": literal(t_critical(level, model.df)),
        }

    defaults = dict.fromkeys(["expected", "leverage", "variance", "t"], NULL_DOUBLE)
    margin = "t * sqrt(variance * (1 + leverage))"
    return _explode_by_trait(
        _with_leverages(df, models), models, spec, build_exprs, defaults
    ).selectExpr(
        quote(spec.key),
        "trait",
        "expected",
        "sqrt(variance * leverage) AS se_fit",
        f"expected - {margin} AS interval_low",
        f"expected + {margin} AS interval_high",
    )


def explain(
    df: DataFrame, models: TraitModels, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Decompose each prediction into a ``contribution`` per ``term``, for traits with a model.

    The baseline is the trait's training mean. Each feature contributes its slope times the
    difference between ``feature_value`` and its training mean, which is independent of its units.
    Both columns are null for a null feature; otherwise the contributions sum to the prediction.
    """

    def build_term(
        trait: str | None, name: str, value: str, contribution: str
    ) -> dict[str, str]:
        labels = {"trait": f"string({literal(trait)})", "term": literal(name)}
        return labels | {"feature_value": value, "contribution": contribution}

    terms = []
    for trait, model in models.items():
        terms.append(
            build_term(trait, BASELINE, NULL_DOUBLE, literal(model.target_mean))
        )
        for feature, mean, slope in zip(
            model.estimated, model.means, model.slopes, strict=True
        ):
            value = f"double({quote(feature)})"
            contribution_expr = f"{literal(slope)} * ({value} - {literal(mean)})"
            terms.append(build_term(trait, feature, value, contribution_expr))
    if not terms:
        df = df.limit(0)
        terms = [build_term(None, BASELINE, NULL_DOUBLE, NULL_DOUBLE)]
    return df.selectExpr(quote(spec.key), stack(terms))


def residuals(
    df: DataFrame, models: TraitModels, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Return the residual (observed minus fitted) for each trait and row used to fit its model."""

    def build_exprs(model: LinearModel) -> dict[str, str]:
        return _mask_unfitted_rows(
            model, residual=f"{quote(model.target)} - {model.prediction_sql()}"
        )

    residuals_df = _explode_by_trait(
        df.where(spec.rated), models, spec, build_exprs, {"residual": NULL_DOUBLE}
    )
    return residuals_df.where("residual IS NOT NULL")


def compute_influence(
    df: DataFrame, models: TraitModels, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Return the fitted value, residual, leverage and Cook's distance per training row and trait.

    All four are null for rows that were excluded from the fit.
    """

    def build_exprs(model: LinearModel) -> dict[str, str]:
        values = {
            "score": f"double({quote(model.target)})",
            "fitted": model.prediction_sql(),
            "leverage": quote(_leverage_column(model)),
        }
        if model.rss:
            values["scale"] = literal((len(model.estimated) + 1) * model.error_variance)
        return _mask_unfitted_rows(model, **values)

    defaults = dict.fromkeys(["score", "fitted", "leverage", "scale"], NULL_DOUBLE)
    cooks_distance = "pow((score - fitted) / (1 - leverage), 2) * leverage / scale"
    training_df = _with_leverages(df.where(spec.rated), models)
    return _explode_by_trait(
        training_df, models, spec, build_exprs, defaults
    ).selectExpr(
        quote(spec.key),
        "trait",
        "fitted",
        "score - fitted AS residual",
        "leverage",
        f"if(leverage < {literal(_FULL_LEVERAGE)}, {cooks_distance}, NULL) AS cooks_distance",
    )


def _with_leverages(df: DataFrame, models: TraitModels) -> DataFrame:
    return df.withColumns({_leverage_column(m): _leverage(m) for m in models.values()})


def _leverage_column(model: LinearModel) -> str:
    return f"_leverage_{model.target}"


def _leverage(model: LinearModel) -> Column:
    """Compute leverage with one matrix product per Arrow batch.

    The equivalent SQL expression would grow quadratically with the number of features.
    """
    if not model.estimated:
        return F.lit(1 / model.n_rows)

    @F.arrow_udf("double")
    def compute_leverage(*features: pa.Array) -> pa.Array:
        return pa.array(model.leverage(to_numpy_matrix(features)), from_pandas=True)

    return compute_leverage(*map(quote, model.estimated))


def _mask_unfitted_rows(model: LinearModel, **values: str) -> dict[str, str]:
    was_fitted = f"{count_missing([model.target, *model.features])} = 0"
    return {name: f"if({was_fitted}, {value}, NULL)" for name, value in values.items()}


def _explode_by_trait(
    df: DataFrame,
    models: TraitModels,
    spec: ModelSpec,
    build_exprs: Callable[[LinearModel], dict[str, str]],
    defaults: dict[str, str],
) -> DataFrame:
    """Return one row per input row and trait, using ``defaults`` for missing model outputs."""
    trait_exprs = [
        {"trait": literal(trait)}
        | defaults
        | (build_exprs(models[trait]) if trait in models else {})
        for trait in spec.targets
    ]
    return df.selectExpr(quote(spec.key), stack(trait_exprs))
