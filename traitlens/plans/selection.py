"""Jobs for feature selection and for feature-feature and feature-trait correlations."""

from pyspark.sql import DataFrame, SparkSession

from traitlens.functions.sql import literal
from traitlens.models import selection
from traitlens.models.bootstrap import bootstrap_screening
from traitlens.models.components import principal_components
from traitlens.models.moments import RowSet, collect_moments
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.models.vocabulary import word_correlations
from traitlens.operators.features import deduplicate_and_clean
from traitlens.operators.profiling import value_and_rank_correlations
from traitlens.operators.words import word_counts
from traitlens.plans.corpus import load_population_tokens
from traitlens.plans.features import modelling_table
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.storage import materialize, resolve_output_folder
from traitlens.schema import ID, MEASUREMENTS, TRAITS
from traitlens.sources.outputs import replace_table
from traitlens.sources.tables import Tables


def feature_correlations(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Compute pairwise feature correlations over the training rows with no missing features."""
    row_sets = {"complete": RowSet(spec.features, spec.rated)}
    (moments,) = collect_moments(modelling_table(spark, data_dir), row_sets).values()
    rows = [
        (x, y, r, moments.n)
        for x, correlations in zip(spec.features, moments.correlation(), strict=True)
        for y, r in zip(spec.features, correlations, strict=True)
    ]
    return create_small_dataframe(spark, rows, "x string, y string, r double, n bigint")


def prune_correlated_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: ModelSpec = TRAIT_SPEC,
) -> DataFrame:
    """Drop features until no pair is highly correlated, and save the result as ``pruned_train``."""
    train_df = materialize(modelling_table(spark, data_dir).filter(spec.rated))
    (moments,) = collect_moments(train_df, {"complete": RowSet(spec.features)}).values()
    results = selection.prune(moments, spec.cutoff)
    dropped_features = [result.feature for result in results if result.status != "kept"]
    replace_table(
        train_df.drop(*dropped_features),
        f"{resolve_output_folder(spark, output)}/pruned_train",
    )
    return create_small_dataframe(spark, results, selection.PRUNING_RESULT_SCHEMA)


def feature_principal_components(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    spec: ModelSpec = TRAIT_SPEC,
    min_share: float = 0.95,
) -> DataFrame:
    """Condense the features into uncorrelated ``principal_components``, instead of pruning them.

    They are learned from the rated vloggers and stored. Every vlogger who has all features, rated
    or not, is placed on them.
    """
    complete_df = modelling_table(spark, data_dir).dropna(subset=spec.features)
    features_df = materialize(complete_df.select(spec.key, spec.label, *spec.features))
    (train_moments,) = collect_moments(
        features_df, {"rated": RowSet(spec.features, spec.rated)}
    ).values()
    components = principal_components(train_moments, min_share)
    path = f"{resolve_output_folder(spark, output)}/principal_components"
    replace_table(components.as_table(spark), path)
    return components.scores(features_df, spec.key)


def screen_features(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """For each trait, select the features that pass pruning and the correlation threshold."""
    moments = selection.collect_complete_case_moments(
        modelling_table(spark, data_dir), spec
    )
    rows = [
        (trait, feature, r, moments.by_trait[trait].n)
        for trait, selected in selection.select_features(moments, spec).passed.items()
        for feature, r in selected.items()
    ]
    return create_small_dataframe(
        spark, rows, "trait string, feature string, r double, n bigint"
    )


def forward_select_features(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Run forward stepwise selection by AIC for each trait, instead of univariate screening."""
    moments = selection.collect_complete_case_moments(
        modelling_table(spark, data_dir), spec
    )
    candidates = selection.get_retained_features(
        selection.prune(moments.features, spec.cutoff)
    )
    steps = [
        (trait, index, *step)
        for trait, target in spec.targets.items()
        for index, step in enumerate(
            selection.run_forward_selection(moments.by_trait[trait], target, candidates)
        )
    ]
    schema = "trait string, step int, feature string, rss double, aic double"
    return create_small_dataframe(spark, steps, schema)


def bootstrap_trait_correlations(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec = TRAIT_SPEC,
    resamples: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Estimate each feature's screening stability by bootstrapping the labelled vloggers."""
    train_df = materialize(modelling_table(spark, data_dir).filter(spec.rated))
    return bootstrap_screening(train_df, spec, resamples, seed)


def measurement_trait_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman measurement-trait correlations to reveal outlier effects."""
    tables = Tables(spark, data_dir)
    joined_df = deduplicate_and_clean(tables["audiovisual"]).join(
        deduplicate_and_clean(tables["trait_scores"]), ID
    )
    correlations = value_and_rank_correlations(joined_df, ID, MEASUREMENTS, TRAITS)
    return correlations.withColumnRenamed("feature", "measurement")


def word_trait_correlations(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec = TRAIT_SPEC,
    min_users: int = 20,
) -> DataFrame:
    """Screen the full vocabulary for words whose relative frequency correlates with each trait."""
    tables = Tables(spark, data_dir)
    counts = materialize(
        word_counts(load_population_tokens(tables, portioned=True), [ID])
    )
    correlations = word_correlations(
        counts, deduplicate_and_clean(tables["trait_scores"]), spec
    )
    return correlations.filter(
        f"n_users >= {min_users} AND abs(r) >= {literal(spec.threshold)}"
    )
