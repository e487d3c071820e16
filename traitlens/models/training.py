"""Fit one linear model per trait, and save the models for later runs."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from traitlens.models.linear import LinearModel, fit
from traitlens.models.moments import RowSet, collect_moments
from traitlens.models.selection import (
    FeatureSelection,
    collect_complete_case_moments,
    select_features,
)
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.runtime.literals import create_small_dataframe
from traitlens.sources.outputs import current_path, replace_table

# Models keyed by trait. Traits with no training rows are omitted.
TraitModels = dict[str, LinearModel]

_MODEL_SCHEMA = """
    trait string, target string, features array<string>, estimated array<string>, n_rows bigint,
    target_mean double, means array<double>, slopes array<double>, whitener array<double>,
    rss double, tss double
"""


def train(
    df: DataFrame, spec: ModelSpec = TRAIT_SPEC
) -> tuple[FeatureSelection, TraitModels]:
    """Prune and screen features, then fit the models. Takes two passes for any number of traits."""
    selection = select_features(collect_complete_case_moments(df, spec), spec)
    selected = {trait: list(features) for trait, features in selection.passed.items()}
    return selection, fit_per_trait(df, selected, spec)


def fit_per_trait(
    df: DataFrame,
    features_by_trait: Mapping[str, Sequence[str]],
    spec: ModelSpec = TRAIT_SPEC,
) -> TraitModels:
    """Fit each trait on its own features.

    Each model uses every training row where its target and features are present, so it may use
    more rows than feature selection did.
    """
    row_sets = {
        trait: RowSet([*features, spec.targets[trait]], spec.rated)
        for trait, features in features_by_trait.items()
    }
    return {
        trait: fit(moments, spec.targets[trait], features_by_trait[trait])
        for trait, moments in collect_moments(df, row_sets).items()
        if moments.n
    }


def fit_jointly(df: DataFrame, spec: ModelSpec) -> TraitModels:
    """Fit every trait on all features, using only rows with no missing features or targets."""
    complete_cases = RowSet([*spec.features, *spec.targets.values()])
    (moments,) = collect_moments(df, {"shared": complete_cases}).values()
    if not moments.n:
        return {}
    return {
        trait: fit(moments, target, spec.features)
        for trait, target in spec.targets.items()
    }


def save_models(spark: SparkSession, models: TraitModels, path: str) -> None:
    """Save the models as a table with one row per trait, replacing any saved earlier."""
    rows = [
        (
            trait,
            model.target,
            model.features,
            model.estimated,
            model.n_rows,
            model.target_mean,
            model.means,
            model.slopes,
            model.whitener.ravel(),
            model.rss,
            model.tss,
        )
        for trait, model in models.items()
    ]
    replace_table(create_small_dataframe(spark, rows, _MODEL_SCHEMA), path)


def load_models(spark: SparkSession, path: str) -> TraitModels:
    """Load the latest models written by ``save_models``."""
    models_df = spark.read.schema(_MODEL_SCHEMA).parquet(current_path(spark, path))
    return {
        row.trait: LinearModel(
            target=row.target,
            features=tuple(row.features),
            estimated=tuple(row.estimated),
            n_rows=row.n_rows,
            target_mean=row.target_mean,
            means=np.array(row.means),
            slopes=np.array(row.slopes),
            whitener=np.reshape(row.whitener, (len(row.slopes), len(row.slopes))),
            rss=row.rss,
            tss=row.tss,
        )
        for row in models_df.collect()
    }
