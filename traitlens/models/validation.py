"""Evaluate models on held-out data."""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame

from traitlens.functions.sql import literal, alias_all, quote, stack
from traitlens.models.linear import fit, rmse
from traitlens.models.moments import RowSet, collect_moments
from traitlens.models.selection import (
    collect_complete_case_moments_by,
    get_retained_features,
    select_features,
)
from traitlens.models.spec import TRAIT_SPEC, ModelSpec
from traitlens.runtime.literals import create_small_dataframe

_FOLD_SCHEMA = """
    trait string, fold int, n_features int, n_test bigint, rmse double, baseline_rmse double
"""
_SWEEP_SCHEMA = """
    cutoff double, threshold double, trait string, n_kept int, n_features int, n_test bigint,
    rmse double
"""


def cross_validate(df: DataFrame, spec: ModelSpec = TRAIT_SPEC) -> DataFrame:
    """Compute RMSE per trait and fold, along with a baseline that predicts the training mean.

    Feature pruning and screening are rerun without each test fold to avoid data leakage.
    All folds share three passes over the data: feature selection, fitting and evaluation.
    """
    in_train = {
        fold: f"{spec.rated} AND {spec.fold} <> {fold}" for fold in range(spec.folds)
    }
    selected = {
        (trait, fold): list(features)
        for fold, moments in collect_complete_case_moments_by(
            df, spec, in_train
        ).items()
        for trait, features in select_features(moments, spec).passed.items()
    }

    train_sets = {}
    for (trait, fold), features in selected.items():
        train_sets["model", trait, fold] = RowSet(
            [*features, spec.targets[trait]], in_train[fold]
        )
        train_sets["mean", trait, fold] = RowSet([spec.targets[trait]], in_train[fold])
    train_moments = collect_moments(df, train_sets)
    models = {
        (trait, fold): fit(
            train_moments["model", trait, fold], spec.targets[trait], features
        )
        for (trait, fold), features in selected.items()
    }

    test_sets = {
        (trait, fold): RowSet(
            [*(model.estimated if model else ()), spec.targets[trait]],
            f"{spec.rated} AND {spec.fold} = {fold}",
        )
        for (trait, fold), model in models.items()
    }
    results = []
    for (trait, fold), test in collect_moments(df, test_sets).items():
        model, scores = models[trait, fold], train_moments["mean", trait, fold]
        test_rmse = model.rmse_on(test) if model else math.nan
        baseline_rmse = (
            rmse(test.select(scores.columns), scores.mean[0]) if scores.n else math.nan
        )
        results.append(
            (trait, fold, len(selected[trait, fold]), test.n, test_rmse, baseline_rmse)
        )
    return create_small_dataframe(df.sparkSession, results, _FOLD_SCHEMA)


def sweep_thresholds(
    df: DataFrame,
    cutoffs: Sequence[float],
    thresholds: Sequence[float],
    spec: ModelSpec = TRAIT_SPEC,
) -> DataFrame:
    """Compute each trait's holdout RMSE over a grid of pruning cutoffs and screening thresholds.

    Only rows with no missing features are used, so all settings are evaluated on the same
    vloggers and the whole grid takes a single pass.
    """
    split_filters = {"train": f"NOT {spec.held_out}", "test": spec.held_out}
    training, holdout = collect_complete_case_moments_by(
        df, spec, split_filters
    ).values()
    results = []
    for cutoff, threshold in product(cutoffs, thresholds):
        selection = select_features(
            training, replace(spec, cutoff=cutoff, threshold=threshold)
        )
        n_retained = len(get_retained_features(selection.verdicts))
        for trait, features in selection.passed.items():
            model = fit(training.by_trait[trait], spec.targets[trait], list(features))
            test = holdout.by_trait[trait]
            test_rmse = model.rmse_on(test) if model else math.nan
            results.append(
                (cutoff, threshold, trait, n_retained, len(features), test.n, test_rmse)
            )
    return create_small_dataframe(df.sparkSession, results, _SWEEP_SCHEMA)


def grade_predictions(
    predictions: DataFrame, labels: DataFrame, spec: ModelSpec = TRAIT_SPEC
) -> DataFrame:
    """Compute RMSE, MAE and bias per trait and overall (``All``).

    Both inputs are wide score tables with one row per key.
    """
    true_scores = {f"true_{target}": quote(target) for target in spec.targets.values()}
    joined = predictions.join(
        labels.selectExpr(quote(spec.key), *alias_all(true_scores)), spec.key
    )
    errors = [
        {
            "trait": literal(trait),
            "error": f"{quote(target)} - {quote('true_' + target)}",
        }
        for trait, target in spec.targets.items()
    ]
    conditions = {trait: f"trait = {literal(trait)}" for trait in spec.targets} | {
        "All": "true"
    }
    metrics = ", ".join(f"""named_struct(
            'trait', {literal(name)},
            'n', count(error) FILTER (WHERE {condition}),
            'rmse', sqrt(avg(error * error) FILTER (WHERE {condition})),
            'mae', avg(abs(error)) FILTER (WHERE {condition}),
            'bias', avg(error) FILTER (WHERE {condition})
        )""" for name, condition in conditions.items())
    summary = joined.selectExpr(stack(errors)).selectExpr(f"array({metrics}) AS grades")
    return summary.selectExpr("inline(grades)")


def holdout_report(scored: DataFrame, spec: ModelSpec = TRAIT_SPEC) -> DataFrame:
    """Return the ``role`` and the ``actual`` and ``predicted`` scores for each row and trait.

    ``scored`` holds each trait's score and a ``predicted_<score>`` column. The role is ``unrated``
    if the score is null, otherwise ``holdout`` or ``train``.
    """
    trait_exprs = [
        {
            "trait": literal(name),
            "actual": quote(score),
            "predicted": quote(f"predicted_{score}"),
        }
        for name, score in spec.targets.items()
    ]
    role = f"if(actual IS NULL, 'unrated', if({spec.held_out}, 'holdout', 'train'))"
    return scored.selectExpr(quote(spec.key), stack(trait_exprs)).selectExpr(
        quote(spec.key), "trait", f"{role} AS role", "actual", "predicted"
    )
