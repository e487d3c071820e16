"""Tests that compare the linear models with brute-force reference implementations."""

import itertools

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.brute_force import CommonsMath, LeastSquares
from tests.support.data import assert_same_rows, to_pandas_df
from traitlens.plans import regression
from traitlens.schema import FEATURE_GROUPS, FEATURES, MEASUREMENTS, TRAITS


@pytest.fixture
def models(data):
    return brute_force.fit_trait_models(data.features)


def test_coefficients(data, models):
    two_sided_p_value = CommonsMath(data.spark).t_two_sided
    expected = [
        (
            trait,
            term,
            estimate,
            std_error,
            estimate / std_error,
            two_sided_p_value(estimate / std_error, model.df),
        )
        for trait, model in models.items()
        for term, estimate, std_error in model.terms()
    ]
    assert_same_rows(data.run(regression.fit_trait_models), expected, tolerance=0)


def test_summary(data, models):
    expected = []
    for trait, model in models.items():
        n_features = len(model.estimated)
        f_stat = (model.r2 / n_features) / ((1 - model.r2) / model.df)
        f_test = (f_stat, CommonsMath(data.spark).f_tail(f_stat, n_features, model.df))
        fit_stats = (model.r2, model.adjusted_r2, model.variance**0.5)
        quartiles = np.quantile(model.residuals, [0, 0.25, 0.5, 0.75, 1])
        expected.append(
            (trait, model.n, n_features, model.df, *fit_stats, *f_test, *quartiles)
        )
    assert_same_rows(
        data.run_on_features(regression.trait_model_summary), expected, tolerance=0
    )


def test_approximate_residual_quartiles_are_within_rank_tolerance(data, models):
    result = data.run_on_features(regression.approx_residual_quartiles).collect()

    assert sorted(row.trait for row in result) == sorted(TRAITS)
    for trait, n, minimum, *quartiles, maximum in result:
        residuals = models[trait].residuals
        expected = (len(residuals), residuals.min(), residuals.max())
        assert (n, minimum, maximum) == pytest.approx(expected)
        for probability, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (residuals < value - 1e-9).sum() <= (probability + 0.001) * n + 1
            assert (residuals <= value + 1e-9).sum() >= (probability - 0.001) * n - 1


def test_influence(data, models):
    trait_dfs = []
    for trait, model in models.items():
        leverage = model.leverage(model.rows)
        scale = len(model.estimates) * model.variance * (1 - leverage) ** 2
        columns = {
            "trait": trait,
            "fitted": model.predict(model.rows),
            "residual": pd.Series(model.residuals, model.rows.index),
            "leverage": leverage,
            "cooks_distance": model.residuals**2 * leverage / scale,
        }
        trait_dfs.append(pd.DataFrame(columns, brute_force.rated(data.features).index))
    result = data.run_on_features(regression.trait_model_residuals)
    assert_same_rows(result, pd.concat(trait_dfs).reset_index())


def test_variance_inflation(data, models):
    expected = []
    for trait, model in models.items():
        for feature in model.estimated:
            other_features = [name for name in model.estimated if name != feature]
            r2 = LeastSquares(model.rows, feature, other_features).r2
            expected.append((trait, feature, 1 / (1 - r2)))
    assert_same_rows(data.run_on_features(regression.variance_inflation), expected)


def test_fit_chosen_features_drops_collinear_features(data):
    model = LeastSquares(
        brute_force.rated(data.features), "agr", regression.HAND_PICKED_FEATURES
    )

    assert model.estimated == list(regression.HAND_PICKED_FEATURES[:4])
    expected = [(*term, model.n) for term in model.terms()]
    assert_same_rows(data.run_on_features(regression.fit_chosen_features), expected)


def test_multi_response_uses_same_rows_and_measurements_for_all_traits(data):
    joined = data.sql(
        "SELECT DISTINCT * FROM audiovisual JOIN trait_scores USING (vlog_id)"
    )
    rows = joined.to_pandas().replace([np.inf, -np.inf], np.nan).dropna()
    expected = []
    for trait, target in TRAITS.items():
        model = LeastSquares(rows, target, MEASUREMENTS)
        expected += [(trait, *term, model.r2, len(rows)) for term in model.terms()]
    assert_same_rows(data.run(regression.fit_multi_response), expected, tolerance=0)


def test_feature_groups(data):
    expected = []
    for trait, target in TRAITS.items():
        for group, features in {**FEATURE_GROUPS, "all": FEATURES}.items():
            fit = LeastSquares(
                brute_force.complete_cases(data.features), target, features
            )
            expected.append(
                (trait, group, fit.n, len(fit.estimated), fit.r2, fit.adjusted_r2)
            )
    assert_same_rows(data.run_on_features(regression.compare_feature_groups), expected)


def test_ridge_matches_augmented_least_squares(data):
    expected = []
    for trait, target in TRAITS.items():
        x, y = _standardise(data.features, FEATURES, target)
        penalty_rows = np.sqrt(0.1 * len(y)) * np.eye(len(FEATURES))
        y_augmented = np.concatenate([y - y.mean(), np.zeros(len(FEATURES))])
        coefficients = np.linalg.lstsq(np.vstack([x, penalty_rows]), y_augmented)[0]
        terms = zip(["(Intercept)", *FEATURES], [y.mean(), *coefficients], strict=True)
        expected += [(trait, *term) for term in terms]
    assert_same_rows(data.run_on_features(regression.ridge_trait_models), expected)


def test_lasso_satisfies_kkt_conditions(data):
    results = to_pandas_df(
        data.run_on_features(regression.lasso_trait_models)
    ).set_index(["trait", "term"])
    candidates = brute_force.kept(data.features)

    assert len(results) == len(TRAITS) * (len(candidates) + 1)
    for trait, target in TRAITS.items():
        x, y = _standardise(data.features, candidates, target)
        result = results.loc[trait]
        coefficients = result.estimate[candidates].to_numpy()
        residuals = y - result.estimate["(Intercept)"] - x @ coefficients
        neg_gradient = x.T @ residuals / len(y)
        active = coefficients != 0
        objective = np.square(residuals).mean() / 2 + 0.02 * np.abs(coefficients).sum()
        assert residuals.mean() == pytest.approx(0, abs=1e-9)
        assert neg_gradient[active] == pytest.approx(
            0.02 * np.sign(coefficients[active]), abs=1e-9
        )
        assert np.abs(neg_gradient[~active]).max() <= 0.02
        assert result.objective.to_numpy() == pytest.approx(objective)
        assert set(result.n_rows) == {len(y)}


def test_cross_validation(data):
    table = brute_force.rated(data.features)
    expected = []
    for fold in range(5):
        in_fold = brute_force.folds(table.index) == fold
        for trait, model in brute_force.fit_trait_models(table[~in_fold]).items():
            target = TRAITS[trait]
            test = table[in_fold].dropna(subset=[target, *model.estimated])
            predictions = (model.predict(test), table[~in_fold][target].mean())
            errors = [_rmse(predicted, test[target]) for predicted in predictions]
            expected.append((trait, fold, len(model.features), len(test), *errors))
    assert_same_rows(
        data.run_on_features(regression.cross_validate_trait_models), expected
    )


def test_threshold_sweep(data):
    table = brute_force.complete_cases(data.features)
    is_holdout = brute_force.folds(table.index) == 0
    expected = []
    for thresholds in itertools.product((0.6, 0.75, 0.9), (0.05, 0.1, 0.2, 0.3)):
        n_retained = len(brute_force.kept(table[~is_holdout], thresholds[0]))
        for trait, model in brute_force.fit_trait_models(
            table[~is_holdout], *thresholds
        ).items():
            test = brute_force.complete_cases(table[is_holdout], TRAITS[trait])
            error = _rmse(model.predict(test), test[TRAITS[trait]])
            expected.append(
                (*thresholds, trait, n_retained, len(model.features), len(test), error)
            )
    assert_same_rows(
        data.run_on_features(regression.sweep_selection_thresholds), expected
    )


def _standardise(table, features, target):
    rows = brute_force.complete_cases(table, target)
    x = rows[list(features)]
    scaled = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    return np.where(x.nunique() > 1, scaled, 0), rows[target].to_numpy()


def _rmse(predicted, actual):
    return np.sqrt(np.square(predicted - actual).mean())
