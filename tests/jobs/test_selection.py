"""Test feature selection against brute-force reference implementations."""

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.brute_force import LeastSquares
from tests.support.data import assert_same_rows, to_pandas_df
from traitlens.models.bootstrap import bootstrap_screening
from traitlens.plans import selection
from traitlens.plans.features import feature_table
from traitlens.schema import SCORES, TRAITS
from traitlens.sources.outputs import read_table


def test_pruning_matches_reference_and_writes_pruned_table(data, tmp_path):
    pruning_df = data.run_on_features(
        selection.prune_correlated_features, str(tmp_path)
    )

    assert_same_rows(pruning_df, brute_force.prune_features(data.features))
    stored_df = read_table(data.spark, f"{tmp_path}/pruned_train")
    assert set(stored_df.columns) == {
        "vlog_id",
        *SCORES,
        *brute_force.kept(data.features),
    }
    assert stored_df.count() == len(brute_force.rated(data.features))


def test_screening_matches_reference(data):
    table = data.features
    candidates = brute_force.kept(data.features)
    expected = [
        (trait, feature, r, len(brute_force.complete_cases(table, target)))
        for trait, target in TRAITS.items()
        for feature, r in brute_force.screen_features(table, candidates, target).items()
    ]
    assert_same_rows(data.run_on_features(selection.screen_features), expected)


def test_forward_selection_matches_refitting_every_candidate(data):
    candidates = brute_force.kept(data.features)
    expected = []
    for trait, target in TRAITS.items():
        rows = brute_force.complete_cases(data.features, target)
        selected, best = [], ("(Intercept)", *_rss_and_aic(rows, target, []))
        while True:
            expected.append((trait, len(selected), *best))
            remaining = [name for name in candidates if name not in selected]
            fits = [
                (name, *_rss_and_aic(rows, target, [*selected, name]))
                for name in remaining
            ]
            previous = best
            best = min(fits, key=lambda fit: fit[2])
            if best[2] >= previous[2]:
                break
            selected.append(best[0])
    assert_same_rows(data.run_on_features(selection.forward_select_features), expected)


def test_bootstrap_approximates_numpy_resampling(data):
    bootstrap_df = data.run_on_features(selection.bootstrap_trait_correlations)
    actual = to_pandas_df(bootstrap_df).set_index(["trait", "feature"])
    candidates = brute_force.kept(data.features)
    rng = np.random.default_rng(0)

    assert len(actual) == len(TRAITS) * len(candidates)
    for trait, target in TRAITS.items():
        rows = brute_force.complete_cases(data.features, target)[
            [*candidates, target]
        ].to_numpy()
        resamples = (rng.choice(rows, len(rows)) for _ in range(2000))
        correlations = np.array(
            [np.corrcoef(resample.T)[-1, :-1] for resample in resamples]
        )
        result = actual.loc[trait].loc[candidates]
        assert result.r.to_numpy() == pytest.approx(np.corrcoef(rows.T)[-1, :-1])
        assert result.std_error.to_numpy() == pytest.approx(
            correlations.std(axis=0), rel=0.3
        )
        pass_rates = (np.abs(correlations) >= 0.1).mean(axis=0)
        assert result.pass_share.to_numpy() == pytest.approx(pass_rates, abs=0.2)


def test_bootstrap_is_independent_of_partitioning(awkward):
    features_df = awkward.run_on_features(feature_table)
    single_partition_result = bootstrap_screening(features_df.repartition(1)).toArrow()
    assert_same_rows(
        bootstrap_screening(features_df.repartition(5)), single_partition_result
    )


def _rss_and_aic(rows, target, features):
    model = LeastSquares(rows, target, features)
    return model.rss, model.n * np.log(model.rss / model.n) + 2 * (len(features) + 1)
