"""Tests that every job handles empty tables and tables with too few rows for its statistics."""

import inspect

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.support.awkward import make_edge_case_tables
from tests.support.data import Data, assert_same_rows, selected_jobs, write_tables
from traitlens.cli import discover_jobs
from traitlens.plans import predictions, regression
from traitlens.schema import FEATURES, MEASUREMENTS, TRAITS

TABLE_JOBS = [
    job
    for job in discover_jobs().values()
    if [
        p.name
        for p in inspect.signature(job).parameters.values()
        if p.default is p.empty
    ]
    == ["spark", "data_dir"]
]
STATISTICAL_JOBS = [
    job
    for job in TABLE_JOBS
    if job.__module__.endswith(("charts", "selection", "regression", "learning"))
]

# Expected row counts for jobs whose output has a fixed size, even on empty input.
FIXED_ROW_COUNTS = {
    "approx_feature_quantiles": 5 * len(FEATURES),
    "compare_feature_groups": 5 * len(TRAITS),
    "cross_validate_trait_models": 5 * len(TRAITS),
    "evaluate_on_late_scores": len(TRAITS) + 1,
    "feature_correlations": len(FEATURES) ** 2,
    "fit_chosen_features": len(regression.HAND_PICKED_FEATURES) + 1,
    "fit_multi_response": len(TRAITS) * (len(MEASUREMENTS) + 1),
    "gender_feature_gaps": len(FEATURES) - 1 + len(TRAITS),
    "measurement_trait_correlations": len(MEASUREMENTS) * len(TRAITS),
    "prune_correlated_features": len(FEATURES),
    "sweep_selection_thresholds": 12 * len(TRAITS),
    "text_feature_reliability": 21,
    "train_test_shift": len(FEATURES),
}


@pytest.fixture(scope="module")
def results_for_nobody(spark, tmp_path_factory, request):
    tables = {name: [] for name in make_edge_case_tables()}
    empty_dataset = Data(spark, write_tables(tmp_path_factory.mktemp("nobody"), tables))
    return empty_dataset.run_together(selected_jobs(request))


@pytest.fixture(scope="module")
def three_vloggers(spark, tmp_path_factory):
    """Return three vloggers, two rated: Extr differs, Agr is equal, Cons has one score, Emot none."""
    tables = make_edge_case_tables()
    for name in ("vloggers", "audiovisual"):
        tables[name] = [row for row in tables[name] if row[0] in ("V8", "V9", "V10")]
    tables["trait_scores"] = [
        ("V8", 2.0, 0.1, 3.0, None, 1.0),
        ("V9", 5.0, 0.1, None, None, 2.0),
    ]
    return Data(spark, write_tables(tmp_path_factory.mktemp("three"), tables))


@pytest.fixture(scope="module")
def results_for_three(three_vloggers, request):
    return three_vloggers.run_together(selected_jobs(request))


@pytest.mark.parametrize("job", TABLE_JOBS)
def test_empty_tables(results_for_nobody, job):
    result = results_for_nobody[job].result()

    assert result.num_rows == FIXED_ROW_COUNTS.get(job.__name__, 0)
    _assert_no_nan(result)


@pytest.mark.parametrize("job", STATISTICAL_JOBS)
def test_too_few_rows_give_null_rather_than_nan(results_for_three, job):
    _assert_no_nan(results_for_three[job].result())


def test_model_summary_with_no_degrees_of_freedom_features_or_rows(three_vloggers):
    summary = three_vloggers.run(regression.trait_model_summary)
    assert_same_rows(
        summary.select(
            "trait", "n_rows", "n_features", "r2", "adj_r2", "residual_se", "f_stat"
        ),
        [
            ("Extr", 2, 1, 1.0, None, None, None),
            ("Open", 2, 1, 1.0, None, None, None),
            ("Agr", 2, 0, 0.0, 0.0, 0.0, None),
            ("Cons", 1, 0, 0.0, 0.0, None, None),
        ],
    )


def test_predicts_mean_without_features_and_null_without_model(three_vloggers):
    intervals = three_vloggers.run(predictions.prediction_intervals)
    assert_same_rows(
        intervals.filter("trait IN ('Agr', 'Cons', 'Emot')"),
        [
            ("V10", "Agr", 0.1, 0.0, 0.1, 0.1),
            ("V10", "Cons", 3.0, None, None, None),
            ("V10", "Emot", None, None, None, None),
        ],
    )


def _assert_no_nan(result: pa.Table) -> None:
    for field in result.schema:
        if pa.types.is_floating(field.type):
            assert not pc.any(pc.is_nan(result[field.name])).as_py(), field.name
