"""Tests for moments, feature selection and least squares on a small, hand-checkable dataset."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.support.data import assert_same_rows
from tests.support.data import settings as session_settings
from traitlens.models import reports, scoring, training
from traitlens.models.linear import fit
from traitlens.models.moments import (
    Moments,
    RowSet,
    collect_moments,
    merge_each,
    compute_moments,
)
from traitlens.models.selection import PruningResult, get_retained_features, prune
from traitlens.models.spec import ModelSpec
from traitlens.operators.trends import trend_bands
from traitlens.runtime.literals import create_small_dataframe

COLUMNS = ("x1", "x2", "x3", "x4", "y", "z")
ROWS = [
    (1, 2, 2, 1, 3, 5),
    (2, 1, 4, 0, 3, 4),
    (3, 4, 6, 1, 6, 6),
    (4, 1, 8, 0, 5, 2),
    (5, 3, 10, -1, 7, 3),
    (6, 2, 12, 1, 8, 1),
]
UNLABELLED_ROWS = [(7, 3, 14, 0, None, None), (8, None, 16, 0, None, None)]
SPEC = ModelSpec(
    features=COLUMNS[:4], targets={"Y": "y", "Z": "z"}, label="y", key="x1"
)

shapes = st.tuples(st.integers(1, 12), st.just(len(COLUMNS)))
small_matrices = arrays(float, shapes, elements=st.integers(0, 4))


@pytest.fixture(scope="module")
def table(spark):
    return create_small_dataframe(
        spark, ROWS + UNLABELLED_ROWS, ", ".join(f"{name} int" for name in COLUMNS)
    )


def make_moments(matrix):
    return Moments(COLUMNS, *compute_moments(np.array(matrix, float)))


def test_feature_selection(table):
    selection, _ = training.train(table, SPEC)

    assert selection.verdicts[2] == PruningResult(
        "x3", "dropped", 1, "x1", pytest.approx(1)
    )
    assert selection.passed == {
        "Y": pytest.approx({"x1": 0.931589, "x2": 0.469334}, abs=1e-6),
        "Z": pytest.approx({"x1": -0.771429, "x2": 0.502953, "x4": 0.261861}, abs=1e-6),
    }


def test_coefficients_and_summary(spark, table):
    models = training.fit_per_trait(table, {"Y": ["x1", "x2"]}, SPEC)

    coefficients = [
        ("Y", "(Intercept)", 0.585227, 0.361425, 1.619222, 0.203836),
        ("Y", "x1", 0.975852, 0.074077, 13.173431, 0.000945),
        ("Y", "x2", 0.615057, 0.118546, 5.188327, 0.013905),
    ]
    assert_same_rows(
        reports.coefficient_table(spark, models), coefficients, tolerance=1e-6
    )
    fit_stats = (6, 2, 3, 0.986750, 0.977916, 0.306958, 111.706030, 0.001525)
    quartiles = (-0.309659, -0.139915, -0.038352, 0.163352, 0.329545)
    summary_df = reports.summary_table(table, models, SPEC)
    assert_same_rows(summary_df, [("Y", *fit_stats, *quartiles)], tolerance=1e-6)


def test_fits_multiple_targets_on_shared_features(table):
    models = training.fit_jointly(table, ModelSpec(("x1", "x2"), SPEC.targets))

    predictions_df = scoring.predict(table.filter(SPEC.unrated), models, SPEC)
    assert_same_rows(
        predictions_df, [(7, 9.261364, 1.329545), (8, None, None)], tolerance=1e-6
    )


def test_fit_handles_collinear_features_and_intercept_only_model():
    estimates = [
        term.estimate
        for term in fit(make_moments(ROWS), "y", ["x1", "x3"]).coefficients()
    ]

    assert estimates == pytest.approx(
        [1.733333, 1.028571, math.nan], abs=1e-6, nan_ok=True
    )
    assert fit(make_moments(ROWS), "y", []).intercept == pytest.approx(5.333333)


def test_confidence_band(table):
    points_df = table.filter(SPEC.rated).selectExpr(
        "1 AS line", "double(x1) AS x", "double(y) AS y"
    )
    first_step_df = trend_bands(points_df, ["line"]).filter("step = 0")
    assert_same_rows(
        first_step_df, [(1, 0, 1.0, 2.761905, 1.074975, 4.448835)], tolerance=1e-6
    )


def test_fit_is_numerically_stable_with_extreme_scales_and_offsets(spark):
    df = spark.range(0, 3000, 1, 24).selectExpr(
        "1e9D + id % 7 AS huge",
        "1e-9D * (id % 11) AS tiny",
        "0.1D AS constant",
        "2D * (id % 7) - 3D * (id % 11) AS y",
    )
    many_batches_and_partitions_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.shuffle.partitions": "100",
    }
    with session_settings(spark, many_batches_and_partitions_conf):
        moments = collect_moments(df, {"all": RowSet(df.columns)})["all"]

    model = fit(moments, "y", ["constant", "huge", "tiny"])
    assert model.estimated == ("huge", "tiny")
    assert model.slopes == pytest.approx([2, -3e9], rel=1e-8)


@settings(deadline=None, database=None)
@given(small_matrices, st.integers(0, 12))
def test_moments_are_independent_of_partitioning(matrix, split):
    (merged,) = merge_each(
        [compute_moments(matrix[:split])], [compute_moments(matrix[split:])]
    )
    for actual, expected in zip(merged, compute_moments(matrix), strict=True):
        assert actual == pytest.approx(expected, abs=1e-9)


@settings(deadline=None, database=None)
@given(small_matrices, st.floats(0.05, 0.95))
def test_retained_feature_correlations_do_not_exceed_cutoff(matrix, cutoff):
    moments = make_moments(matrix)
    corr_matrix = moments.select(
        get_retained_features(prune(moments, cutoff))
    ).correlation()
    assert np.abs(np.triu(corr_matrix, 1)).max(initial=0) <= cutoff


@settings(deadline=None, database=None)
@given(small_matrices)
def test_fit_matches_numpy_rank_and_rss(matrix):
    design = np.column_stack([np.ones(len(matrix)), matrix[:, :-1]])
    y = matrix[:, -1]
    expected_rss = np.square(
        y - design @ np.linalg.lstsq(design, y, rcond=1e-10)[0]
    ).sum()

    model = fit(make_moments(matrix), COLUMNS[-1], COLUMNS[:-1])

    assert len(model.estimated) + 1 == np.linalg.matrix_rank(design)
    assert model.rss == pytest.approx(expected_rss, abs=1e-7)
