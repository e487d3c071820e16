"""Test confidence bands and scatter plot sampling."""

import numpy as np
import pandas as pd

from tests.support.brute_force import CommonsMath, LeastSquares
from tests.support.data import assert_same_rows, to_pandas_df
from traitlens.plans import charts
from traitlens.plans.charts_sql import CHART_POINTS

SERIES_COLUMNS = ["feature", "trait", "gender"]


def test_confidence_bands_match_reference(data):
    expected = []
    for series_key, points in (
        data.sql(CHART_POINTS).to_pandas().groupby(SERIES_COLUMNS)
    ):
        if points.x.nunique() == 1:
            continue
        grid = pd.DataFrame({"x": np.linspace(points.x.min(), points.x.max(), 80)})
        fit = np.polyval(np.polyfit(points.x, points.y, 1), grid.x)
        margin = np.nan
        if len(points) > 2:
            model = LeastSquares(points, "y", ["x"])
            t_critical = CommonsMath(data.spark).t_quantile(0.975, model.df)
            margin = t_critical * np.sqrt(model.variance * model.leverage(grid))
        band_rows = zip(range(80), grid.x, fit, fit - margin, fit + margin, strict=True)
        expected += [(*series_key, *row) for row in band_rows]
    assert_same_rows(data.run_on_features(charts.gender_trend_bands), expected)


def test_series_smaller_than_sample_size_keeps_all_points(awkward):
    n_group_expr = "count(*) OVER (PARTITION BY feature, gender) AS n_group"
    query = f"SELECT *, {n_group_expr} FROM ({CHART_POINTS})"
    assert_same_rows(
        awkward.run_on_features(charts.sample_scatter_points), awkward.sql(query)
    )


def test_samples_are_representative_of_each_series(large_sample):
    sampled = to_pandas_df(large_sample.run_on_features(charts.sample_scatter_points))
    points = large_sample.sql(CHART_POINTS).to_pandas()
    samples = sampled.groupby(SERIES_COLUMNS)
    series = points.groupby(SERIES_COLUMNS)

    assert len(sampled.merge(points)) == len(sampled.drop_duplicates()) == len(sampled)
    assert samples.size().equals(series.size().clip(upper=500))
    assert samples.n_group.max().equals(series.size())
    for axis in "xy":
        mean_diffs = (samples[axis].mean() - series[axis].mean()).abs()
        assert (mean_diffs <= series[axis].std(ddof=0) / 4).all()


def test_sampling_is_deterministic_for_fixed_seed(awkward, request):
    def collect_sample(seed):
        points = awkward.run_on_features(
            charts.sample_scatter_points, size=20, seed=seed
        )
        return set(points.collect())

    baseline = collect_sample(seed=1)
    assert collect_sample(seed=2) != baseline
    request.getfixturevalue("cluster_like")
    assert collect_sample(seed=1) == baseline
