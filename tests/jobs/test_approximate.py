"""Test that sketch-based approximations stay within their error bounds."""

import numpy as np
import pytest

from tests.support.data import to_pandas_df
from traitlens.plans import corpus, features
from traitlens.plans.corpus_sql import REMOVE_STOP_WORDS, WORD_COUNTS
from traitlens.schema import FEATURES


@pytest.fixture(params=["large_sample", "awkward"])
def data(request):
    """Use the large sample instead of the default, since sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def test_approx_frequent_words_within_error_bounds(data):
    counts = data.sql(
        f"SELECT word, count(*) AS n FROM ({REMOVE_STOP_WORDS}) GROUP BY word"
    )
    exact = counts.to_pandas().set_index("word").n
    approx = to_pandas_df(data.run(corpus.approx_frequent_words)).set_index(
        "word", verify_integrity=True
    )
    total = exact.sum()

    assert set(approx.n_tokens) == {total}
    assert set(exact.index[exact >= 0.001 * total]) <= set(approx.index)
    assert exact[approx.index].min() >= 0.0005 * total
    assert (approx.n_estimate - exact[approx.index]).abs().max() <= 0.0002 * total


def test_approx_vocabulary_size_within_error_bounds(data):
    query = f"SELECT vlog_id, sum(n)::BIGINT AS n, count(*) AS size FROM ({WORD_COUNTS}) GROUP BY 1"
    exact = data.sql(query).to_pandas()
    joined = to_pandas_df(data.run(corpus.approx_vocabulary_size)).merge(
        exact, how="outer"
    )
    error = (joined.n_words_estimate - joined["size"]).abs()

    assert joined.n_tokens.equals(joined.n)
    assert joined.n_words_estimate.between(1, joined.n).all()
    assert (error <= 0.05 * joined["size"] + 2).all()


def test_approx_feature_quantiles_within_error_bounds(data):
    approx = to_pandas_df(
        data.run_on_features(features.approx_feature_quantiles)
    ).sort_values("percent")

    assert set(approx.feature) == set(FEATURES)
    for feature, rows in approx.groupby("feature"):
        values = np.sort(data.features[feature].dropna())
        n = len(values)
        probabilities = rows.percent / 100
        quantiles = rows["quantile"]
        assert rows.percent.tolist() == [1, 25, 50, 75, 99]
        assert set(rows.n) == {n}
        assert quantiles.is_monotonic_increasing
        assert (
            values.searchsorted(quantiles, "left") <= (probabilities + 0.001) * n + 1
        ).all()
        assert (
            values.searchsorted(quantiles, "right") >= (probabilities - 0.001) * n - 1
        ).all()
