"""Test PCA and feature reliability against in-memory NumPy and pandas implementations."""

import numpy as np
import pyarrow.parquet as pq

from tests.support import brute_force
from tests.support.data import Data, assert_same_rows, to_pandas_df
from traitlens.models.components import principal_components
from traitlens.models.moments import RowSet, collect_moments
from traitlens.operators.reliability import intraclass_correlations
from traitlens.plans.features import text_feature_reliability
from traitlens.plans.selection import feature_principal_components
from traitlens.runtime.literals import create_small_dataframe
from traitlens.schema import FEATURES, TEXT_FEATURES
from traitlens.sources.outputs import read_table


def test_principal_components_match_svd(data, tmp_path):
    actual = data.run_on_features(feature_principal_components, str(tmp_path))

    training = brute_force.complete_cases(data.features)[list(FEATURES)]
    training = training.loc[:, training.nunique() > 1]
    complete_rows = data.features.dropna(subset=list(FEATURES))[training.columns]
    standardised = (complete_rows - training.mean()) / training.std()
    _, singular_values, axes = np.linalg.svd(
        standardised.loc[training.index], full_matrices=False
    )
    variance_ratios = singular_values**2 / np.square(singular_values).sum()
    expected = []
    for component, (axis, ratio) in enumerate(
        zip(axes, variance_ratios, strict=True), 1
    ):
        if variance_ratios[: component - 1].sum() < 0.95:
            scores = standardised @ (
                axis * np.sign(axis[np.abs(axis).round(9).argmax()])
            )
            expected += [
                (vlog_id, component, score, ratio) for vlog_id, score in scores.items()
            ]
    assert_same_rows(actual, expected, tolerance=1e-8)
    stored = to_pandas_df(read_table(data.spark, f"{tmp_path}/principal_components"))
    np.testing.assert_allclose(stored.sd, training.std()[stored.feature])


def test_constant_features_produce_no_components(spark):
    df = create_small_dataframe(
        spark, [("V1", 1.0), ("V2", 1.0)], "vlog_id string, x double"
    )

    components = principal_components(collect_moments(df, {0: RowSet(["x"])})[0], 0.95)

    assert (
        components.scores(df, "vlog_id").isEmpty()
        and components.as_table(spark).isEmpty()
    )


def test_intraclass_correlations_match_hand_computed_values(spark):
    rows = [
        ("V1", 1.0, 0.1, 5.0, None),
        ("V1", 3.0, 0.1, 6.0, None),
        ("V2", 6.0, 0.1, 7.0, None),
        ("V2", 7.0, 0.1, None, None),
        ("V2", 8.0, 0.1, None, None),
        ("V3", 50.0, 0.7, 1.0, 1.0),
    ]
    df = create_small_dataframe(
        spark, rows, "vlog_id string, a double, b double, c double, d double"
    )

    expected = [
        ("a", 2, 5, 30.0, 4 / 3, (30 - 4 / 3) / (30 + 1.4 * 4 / 3)),
        ("b", 2, 5, 0.0, 0.0, None),
        ("c", 1, 2, None, None, None),
        ("d", 0, 0, None, None, None),
    ]
    assert_same_rows(intraclass_correlations(df, list("abcd")), expected, tolerance=0)


def test_text_feature_reliability_matches_per_transcript_reference(data, tmp_path):
    texts_sql = """
        SELECT DISTINCT vlog_id || '/' || md5(text) AS vlog_id, text
        FROM transcripts SEMI JOIN vloggers USING (vlog_id) WHERE text IS NOT NULL
    """
    overrides = {
        "transcripts": f"SELECT *, vlog_id AS file_path, now() AS modified_at FROM ({texts_sql})",
        "vloggers": f"SELECT vlog_id, 'Male' AS gender FROM ({texts_sql})",
    }
    unchanged = (
        "trait_scores",
        "audiovisual",
        "stop_words",
        "emotion_lexicon",
        "polarity_lexicon",
    )
    for name, statement in (
        overrides | {name: f"FROM {name}" for name in unchanged}
    ).items():
        pq.write_table(data.sql(statement), tmp_path / f"{name}.parquet")
    per_text = Data(data.spark, tmp_path).features.rename(
        lambda key: key.rpartition("/")[0]
    )

    expected = []
    for feature in TEXT_FEATURES:
        values = per_text[feature].dropna()
        values = values[values.index.duplicated(keep=False)]
        groups = values.groupby(level=0)
        sizes = groups.size()
        k = groups.ngroups
        n = len(values)
        statistics = [np.nan] * 3
        if k > 1:
            msb = (sizes * (groups.mean() - values.mean()) ** 2).sum() / (k - 1)
            msw = ((sizes - 1) * groups.var()).sum() / (n - k)
            effective_group_size = (n - (sizes**2).sum() / n) / (k - 1)
            statistics = (
                msb,
                msw,
                (msb - msw) / (msb + (effective_group_size - 1) * msw),
            )
        expected.append((feature, k, n, *statistics))
    assert_same_rows(data.run(text_feature_reliability), expected)
