"""Test that every job with a reference SQL query returns the same rows as that query."""

import pytest

from tests.support.data import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    selected_jobs,
    settings,
)
from traitlens.plans import (
    charts,
    charts_sql,
    corpus,
    corpus_sql,
    features,
    features_sql,
    incremental,
    incremental_sql,
    ingest,
    ingest_sql,
    predictions,
    predictions_sql,
    selection,
    selection_sql,
    sentiment,
    sentiment_sql,
)
from traitlens.runtime.sizing import WORD_LIST_LIMIT_SETTING
from traitlens.streaming import jobs, jobs_sql

MODULES = [
    (corpus, corpus_sql),
    (sentiment, sentiment_sql),
    (features, features_sql),
    (charts, charts_sql),
    (selection, selection_sql),
    (ingest, ingest_sql),
    (predictions, predictions_sql),
    (incremental, incremental_sql),
    (jobs, jobs_sql),
]

# Each job's reference SQL is the constant with the job's name in uppercase.
JOB_SQL_CASES = [
    pytest.param(job, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in MODULES
    for name, job in vars(module).items()
    if getattr(job, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_and_results(request):
    """Run selected jobs on sample (default config) and edge-case (cluster-like config) data."""
    data = request.getfixturevalue(request.param)
    with settings(data.spark, CLUSTER_LIKE_CONF if request.param == "awkward" else {}):
        return data, data.run_together(selected_jobs(request))


@pytest.mark.parametrize(("job", "statement"), JOB_SQL_CASES)
def test_job_matches_reference_sql(data_and_results, job, statement):
    data, results = data_and_results
    expected = data.sql(statement)
    assert expected.num_rows > 0
    assert_same_rows(results[job].result(), expected)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(corpus.remove_stop_words, corpus_sql.REMOVE_STOP_WORDS, id="anti"),
        pytest.param(
            sentiment.valence_features, sentiment_sql.VALENCE_FEATURES, id="inner"
        ),
        pytest.param(features.feature_table, features_sql.FEATURE_TABLE, id="left"),
        pytest.param(
            jobs.stream_style_features, jobs_sql.STREAM_STYLE_FEATURES, id="stream"
        ),
    ],
)
def test_job_matches_sql_when_word_lists_exceed_broadcast_limit(
    awkward, cluster_like, job, statement
):
    with settings(awkward.spark, {WORD_LIST_LIMIT_SETTING: "0"}):
        assert_same_rows(awkward.run(job), awkward.sql(statement))
