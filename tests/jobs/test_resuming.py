"""Tests that upserts and streams produce the same rows regardless of arrival order or crashes."""

import itertools
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute_force
from tests.support.awkward import make_edge_case_tables
from tests.support.data import (
    Data,
    assert_same_rows,
    settings,
    count_shuffled_rows,
    write_tables,
)
from traitlens.models.training import load_models
from traitlens.operators import words
from traitlens.plans import incremental, incremental_sql
from traitlens.plans.features import vlogger_table
from traitlens.plans.ingest_sql import CHECKED_LINES, INGEST_SCORE_FILES
from traitlens.plans.regression import fit_trait_models
from traitlens.runtime.sizing import WORD_LIST_LIMIT_SETTING
from traitlens.runtime.storage import glob_paths, get_shared_folder
from traitlens.sources import batch_tables
from traitlens.sources.outputs import write_version
from traitlens.sources.tables import Tables
from traitlens.streaming import jobs, jobs_sql, trackers

INCREMENTAL_TABLES = ("transcripts", "side_files")
MARCH = datetime(2025, 3, 10)

UPSERT_JOBS = [
    (incremental.upsert_trait_scores, incremental_sql.UPSERT_TRAIT_SCORES),
    (incremental.upsert_latest_transcripts, incremental_sql.UPSERT_LATEST_TRANSCRIPTS),
    (incremental.refresh_emotion_profiles, incremental_sql.REFRESH_EMOTION_PROFILES),
]
STREAMING_JOBS = [
    (jobs.stream_frequent_words, jobs_sql.STREAM_FREQUENT_WORDS),
    (jobs.stream_daily_emotions, jobs_sql.STREAM_DAILY_EMOTIONS),
    (jobs.stream_style_features, jobs_sql.STREAM_STYLE_FEATURES),
    (jobs.stream_side_file_checks, jobs_sql.STREAM_SIDE_FILE_CHECKS),
]


class Stopped(Exception):
    """Raised to simulate a crash of the whole application."""


def make_job_params(pairs):
    return [pytest.param(job, statement, id=job.__name__) for job, statement in pairs]


def simulate_deliveries(spark, folder, count=3):
    """Yield the dataset after each of `count` deliveries, each spanning the full time range."""
    tables = make_edge_case_tables()
    write_tables(
        folder,
        {name: rows for name, rows in tables.items() if name not in INCREMENTAL_TABLES},
    )
    for i in range(count):
        write_tables(
            folder,
            {name: tables[name][i::count] for name in INCREMENTAL_TABLES},
            str(i),
        )
        yield Data(spark, folder)


def run_until_crash(monkeypatch, data, job, output, after_writes=1):
    """Run a job and simulate a crash as soon as `after_writes` writes have completed."""
    write_counter = itertools.count(1)

    def write_then_crash(*args):
        version = write_version(*args)
        if next(write_counter) == after_writes:
            raise Stopped("stopped by the test")
        return version

    with monkeypatch.context() as patch:
        patch.setattr(batch_tables, "write_version", write_then_crash)
        with pytest.raises(
            (Stopped, StreamingQueryException), match="stopped by the test"
        ):
            data.run(job, output)


@pytest.mark.parametrize(
    ("job", "statement"), make_job_params(UPSERT_JOBS + STREAMING_JOBS)
)
def test_results_are_unaffected_by_late_files_and_crashes(
    spark, cluster_like, tmp_path, monkeypatch, job, statement
):
    output = str(tmp_path / "output")
    deliveries = simulate_deliveries(spark, tmp_path / "data")

    data = next(deliveries)
    assert_same_rows(data.run(job, output), data.sql(statement))
    run_until_crash(monkeypatch, next(deliveries), job, output)
    data = next(deliveries)
    assert_same_rows(data.run(job, output), data.sql(statement))

    versions_before = set(tmp_path.glob("output/*/v*"))
    assert_same_rows(data.run(job, output), data.sql(statement))
    assert set(tmp_path.glob("output/*/v*")) == versions_before


def test_refresh_resumes_from_first_incomplete_month(awkward, tmp_path, monkeypatch):
    job = incremental.refresh_emotion_profiles
    output = str(tmp_path)

    def list_merged_months():
        return [path.name[14:21] for path in sorted(tmp_path.glob("emotion_counts/v*"))]

    # Each month writes its file list, then its counts. Crash between the third month's two writes.
    run_until_crash(monkeypatch, awkward, job, output, after_writes=5)
    assert list_merged_months() == ["2025-02", "2025-03"]
    refreshed = awkward.run(job, output)
    assert_same_rows(refreshed, awkward.sql(incremental_sql.REFRESH_EMOTION_PROFILES))
    assert list_merged_months() == ["2025-02", "2025-03", "2025-04"]


def test_late_file_is_merged_without_reading_or_shuffling_processed_texts(
    spark, cluster_like, tmp_path
):
    def make_transcripts(file_ids):
        return {
            "transcripts": [(f"{n}.txt", "V1", f"text {n}", MARCH) for n in file_ids]
        }

    target_table = incremental.current_transcripts(spark, str(tmp_path))

    def merge_pending():
        transcripts = Tables(spark, str(tmp_path))["transcripts"]
        ((batch_id, batch_df),) = incremental.pending_batches(
            transcripts, target_table, "month"
        )
        target_table.apply(batch_df, batch_id)
        return batch_df.select("text")

    write_tables(tmp_path, make_transcripts(range(500)), "early")
    merge_pending()
    write_tables(tmp_path, make_transcripts([500]), "late")
    late_in_new_part = merge_pending()
    assert count_shuffled_rows(late_in_new_part, "text") == 0
    scan = late_in_new_part._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1
    assert_same_rows(late_in_new_part, [("text 500",)])

    write_tables(tmp_path, make_transcripts([*range(500), 501]), "early")
    late_in_rewritten_part = merge_pending()
    assert count_shuffled_rows(late_in_rewritten_part, "text") == 1
    assert_same_rows(late_in_rewritten_part, [("text 501",)])


def test_all_late_files_are_merged_when_part_file_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "_MAX_NAMED_PARTS", 2)
    target_table = incremental.current_transcripts(spark, str(tmp_path))

    for names in ("a", "bcd"):
        for name in names:
            write_tables(tmp_path, {"transcripts": [(name, "V1", name, MARCH)]}, name)
        transcripts = Tables(spark, str(tmp_path))["transcripts"]
        ((batch_id, batch_df),) = incremental.pending_batches(
            transcripts, target_table, "month"
        )
        target_table.apply(batch_df, batch_id)

        assert_same_rows(batch_df.select("text"), [(name,) for name in names])


def test_score_upsert_quarantines_each_invalid_line_once(spark, tmp_path, monkeypatch):
    job = incremental.upsert_trait_scores
    output = str(tmp_path / "output")
    tables = make_edge_case_tables()
    malformed_file = (
        "broken.csv",
        "scores",
        "vlogId Extr\nV1 high\n",
        datetime(2020, 1, 1),
    )
    tables["side_files"] = [*tables["side_files"], malformed_file]
    data = Data(spark, write_tables(tmp_path / "data", tables))

    # The three writes are the initial table, the first batch's file list and its quarantined rows.
    run_until_crash(monkeypatch, data, job, output, after_writes=3)
    for name in ("late", "later"):
        write_tables(
            data.folder, {"side_files": [(f"{name}.csv", *malformed_file[1:])]}, name
        )
        data.run(job, output)

    invalid_lines_sql = f"""
        SELECT file_path, line_no, line FROM ({CHECKED_LINES})
        ANTI JOIN ({INGEST_SCORE_FILES}) USING (file_path, line_no) WHERE kind = 'scores'
    """
    quarantined = incremental.quarantined_score_lines(spark, output)
    assert_same_rows(quarantined.drop("reason"), data.sql(invalid_lines_sql))


def test_streams_run_many_batches_without_broadcasts_or_leaked_staging_dirs(
    awkward, cluster_like, tmp_path, monkeypatch
):
    spark = awkward.spark
    output = str(tmp_path / "output")
    awkward.run(fit_trait_models, output)
    *_, data = simulate_deliveries(spark, tmp_path / "data", count=20)
    tables = Tables(spark, str(data.folder))
    vloggers = tables["vloggers"]
    word_lists = tables.word_lists()
    models = load_models(spark, f"{output}/models")
    complete_versions_spy = Mock(wraps=batch_tables.complete_versions)
    salted_join_spy = Mock(wraps=words.salted_join)
    monkeypatch.setattr(batch_tables, "complete_versions", complete_versions_spy)
    monkeypatch.setattr(words, "salted_join", salted_join_spy)
    staging_glob = f"{get_shared_folder(spark)}/traitlens/stage-*"
    initial_staging_count = len(glob_paths(spark, staging_glob))

    with settings(
        spark, {WORD_LIST_LIMIT_SETTING: "0", "spark.sql.codegen.wholeStage": "false"}
    ):
        transcripts = tables.stream("transcripts", batch_bytes=1)
        queries = [
            trackers.track_word_counts(
                transcripts, vloggers, word_lists.stop_words, output
            ),
            trackers.track_daily_emotions(transcripts, vloggers, word_lists, output),
            trackers.track_style_features(
                transcripts, vloggers, word_lists.stop_words, output
            ),
            trackers.track_predictions(
                transcripts, data.run(vlogger_table), word_lists, models, output
            ),
        ]
        for query in queries:
            query.awaitTermination()

    assert [query.lastProgress.batchId for query in queries] == [19] * 4
    # Versions are listed once for each of five tables, and only the unrated vloggers stay staged.
    assert complete_versions_spy.call_count == 5
    assert len(glob_paths(spark, staging_glob)) == initial_staging_count + 1
    assert (
        sum(call.args[2] == ["word"] for call in salted_join_spy.call_args_list)
        >= 4 * 20
    )
    frequent_words = trackers.word_count_table(spark, output).read().where("n >= 370")
    assert_same_rows(frequent_words, data.sql(jobs_sql.STREAM_FREQUENT_WORDS))
    daily_emotions = trackers.daily_emotion_table(spark, output).read()
    assert_same_rows(daily_emotions, data.sql(jobs_sql.STREAM_DAILY_EMOTIONS))
    style_features = trackers.style_table(spark, output).read().drop("n_stop")
    assert_same_rows(style_features, data.sql(jobs_sql.STREAM_STYLE_FEATURES))
    predictions = trackers.prediction_table(spark, output).read()
    assert_same_rows(predictions, _predictions_with_file_counts(awkward))


def test_streaming_predictions_match_batch_predictions(
    awkward, cluster_like, tmp_path, monkeypatch
):
    job = jobs.stream_trait_predictions
    output = str(tmp_path / "output")
    awkward.run(fit_trait_models, output)
    deliveries = simulate_deliveries(awkward.spark, tmp_path / "data")

    next(deliveries).run(job, output)
    run_until_crash(monkeypatch, next(deliveries), job, output)
    assert_same_rows(
        next(deliveries).run(job, output), _predictions_with_file_counts(awkward)
    )


def test_stream_fits_models_when_none_are_saved(sample):
    result = sample.run(jobs.stream_trait_predictions)
    assert_same_rows(result, _predictions_with_file_counts(sample))


def test_active_stream_processes_micro_batches_and_quarantines_each_invalid_line_once(
    spark, tmp_path
):
    output = str(tmp_path / "output")
    deliveries = simulate_deliveries(spark, tmp_path / "data")
    side_files = Tables(spark, str(next(deliveries).folder)).stream(
        "side_files", batch_bytes=1
    )
    *_, data = deliveries

    query = trackers.track_side_files(side_files, output, every="10 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()

    quarantine = trackers.quarantine_table(spark, output)
    assert quarantine.applied_batches() == {"0", "1", "2"}
    invalid_lines = data.sql(
        f"SELECT file_path, line_no, line FROM ({CHECKED_LINES}) WHERE NOT good"
    )
    assert_same_rows(quarantine.read().drop("reason"), invalid_lines)


def _predictions_with_file_counts(data):
    counts = data.sql(
        "SELECT vlog_id, count(*) AS n_files FROM transcripts GROUP BY vlog_id"
    )
    return counts.to_pandas().merge(
        brute_force.predictions(data.features).reset_index()
    )
