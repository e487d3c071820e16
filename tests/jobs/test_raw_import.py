"""Tests that jobs give the same results on an imported raw folder as on its source tables."""

import pytest

from tests.support.awkward import make_edge_case_tables
from tests.support.data import Data, assert_same_rows
from tests.support.raw_files import write_file, write_raw_files
from tests.support.stores import to_viewfs_path
from traitlens.plans import features, features_sql, incremental, incremental_sql
from traitlens.plans.raw_import import import_raw_folder
from traitlens.sources.outputs import read_table
from traitlens.sources.tables import Tables
from traitlens.streaming import jobs, jobs_sql

# "NA" can't be the null marker: one vlogger in the edge-case data has it as their gender.
MISSING = "?"


def test_remote_import_produces_same_feature_table(awkward, tmp_path):
    spark = awkward.spark
    root = to_viewfs_path(awkward.spark, tmp_path)
    write_raw_files(tmp_path / "raw", make_edge_case_tables(), MISSING)

    report = import_raw_folder(
        spark, f"{root}/raw", f"{root}/raw", f"{root}/data", MISSING
    )

    readable_rows = (
        row for row in make_edge_case_tables()["transcripts"] if row[2] is not None
    )
    expected = [
        (path, vlog_id, "added", len(text.encode()))
        for path, vlog_id, text, _ in readable_rows
    ]
    assert_same_rows(report, expected)
    assert_same_rows(read_table(spark, f"{root}/data/import_report"), expected)
    assert "valence_lexicon" in Tables(spark, f"{root}/data")
    table = features.feature_table(spark, f"{root}/data")
    assert_same_rows(table, awkward.sql(features_sql.FEATURE_TABLE))


def test_upserts_and_streams_pick_up_newly_imported_files(spark, tmp_path):
    tables = make_edge_case_tables()
    output = f"{tmp_path}/out"
    initial_tables = tables | {"transcripts": tables["transcripts"][::2]}
    raw_dir = write_raw_files(tmp_path / "raw", initial_tables, MISSING)
    data = Data(spark, tmp_path / "data")
    (raw_dir / "valence_lexicon.csv").unlink()
    downstream_jobs = {
        jobs.stream_style_features: jobs_sql.STREAM_STYLE_FEATURES,
        incremental.refresh_emotion_profiles: incremental_sql.REFRESH_EMOTION_PROFILES,
    }

    for late_rows in [], tables["transcripts"][1::2]:
        for path, _, text, _ in late_rows:
            write_file(raw_dir / "transcripts" / path, text or "")
        import_raw_folder(spark, str(raw_dir), str(raw_dir), str(data.folder), MISSING)

        for job, statement in downstream_jobs.items():
            assert_same_rows(data.run(job, output), data.sql(statement))
    assert data.sql("FROM transcripts").num_rows == len(tables["transcripts"])


def test_missing_column_fails_import_before_writing(spark, tmp_path):
    raw_dir = str(write_raw_files(tmp_path / "raw", make_edge_case_tables(), MISSING))
    write_file(tmp_path / "raw/scores.csv", "vlogId Extr Agr Cons Emot\nV1 1 2 3 4\n")

    with pytest.raises(ValueError, match=r"scores.csv lacks the columns \['Open'\]"):
        import_raw_folder(spark, raw_dir, raw_dir, f"{tmp_path}/data", MISSING)
    assert not (tmp_path / "data").exists()
