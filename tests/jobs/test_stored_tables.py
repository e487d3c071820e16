"""Test the tables that batch jobs write in addition to the rows they return."""

import pytest

from tests.support import brute_force
from tests.support.data import assert_same_rows, write_tables
from traitlens.plans import features, ingest, sentiment
from traitlens.plans.features_sql import FEATURE_TABLE
from traitlens.plans.ingest_sql import CHECKED_LINES
from traitlens.plans.sentiment_sql import USUAL_EMOTION_HIT_MATRIX
from traitlens.schema import FEATURES
from traitlens.sources.outputs import read_table, replace_table


def test_split_writes_train_and_test_tables(awkward, tmp_path):
    awkward.run(features.split_train_test, str(tmp_path))

    train, test = (
        read_table(awkward.spark, f"{tmp_path}/{name}") for name in ("train", "test")
    )
    assert_same_rows(
        train, awkward.sql(f"FROM ({FEATURE_TABLE}) WHERE extr IS NOT NULL")
    )
    assert_same_rows(
        test, brute_force.unrated(awkward.features)[list(FEATURES)].reset_index()
    )


def test_feature_table_overwrites_previous_output(sample, awkward, tmp_path):
    for data in (sample, awkward):
        data.run(features.feature_table, str(tmp_path))

    stored_df = awkward.spark.read.parquet(f"{tmp_path}/feature_table")
    assert_same_rows(stored_df, awkward.sql(FEATURE_TABLE))


@pytest.mark.parametrize(
    ("job", "kind", "table"),
    [
        (ingest.ingest_score_files, "scores", "scores"),
        (ingest.ingest_gender_files, "gender", "gender"),
        (ingest.ingest_audiovisual_files, "audiovisual", "readings"),
    ],
)
def test_every_line_is_either_stored_or_quarantined(
    awkward, tmp_path, job, kind, table
):
    awkward.run(job, str(tmp_path))

    stored_df, quarantined_df = (
        read_table(awkward.spark, f"{tmp_path}/{name}").select("file_path", "line_no")
        for name in (table, f"{table}_quarantine")
    )
    lines = awkward.sql(
        f"SELECT file_path, line_no FROM ({CHECKED_LINES}) WHERE kind = '{kind}'"
    )
    assert_same_rows(stored_df.distinct().unionAll(quarantined_df), lines)


def test_hit_matrix_has_one_column_per_lexicon_category(sample, awkward):
    job = sentiment.emotion_hit_matrix
    assert_same_rows(sample.run(job), sample.sql(USUAL_EMOTION_HIT_MATRIX))

    matrix_df = awkward.run(job)
    assert_same_rows(matrix_df.drop("Unusual"), awkward.sql(USUAL_EMOTION_HIT_MATRIX))
    assert_same_rows(
        matrix_df.filter("Unusual > 0").select("vlog_id", "Unusual"), [("V1_A", 1)]
    )


def test_hit_matrix_resolves_column_name_collisions(spark, tmp_path):
    categories = {
        "a": "joy",
        "b": "Joy",
        "c": "0",
        "d": "vlog_id",
        "e": "no_emotion",
        "f": "",
    }
    text = " ".join(
        word for count, word in enumerate("abcdefg", 1) for _ in range(count)
    )
    tables = {
        "transcripts": [("V1.txt", "V1", text, None)],
        "vloggers": [("V1", None)],
        "stop_words": [],
        "emotion_lexicon": list(categories.items()),
        "polarity_lexicon": [("g", "positive")],
    }

    matrix_df = sentiment.emotion_hit_matrix(spark, str(write_tables(tmp_path, tables)))

    (stored_row,) = replace_table(matrix_df, f"{tmp_path}/matrix").collect()
    counts = {
        "joy_": 1,
        "Joy": 2,
        "0": 3,
        "vlog_id_": 4,
        "no_emotion_": 5,
        "_": 6,
        "no_emotion": 7,
    }
    assert stored_row.asDict() == {"vlog_id": "V1", **counts}
