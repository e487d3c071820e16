"""Test the jobs that read raw input files."""

import io
from collections import Counter

import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.awkward import make_edge_case_tables
from tests.support.data import assert_same_rows, assert_submission, to_pandas_df
from tests.support.raw_files import write_file, write_raw_files
from tests.support.stores import to_viewfs_path
from traitlens.plans.from_files import (
    predict_custom_targets_with_custom_lexicon,
    predict_traits_from_audiovisual,
    predict_traits_from_files,
)
from traitlens.plans.ingest import ingest_lexicons, ingest_transcript_folder
from traitlens.schema import EMOTIONS, MEASUREMENTS, WORD_LIST_TABLES
from traitlens.sources.outputs import read_table

# "NA" cannot be the null marker because it is a gender value in the edge-case data.
MISSING = "?"


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    return str(
        write_raw_files(
            tmp_path_factory.mktemp("raw files"), make_edge_case_tables(), MISSING
        )
    )


def test_main_job_writes_predictions_and_reports(awkward, cluster_like, raw, tmp_path):
    spark, table = awkward.spark, awkward.features

    actual = predict_traits_from_files(spark, raw, raw, str(tmp_path), missing=MISSING)

    expected = brute_force.submission(brute_force.predictions(table))
    assert_same_rows(actual, expected)
    assert_submission(tmp_path, "Expected", expected)
    assert_same_rows(
        read_table(spark, f"{tmp_path}/pruned_features"),
        brute_force.prune_features(table),
    )
    r2_rows = [
        (trait, model.r2)
        for trait, model in brute_force.fit_trait_models(table).items()
    ]
    assert_same_rows(
        read_table(spark, f"{tmp_path}/model_summary").select("trait", "r2"), r2_rows
    )


def test_main_job_reads_and_writes_remote_storage(awkward, raw, tmp_path):
    source, target = (to_viewfs_path(awkward.spark, path) for path in (raw, tmp_path))

    actual = predict_traits_from_files(
        awkward.spark, source, source, target, missing=MISSING
    )

    expected = brute_force.submission(brute_force.predictions(awkward.features))
    assert_same_rows(actual, expected)
    assert_submission(tmp_path, "Expected", expected)


def test_main_job_overwrites_existing_and_partial_submissions(awkward, raw, tmp_path):
    write_file(
        tmp_path / "predictions.csv/part-00000.csv", "Id,Expected\nOLD_Agr,1.0\n"
    )
    write_file(tmp_path / "predictions.csv/_SUCCESS", "")
    write_file(
        tmp_path / "_versions/predictions.csv/v000002/part-00000.csv",
        "Id,Expected\nCUT",
    )
    thresholds = {"cutoff": 0.5, "threshold": 0.3}

    predict_traits_from_files(
        awkward.spark, raw, raw, str(tmp_path), missing=MISSING, **thresholds
    )

    expected = brute_force.submission(
        brute_force.predictions(awkward.features, **thresholds)
    )
    assert_submission(tmp_path, "Expected", expected)


def test_main_job_infers_measurement_columns_from_header(awkward, tmp_path, caplog):
    # These names collide with other columns and each other, and the id column is not first.
    names = {
        "joy": "pause_len",
        "Level": "time_speaking",
        "level": "bit_rate",
        "a`b.c": "pitch_sd",
    }
    raw = str(write_raw_files(tmp_path / "raw", make_edge_case_tables(), MISSING))
    measurements = awkward.features[list(names.values())].set_axis(list(names), axis=1)
    measurements.insert(1, "vlogId", measurements.index)
    measurements.to_csv(f"{raw}/audiovisual.csv", sep=" ", na_rep=MISSING, index=False)

    with caplog.at_level("INFO", "traitlens"):
        predict_traits_from_files(
            awkward.spark, raw, raw, str(tmp_path), missing=MISSING, parts=1
        )

    table = brute_force.with_measurements(
        awkward.features, measurements.drop(columns="vlogId")
    )
    assert_submission(
        tmp_path, "Expected", brute_force.submission(brute_force.predictions(table))
    )
    assert (tmp_path / "predictions.csv").is_file()
    assert caplog.messages[-1] == f"Wrote {tmp_path}/predictions.csv"
    reported = set(
        to_pandas_df(read_table(awkward.spark, f"{tmp_path}/pruned_features")).feature
    )
    assert {"joy", "joy_", "a_b_c"} < reported and len(reported) == 26


def test_infers_targets_from_header_and_emotions_from_lexicon(awkward, tmp_path):
    # These names collide with other columns and each other, and the id column is not first.
    tags = [
        "Calm",
        "calm",
        "calm",
        "it's ${x}",
        "0",
        "",
        "prop_i",
        "bit.rate",
        "warm`th",
        "é",
    ]
    tag_map = dict(zip(EMOTIONS, tags, strict=True))
    lexicon = [
        (word, tag_map.get(tag, tag))
        for word, tag in make_edge_case_tables()["emotion_lexicon"]
    ]
    tables = make_edge_case_tables() | {"emotion_lexicon": lexicon}
    raw = str(write_raw_files(tmp_path / "raw", tables, MISSING))
    base = awkward.features
    targets = {
        "warm`th": base.agr,
        "Drive.1": base.extr + base.opn,
        "drive.1": base.cons,
    }
    targets |= {
        "gender": base.emot,
        "trait": -base.extr,
        "self control": base.cons + base.emot,
    }
    scores = pd.DataFrame(targets)
    scores.insert(1, "vlogId", scores.index)
    scores.to_csv(f"{raw}/scores.csv", sep=" ", na_rep=MISSING, index=False)

    actual = predict_custom_targets_with_custom_lexicon(
        awkward.spark, raw, raw, str(tmp_path), missing=MISSING
    )

    table = brute_force.with_lexicon(awkward, lexicon, tmp_path / "stand-ins")
    expected = brute_force.custom_submission(table, targets)
    assert_same_rows(actual, expected)
    assert_submission(tmp_path, "Expected", expected)
    assert set(
        to_pandas_df(read_table(awkward.spark, f"{tmp_path}/model_summary")).trait
    ) == set(targets)
    reported = set(
        to_pandas_df(read_table(awkward.spark, f"{tmp_path}/pruned_features")).feature
    )
    assert {"Calm", "calm_", "Unusual", "prop_i_", "_"} < reported and len(
        reported
    ) == 25 + 9


@pytest.mark.parametrize("header", ["vlogId", "vlogId calm calm", "id calm", ""])
def test_score_file_requires_id_and_unique_target_columns(spark, raw, tmp_path, header):
    write_file(tmp_path / "in/gender.csv", "vlogId gender\nV1 Male\n")
    write_file(tmp_path / "in/scores.csv", f"{header}\n")

    with pytest.raises(ValueError, match="scores.csv"):
        predict_custom_targets_with_custom_lexicon(
            spark, f"{tmp_path}/in", raw, f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_main_job_fails_on_missing_column_before_writing(spark, raw, tmp_path):
    write_file(tmp_path / "in/gender.csv", "vlogId gender\nV1 Male\n")
    write_file(tmp_path / "in/scores.csv", "vlogId Extr Agr Cons Emot\nV1 1 2 3 4\n")

    with pytest.raises(ValueError, match=r"scores.csv lacks the columns \['Open'\]"):
        predict_traits_from_files(spark, f"{tmp_path}/in", raw, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("features", [MEASUREMENTS, ("bit_rate", "time_speaking")])
def test_audiovisual_job(awkward, raw, tmp_path, features):
    predictions = brute_force.measurement_predictions(awkward, features)
    paths = (f"{raw}/audiovisual.csv", f"{raw}/scores.csv", str(tmp_path))

    actual = predict_traits_from_audiovisual(awkward.spark, *paths, features, MISSING)

    assert actual.columns == ["id", "value"]
    assert_same_rows(actual, brute_force.submission(predictions))
    assert_submission(tmp_path, "value", brute_force.submission(predictions))


def test_transcript_folder_round_trip(spark, raw, tmp_path):
    expected = []
    for file_path, vlog_id, text, _ in make_edge_case_tables()["transcripts"]:
        if text is not None:
            lines = [
                line.removesuffix("\n") for line in io.StringIO(text, newline=None)
            ]
            expected.append((file_path, vlog_id, "\n".join(lines), len(lines)))

    assert_same_rows(
        ingest_transcript_folder(spark, f"{raw}/transcripts", str(tmp_path)), expected
    )
    assert_same_rows(read_table(spark, f"{tmp_path}/corpus"), expected)


def test_word_list_round_trip(spark, raw, tmp_path):
    expected = [
        (source, word, str(tag), tag if source == "valence" else None, count)
        for source, table in WORD_LIST_TABLES.items()
        for (word, tag), count in Counter(make_edge_case_tables()[table]).items()
    ]

    assert_same_rows(ingest_lexicons(spark, raw, str(tmp_path)), expected)
    assert_same_rows(read_table(spark, f"{tmp_path}/word_lists"), expected)
