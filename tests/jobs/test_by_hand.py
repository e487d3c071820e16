"""Test descriptive jobs against hand-computed results for five synthetic vloggers.

The known vloggers' transcripts contain 15 tokens. Removing the stop words "i" and "the" leaves:
A: glad glad grim rain; B: glad grim grim odd; C: meh. D has no readable text and E has no file.
"""

import math
from datetime import datetime
from functools import partial

import pyarrow.compute as pc
import pytest

from tests.support.data import Data, assert_same_rows, selected_jobs, write_tables
from traitlens.plans import charts, corpus, features, ingest, selection, sentiment

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)
TABLES = {
    "transcripts": [
        ("1/A.txt", "A", "I glad, GLAD grim", EARLY),
        ("10/A.txt", "A", "the rain", EARLY),
        ("2/B.txt", "B", "i i glad grim grim odd", EARLY),
        ("2/C.txt", "C", "The meh the", EARLY),
        ("2/D.txt", "D", None, EARLY),
        ("2/a.txt", "a", "glad glad unheard", EARLY),
        ("3/D.txt", "D", "", EARLY),
    ],
    "vloggers": [
        *[("A", "Male")] * 2,
        ("B", "Female"),
        ("C", "Male"),
        ("D", "x"),
        ("E", "Female"),
    ],
    "trait_scores": [
        *[("A", 2.0, 1.0, None, 4.0, None)] * 2,
        ("B", 6.0, 3.0, None, 4.0, None),
        ("C", 4.0, None, None, 4.0, None),
        ("D", math.nan, 5.0, None, None, None),
        ("E", 7.0, None, None, None, None),
    ],
    "audiovisual": [
        (vlog_id, time_speaking, *[1.0] * 12)
        for vlog_id, time_speaking in [
            ("A", 0.2),
            ("B", 0.8),
            ("C", 0.2),
            ("D", 0.5),
            ("Z", 0.9),
        ]
    ],
    "side_files": [
        (
            "a",
            "audiovisual",
            "vlogId pause.len bit.rate\nA 1 10\nB 2 NA\nB 3 NA\n",
            LATE,
        ),
        ("b", "audiovisual", 'pause.len vlogId\n4.5 A\n"" B\n9 B extra\n', LATE),
        (
            "c",
            "audiovisual",
            "vlogId bit.rate pitch.sd\r\nA 7 NA\r\nB 8e0 NA\r\nC n/a NA",
            EARLY,
        ),
        ("d", "gender", None, EARLY),
    ],
    "stop_words": [
        ("i", "SMART"),
        ("i", "onix"),
        ("the", "onix"),
        ("the", "onix"),
        ("of", "onix"),
    ],
    "emotion_lexicon": [
        *[("glad", "joy")] * 2,
        ("Glad", "joy"),
        ("glad", "positive"),
        ("grim", "fear"),
        ("rain", "sadness"),
        ("odd", "sadness"),
        ("the", "trust"),
    ],
    "polarity_lexicon": [
        ("grim", "negative"),
        ("grim", "positive"),
        ("meh", "negative"),
    ],
    "valence_lexicon": [
        ("glad", 3),
        ("grim", -2),
        ("meh", 0),
        ("i", 5),
        ("unheard", 1),
    ],
}

# Each case is (job, columns to compare, optional row filter for large outputs, expected rows).
CASES = {
    "latest measurements": (
        ingest.latest_delivered_measurements,
        "vlog_id pause_len bit_rate pitch_sd",
        None,
        [("A", 4.5, 10.0, None), ("B", 3.0, 8.0, None)],
    ),
    "inferred schemas": (
        ingest.infer_side_file_schemas,
        "file_path position column_name inferred_type n_values n_missing",
        pc.field("column_name") != "vlogId",
        [
            ("a", 2, "pause.len", "integer", 3, 0),
            ("a", 3, "bit.rate", "integer", 1, 2),
            ("b", 1, "pause.len", "double", 1, 1),
            ("c", 2, "bit.rate", "string", 3, 0),
            ("c", 3, "pitch.sd", "unknown", 0, 3),
        ],
    ),
    "preview": (
        corpus.preview_transcripts,
        "position file_path",
        None,
        list(
            enumerate(
                ["1/A.txt", "10/A.txt", "2/B.txt", "2/C.txt", "2/D.txt", "2/a.txt"], 1
            )
        ),
    ),
    "unlabelled": (
        corpus.unlabelled_transcripts,
        "file_path vlog_id text",
        None,
        [("2/D.txt", "D", None), ("3/D.txt", "D", "")],
    ),
    "frequent words with i": (
        partial(corpus.frequent_words_keeping_i, min_count=3),
        "word n bar_position",
        None,
        [("glad", 3, 1), ("grim", 3, 2), ("i", 3, 3)],
    ),
    "categories": (
        sentiment.emotion_categories,
        "sentiment n_rows n_words",
        None,
        [
            ("joy", 3, 2),
            ("positive", 1, 1),
            ("fear", 1, 1),
            ("sadness", 2, 2),
            ("trust", 1, 1),
        ],
    ),
    "coverage": (
        sentiment.lexicon_coverage,
        "source tag n_words n_words_seen n_tokens token_share",
        pc.field("tag").isin(["SMART", "onix", "joy", "negative", "all"]),
        [
            ("stop", "SMART", 1, 1, 3, 3 / 15),
            ("stop", "onix", 3, 2, 6, 6 / 15),
            ("emotion", "joy", 2, 1, 3, 3 / 15),
            ("polarity", "negative", 2, 2, 4, 4 / 15),
            ("valence", "all", 5, 4, 10, 10 / 15),
        ],
    ),
    "agreement": (
        sentiment.lexicon_agreement,
        "emotion_tone polarity_tone valence_tone n_words n_tokens",
        None,
        [
            ("positive", "none", "positive", 1, 3),
            ("none", "both", "negative", 1, 3),
            ("none", "negative", "none", 1, 1),
            ("none", "none", "none", 2, 2),
        ],
    ),
    "hits": (
        sentiment.lexicon_hits,
        "vlog_id word sentiment polarity n",
        pc.field("vlog_id") != "B",
        [
            ("A", "glad", "joy", "0", 4),
            ("A", "glad", "positive", "0", 2),
            ("A", "grim", "fear", "negative", 1),
            ("A", "grim", "fear", "positive", 1),
            ("A", "rain", "sadness", "0", 1),
            ("C", "meh", "0", "negative", 1),
        ],
    ),
    "top words": (
        sentiment.top_words_per_emotion,
        "sentiment rank word n share",
        None,
        [
            ("joy", 1, "glad", 6, 1.0),
            ("positive", 1, "glad", 3, 1.0),
            ("fear", 1, "grim", 6, 1.0),
            ("sadness", 1, "odd", 1, 0.5),
            ("sadness", 2, "rain", 1, 0.5),
        ],
    ),
    "valence": (
        sentiment.valence_features,
        "vlog_id n_scored valence_sum valence_mean valence_min valence_max",
        None,
        [
            ("A", 3, 4, 4 / 3, -2, 3),
            ("B", 3, -1, -1 / 3, -2, 3),
            ("C", 1, 0, 0.0, 0, 0),
        ],
    ),
    "filled features": (
        features.filled_feature_table,
        "vlog_id extr time_speaking sum_i prop_sw fear num_neg",
        None,
        [
            ("A", 2.0, 0.2, 1, 2 / 6, 2 / 9, 1),
            ("B", 6.0, 0.8, 2, 2 / 6, 4 / 8, 2),
            ("C", 4.0, 0.2, 0, 2 / 3, 0.0, 1),
            ("D", None, 0.5, 0, 0.0, 0.0, 0),
            ("E", 7.0, None, 0, 0.0, 0.0, 0),
        ],
    ),
    "complete rows": (
        features.complete_training_rows,
        "vlog_id gender agr",
        None,
        [("A", 0, 1.0), ("B", 1, 3.0), ("C", 0, None)],
    ),
    "audit": (
        features.audit_vlogger_ids,
        "vlog_id n_vlogger_rows n_score_rows n_audiovisual_rows n_files n_empty_files status",
        None,
        [
            ("A", 2, 2, 1, 2, 0, "repeated"),
            ("B", 1, 1, 1, 1, 0, "ok"),
            ("C", 1, 1, 1, 1, 0, "ok"),
            ("D", 1, 1, 1, 2, 2, "no_text"),
            ("E", 1, 1, 0, 0, 0, "no_text"),
            ("Z", 0, 0, 1, 0, 0, "unknown"),
            ("a", 0, 0, 0, 1, 0, "unknown"),
        ],
    ),
    "profile": (
        features.profile_feature_table,
        "split position data_type n_rows n_null min_value max_value mean sd",
        pc.field("column_name").isin(["vlog_id", "sum_i", "bit_rate"]),
        [
            ("train", 1, "string", 4, 0, None, None, None, None),
            ("train", 19, "double", 4, 1, 1.0, 1.0, 1.0, 0.0),
            ("train", 21, "bigint", 4, 1, 0.0, 2.0, 1.0, 1.0),
            ("test", 1, "string", 1, 0, None, None, None, None),
            ("test", 19, "double", 1, 0, 1.0, 1.0, 1.0, None),
            ("test", 21, "bigint", 1, 1, None, None, None, None),
        ],
    ),
    "gender gaps": (
        features.gender_feature_gaps,
        "column_name n_0 mean_0 n_1 mean_1 t_value",
        pc.field("column_name").isin(["extr", "cons", "sum_i"]),
        [
            ("extr", 2, 3.0, 2, 6.5, 3.5 / math.sqrt(2 / 2 + 0.5 / 2)),
            ("cons", 0, None, 0, None, None),
            ("sum_i", 2, 0.5, 1, 2.0, None),
        ],
    ),
    "shift": (
        features.train_test_shift,
        "feature n_train n_test mean_train mean_test ks",
        pc.field("feature").isin(["gender", "time_speaking", "bit_rate", "sum_i"]),
        [
            ("gender", 4, 1, 0.5, 1.0, 0.5),
            ("time_speaking", 3, 1, 0.4, 0.5, 2 / 3),
            ("bit_rate", 3, 1, 1.0, 1.0, 0.0),
            ("sum_i", 3, 0, 1.0, None, None),
        ],
    ),
    "scatter": (
        charts.frequency_scatter,
        "feature trait gender x_bin y_bin n",
        None,
        [
            ("prop_sw", "Extr", "0", 16, 8, 1),
            ("prop_sw", "Extr", "0", 33, 16, 1),
            ("prop_sw", "Extr", "1", 16, 24, 1),
            ("npos_to_npsng", "Agr", "0", 25, 4, 1),
            ("npos_to_npsng", "Agr", "1", 25, 12, 1),
        ],
    ),
    "measurement correlations": (
        selection.measurement_trait_correlations,
        "trait n pearson spearman",
        pc.field("measurement") == "time_speaking",
        [
            ("Extr", 3, math.sqrt(3) / 2, math.sqrt(3) / 2),
            ("Agr", 3, 0.5, 0.5),
            ("Cons", 0, None, None),
            ("Emot", 3, None, None),
            ("Open", 0, None, None),
        ],
    ),
    "word correlations": (
        partial(selection.word_trait_correlations, min_users=2),
        "trait word r n_users n_vloggers",
        None,
        [
            ("Extr", "i", 0.5, 2, 3),
            ("Extr", "grim", 0.5, 2, 3),
            ("Extr", "the", -math.sqrt(3 / 52), 2, 3),
            ("Extr", "glad", -0.5, 2, 3),
            ("Agr", "glad", -1.0, 2, 2),
            ("Agr", "i", 1.0, 2, 2),
            ("Agr", "grim", 1.0, 2, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    data = Data(spark, write_tables(tmp_path_factory.mktemp("by-hand"), TABLES))
    return data.run_together(selected_jobs(request))


@pytest.mark.parametrize(
    ("job", "columns", "among", "expected"), CASES.values(), ids=CASES
)
def test_job_matches_hand_computed_rows(worked_results, job, columns, among, expected):
    actual = worked_results[job].result()
    filtered = actual if among is None else actual.filter(among)
    assert_same_rows(filtered.select(columns.split()), expected)
