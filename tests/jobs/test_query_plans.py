"""Tests that physical query plans scale to large inputs."""

import re

import pytest

from tests.support.data import assert_same_rows, settings, count_shuffled_rows
from traitlens.operators.sieve import BLOOM_FILTER_MAX_BYTES_SETTING
from traitlens.operators.words import filter_by_speakers
from traitlens.plans import charts, corpus, features, ingest, regression, sentiment
from traitlens.sources.tables import Tables


@pytest.fixture
def plan_of(sample, cluster_like, capsys):
    def explain_job(job):
        sample.run(job).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def nodes(plan, node_type):
    """Return the detail section of each operator of the given type in a formatted plan."""
    return [
        section
        for section in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_type}\b", section)
    ]


def find_table_scans(plan, table):
    return [scan for scan in nodes(plan, "Scan parquet") if f"{table}.parquet" in scan]


@pytest.mark.parametrize(
    "job",
    [
        corpus.term_frequency,
        corpus.unlabelled_transcripts,
        sentiment.lexicon_hits,
        features.profile_feature_table,
        charts.gender_trend_lines,
        ingest.infer_side_file_schemas,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan_of, job):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan_of(job)
    )


def test_text_features_share_one_scan_tokenization_and_lookup(plan_of):
    plan = plan_of(features.filled_feature_table)

    (scan,) = find_table_scans(plan, "transcripts")
    assert "ReadSchema: struct<vlog_id:string,text:string>" in scan
    assert plan.count("regexp_extract_all") == 1
    (broadcast,) = nodes(plan, "BroadcastExchange")
    assert "is_stop" in broadcast


def test_cross_validation_tokenizes_only_texts_of_rated_vloggers(sample, monkeypatch):
    original_assemble = features.assemble_features
    captured_texts = []

    def assemble_spy(vloggers, texts, lists):
        captured_texts.append(texts)
        return original_assemble(vloggers, texts, lists)

    monkeypatch.setattr(features, "assemble_features", assemble_spy)
    sample.run(regression.cross_validate_trait_models)

    (texts,) = captured_texts
    rated_sql = "SELECT vlog_id FROM trait_scores JOIN vloggers USING (vlog_id) WHERE isfinite(extr)"
    expected = sample.sql(
        f"SELECT file_path FROM transcripts WHERE vlog_id IN ({rated_sql})"
    )
    assert_same_rows(texts.select("file_path"), expected)


def test_vloggers_table_is_not_broadcast_above_threshold(plan_of):
    plan = plan_of(corpus.tokenize_transcripts)

    assert all(
        re.search("_parts|_words", broadcast)
        for broadcast in nodes(plan, "BroadcastExchange")
    )
    (join,) = nodes(plan, "SortMergeJoin")
    assert "_salt" in join


def test_speaker_filter_avoids_shuffle_with_few_unknown_speakers(large_sample, capsys):
    with settings(large_sample.spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        tables = Tables(large_sample.spark, str(large_sample.folder))
        filtered = filter_by_speakers(tables["transcripts"], tables["vloggers"]).select(
            "file_path"
        )
        filtered.explain("formatted")

    plan = capsys.readouterr().out
    (join,) = nodes(plan, "BroadcastHashJoin")
    assert "LeftAnti" in join and not nodes(plan, "Exchange")
    expected_sql = (
        "SELECT file_path FROM transcripts SEMI JOIN vloggers USING (vlog_id)"
    )
    assert_same_rows(filtered, large_sample.sql(expected_sql))


@pytest.mark.parametrize(
    ("filter_bytes", "most_shuffled"), [("1000000", 0.05), ("1", 0.2)]
)
def test_bloom_filter_limits_text_shuffle_when_broadcast_is_disabled(
    large_sample, cluster_like, filter_bytes, most_shuffled
):
    tables = Tables(large_sample.spark, str(large_sample.folder))
    with settings(large_sample.spark, {BLOOM_FILTER_MAX_BYTES_SETTING: filter_bytes}):
        filtered = filter_by_speakers(tables["transcripts"], tables["vloggers"])
    filtered = filtered.selectExpr("file_path", "length(text) AS n")

    assert (
        0
        < count_shuffled_rows(filtered, "text")
        < most_shuffled * tables["transcripts"].count()
    )
    join_sql = "transcripts SEMI JOIN vloggers USING (vlog_id)"
    assert_same_rows(
        filtered,
        large_sample.sql(f"SELECT file_path, length(text) AS n FROM {join_sql}"),
    )


def test_top_words_applies_partial_group_limit_before_shuffle(plan_of):
    limits = nodes(plan_of(corpus.top_words_per_vlogger), "WindowGroupLimit")
    assert any("Partial" in limit for limit in limits)


def test_term_frequency_tokenizes_texts_only_once(sample, cluster_like, capsys):
    frequencies = sample.run(corpus.term_frequency)
    frequencies.toArrow()
    frequencies.explain()
    assert re.search(r"ReusedExchange \[vlog_id#\d+, word#", capsys.readouterr().out)


def test_side_file_kind_filter_is_pushed_down(plan_of):
    (scan,) = find_table_scans(plan_of(ingest.read_gender_skipping_lines), "side_files")
    assert "EqualTo(kind,gender)" in scan
