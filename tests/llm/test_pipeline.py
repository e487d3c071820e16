"""Tests that every corpus pipeline stage is applied and clean documents pass through unchanged."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import SparkSession

import corpus_pipeline
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_rows,
    create_documents_df,
    generate_text,
    sha256,
)
from traitlens.llm import byte_bpe, jobs, kneser_ney, tables
from traitlens.llm.resuming import load_or_compute_table
from traitlens.llm.tokenizer import vocabulary_path
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.storage import glob_paths, get_shared_folder

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_TEXT = generate_text(5_000, 30)

# Fake password, used only in tests.
SECRET_ASSIGNMENT = "password=made.up.for.a.test"


def write_input_tables(spark: SparkSession, input_dir: Path, rows: list[tuple]) -> str:
    labels = [(key, 1, 0) for key in range(60)] + [(None, 1, 0), (61, None, None)]
    input_tables = {
        "documents": create_documents_df(
            spark, [(*row, "xx", None, None) for row in rows], SCHEMA
        ),
        "labels": create_small_dataframe(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_small_dataframe(
            spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
        ),
    }
    for name, df in input_tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


def test_pipeline_cleans_corpus_and_removes_staging_files(
    spark, cluster_like, tmp_path
):
    long_text = generate_text(100, 40_000)
    clean = [(key, generate_text(key, 200)) for key in range(70)]
    clean += [(100, long_text), (None, generate_text(71, 90))]
    # The low-quality text is deliberately corrupted.
    low_quality = [
        (200, generate_text(200, 200).upper().replace(" ", "!! ")),
        (201, None),
        (202, ""),
    ]
    duplicates = [(300, clean[40][1]), clean[41], (301, long_text + " lo")]
    contaminated = (
        400,
        f"{generate_text(400, 100)} {BENCHMARK_TEXT} {generate_text(401, 100)}",
    )
    secret = (
        500,
        f"{generate_text(500, 100)} {SECRET_ASSIGNMENT} {generate_text(501, 100)}",
    )
    input_dir = write_input_tables(
        spark, tmp_path, [*clean, *low_quality, *duplicates, contaminated, secret]
    )
    staging_glob = f"{get_shared_folder(spark)}/traitlens/stage-*"
    paths_before = set(glob_paths(spark, staging_glob))

    result = corpus_pipeline.run(spark, input_dir)

    ranks = byte_bpe.read_ranks(vocabulary_path(jobs.BYTE_RANKS))
    encoding = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for key, text in [
        *clean,
        (500, secret[1].replace(SECRET_ASSIGNMENT, "password=[REDACTED]")),
    ]:
        ids = encoding.encode_ordinary(text)
        expected.append((key, ids, len(ids), sha256(text)))
    assert_rows(result, expected)
    assert set(glob_paths(spark, staging_glob)) == paths_before


def test_quality_stage_trains_on_full_training_split(spark, tmp_path, monkeypatch):
    rows = [(key, generate_text(key, 12), "xx") for key in range(4_000)]
    labels = spark.range(len(rows)).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    original_train = kneser_ney.train
    training_counts = []

    def spy_train(texts, *args):
        training_counts.append(texts.count())
        return original_train(texts, *args)

    monkeypatch.setattr(kneser_ney, "train", spy_train)
    corpus_pipeline.filter_by_quality(spark, documents, str(tmp_path))

    assert training_counts == [pytest.approx(0.6 * len(rows), rel=0.05)]


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    clean = [(key, generate_text(key, 200)) for key in range(70)]
    secret = (
        500,
        f"{generate_text(500, 100)} {SECRET_ASSIGNMENT} {generate_text(501, 100)}",
    )
    input_dir = write_input_tables(spark, tmp_path / "data", [])
    rows = [(key, text, "xx") for key, text in [*clean, secret, (501, None)]]
    documents = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    documents.write.parquet(f"{input_dir}/documents.parquet", mode="overwrite")
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    started_stages = []

    def wrap_stage(name, transform):
        def stage(*args):
            started_stages.append(name)
            if len(started_stages) == 4:
                return args[1].filter(
                    "assert_true(doc_id < 9, 'lost on purpose') IS NULL"
                )
            return transform(*args)

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    with pytest.raises(Exception, match="lost on purpose"):
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")
    results = [
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out") for _ in range(2)
    ]

    assert started_stages == stage_names[:4] + stage_names[3:]
    expected = [
        *clean,
        (500, secret[1].replace(SECRET_ASSIGNMENT, "password=[REDACTED]")),
    ]
    for result in results:
        assert_rows(
            result.select("doc_id", "decoded_sha256"),
            [(k, sha256(t)) for k, t in expected],
        )
    outputs = [
        pq.read_table(f"{tmp_path}/out/{n}_{name}")
        for n, name in enumerate(stage_names, 1)
    ]
    assert [table.num_rows for table in outputs] == [len(expected)] * 5
    assert [table.column_names for table in outputs[:-1]] == [documents.columns] * 4


def test_materialized_table_is_recomputed_only_when_source_changes(spark, tmp_path):
    def load_doubled(note: str) -> list:
        source_df = spark.read.parquet(f"{tmp_path}/source")
        df = source_df.selectExpr("2 * id AS id", f"'{note}' AS note")
        return sorted(
            load_or_compute_table(
                f"{tmp_path}/doubled", [source_df], lambda: df
            ).collect()
        )

    spark.range(1, 2).write.parquet(f"{tmp_path}/source")
    assert load_doubled("first") == load_doubled("second") == [(2, "first")]

    spark.range(2, 3).write.parquet(f"{tmp_path}/source", mode="append")
    assert load_doubled("third") == [(2, "third"), (4, "third")]


def test_redaction_updates_length_only_for_changed_texts(spark):
    rows = [
        (1, SECRET_ASSIGNMENT, "xx", "a", 27),
        (2, "plain", None, None, None),
        (3, None, "xx", "a", 4),
    ]

    redacted_df = corpus_pipeline.redact(
        spark, create_documents_df(spark, rows, SCHEMA), "unused"
    )

    expected = [(1, "password=[REDACTED]", "xx", "a", 19), *rows[1:]]
    assert_rows(redacted_df.select(redacted_df.columns[:5]), expected)
    assert_extra_columns_preserved(redacted_df)


def test_stages_preserve_schema_and_accept_empty_input(spark, tmp_path):
    input_dir = write_input_tables(spark, tmp_path, [])
    documents = tables.read_table(spark, input_dir, "documents")

    results = [
        stage(spark, documents, input_dir) for _, stage in corpus_pipeline.STAGES
    ]

    assert [result.dtypes for result in results[:-1]] == [documents.dtypes] * 4
    assert [result.collect() for result in results] == [[]] * 5
