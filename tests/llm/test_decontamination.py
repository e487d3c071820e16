"""Test that the prefix-filtered join finds exactly the same n-grams as an exhaustive search."""

import pytest

from tests.llm.brute_force import find_contamination, mask_to_spans
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sha256,
    read_table_rows,
)
from tests.support.data import assert_same_rows, settings
from traitlens.llm import jobs, jobs_sql
from traitlens.llm.decontamination import drop_contaminated, with_contamination
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.sizing import WORD_LIST_LIMIT_SETTING

ITEM_SCHEMA = "item_id bigint, text string"
NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven twelve"


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_detects_long_short_and_edge_case_items(spark, cluster_like, broadcast_bytes):
    items = [
        *[
            (2, NUMBER_WORDS_TEXT),
            (10, NUMBER_WORDS_TEXT[4:]),
            (2, NUMBER_WORDS_TEXT),
            (2, "same id, other text"),
        ],
        *[
            (3, "Élan"),
            (4, "two WORDS"),
            (5, "ab " * 10),
            (6, generate_text(-1, 40_000)[5_000:5_300]),
        ],
        *[(7, None), (8, ""), (9, "?!"), (None, "an item without id")],
    ]
    texts = [
        f"So: {NUMBER_WORDS_TEXT.upper().replace(' ', ',_ ')}! And {NUMBER_WORDS_TEXT[:-14]}",
        NUMBER_WORDS_TEXT[:-18],
        NUMBER_WORDS_TEXT.replace("six", "sex"),
        " ".join(reversed(NUMBER_WORDS_TEXT.split())),
        "élan ÉLAN Élan. An item without id; same id other text",
        "four five six",
    ]
    rows = make_edge_case_rows() + [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[4]),
        (None, texts[0]),
    ]
    documents_df = create_documents_df(spark, rows).selectExpr(
        "*", "0 AS item_ids", "0 AS n_words"
    )

    with settings(spark, {WORD_LIST_LIMIT_SETTING: broadcast_bytes}):
        result_df = with_contamination(
            documents_df, create_small_dataframe(spark, items, ITEM_SCHEMA)
        )

    matches = zip(
        rows, find_contamination([text for _, text in rows], items), strict=True
    )
    expected = [
        (key, len(hit), mask_to_spans(hit), hit.sum(), ids)
        for (key, _), (hit, ids) in matches
    ]
    assert_rows(
        result_df.select("doc_id", "n_words", "hit_spans", "n_hit", "item_ids"),
        expected,
    )
    assert_extra_columns_preserved(result_df)


def test_empty_benchmark_drops_no_rows(spark):
    rows = [(1, NUMBER_WORDS_TEXT), (2, None)]

    clean_df = drop_contaminated(
        create_documents_df(spark, rows), create_small_dataframe(spark, [], ITEM_SCHEMA)
    )

    assert_rows(clean_df.select("doc_id", "text"), rows)


def test_empty_input_returns_empty_result(spark):
    benchmark_df = create_small_dataframe(spark, [(1, NUMBER_WORDS_TEXT)], ITEM_SCHEMA)

    assert_rows(with_contamination(create_documents_df(spark, []), benchmark_df), [])


def test_job_and_sql_match_reference_on_sample_data(sample):
    result_df = sample.run(jobs.find_benchmark_leaks)

    keys, texts = zip(
        *read_table_rows(sample, "documents", "doc_id", "text"), strict=True
    )
    matches = find_contamination(
        texts, read_table_rows(sample, "benchmark", "item_id", "text")
    )
    expected = [
        (
            key,
            len(hit),
            hit.sum(),
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            hit.any(),
        )
        for key, (hit, ids) in zip(keys, matches, strict=True)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(result_df, expected)
    assert_same_rows(result_df, sample.sql(jobs_sql.FIND_BENCHMARK_LEAKS))
