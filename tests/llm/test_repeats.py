"""Tests that suffix-array deduplication matches brute-force sliding-window counting."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import repeated_byte_masks, mask_to_spans
from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sha256,
    read_table_rows,
)
from traitlens.llm import jobs
from traitlens.llm.arrays import lengths_to_offsets
from traitlens.llm.burrows_wheeler import lcp_array, find_repeated_spans, suffix_array
from traitlens.llm.repeats import with_repeats_removed

BYTE_STRINGS = st.lists(st.sampled_from([0, 97, 255]), max_size=40).map(bytes)


def expected_span_removals(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    return [
        (key, mask_to_spans(mask), np.frombuffer(text, np.uint8)[~mask].tobytes())
        for (key, _), text, mask in zip(
            rows, texts, repeated_byte_masks(texts, min_length), strict=True
        )
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 4), st.integers(1, 40))
def test_lcp_array_is_exact_up_to_limit(pattern, n_repeats, limit):
    text = [*pattern * n_repeats, 0]
    symbols = np.array(text, np.uint16)

    suffix_starts = suffix_array(symbols)
    lcp = lcp_array(symbols[suffix_starts - 1], limit)

    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_starts] == suffixes
    lengths = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp.tolist() == [0, *lengths, 0]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(BYTE_STRINGS, max_size=6), st.integers(1, 8))
def test_repeats_within_shard_do_not_cross_passage_boundaries(passages, min_length):
    data = np.frombuffer(b"".join(passages), np.uint8)
    masks = [np.zeros(len(passage), bool) for passage in passages]

    spans = find_repeated_spans(
        data, lengths_to_offsets(np.array(list(map(len, passages)), int)), min_length
    )

    for passage_index, start, end in zip(*spans, strict=True):
        masks[passage_index][start:end] = True
    np.testing.assert_equal(masks, repeated_byte_masks(passages, min_length))


def test_handles_edge_cases_and_repeats_near_min_length(spark, cluster_like):
    shared = [
        generate_text(seed, 100).replace("é", "e")[: 199 + seed] for seed in range(3)
    ]
    rows = make_edge_case_rows() + [
        (1, f"A{shared[0]}B{shared[1]}C{shared[2]}D"),
        (2, f"{shared[2]}E{shared[0]}F{shared[1]}"),
        (3, f"é{generate_text(5, 70)}è{generate_text(6, 70)}©{generate_text(5, 70)}ê"),
        (4, generate_text(7, 100)[:150]),
        (5, generate_text(7, 100)[150:300]),
        (6, generate_text(7, 100)),
        (7, "y" * 200),
        (8, "z" * 201),
    ]

    deduped_df = with_repeats_removed(
        create_documents_df(spark, rows).selectExpr("*", "0 AS removed")
    )

    assert_rows(
        deduped_df.select("doc_id", "removed", "kept"),
        expected_span_removals(rows, 200),
    )
    assert_extra_columns_preserved(deduped_df)


def test_handles_frequent_line_that_exceeds_shard_capacity(spark):
    lines = ["this line is in every single text here!", "this one too, but is shorter"]
    rows = [
        (
            key,
            f"{generate_text(key, 9)}{key % 97}{lines[key % 2]}{key % 89}{generate_text(-key - 500, 9)}",
        )
        for key in range(400)
    ]

    deduped_df = with_repeats_removed(
        create_documents_df(spark, rows), min_length=40, shard_bytes=2_000
    )

    assert_rows(
        deduped_df.select("doc_id", "removed", "kept"), expected_span_removals(rows, 40)
    )


def test_accepts_empty_input_and_rejects_undersized_shards(spark):
    assert_rows(with_repeats_removed(create_documents_df(spark, [])), [])
    with pytest.raises(ValueError, match="two windows"):
        with_repeats_removed(create_documents_df(spark, []), shard_bytes=300)


def test_job_matches_reference_on_sample(sample):
    expected = []
    for key, spans, remaining in expected_span_removals(
        read_table_rows(sample, "documents", "doc_id", "text"), 200
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (key, n_removed + len(remaining), n_removed, len(spans), sha256(remaining))
        )

    assert_rows(sample.run(jobs.remove_repeated_passages), expected)
