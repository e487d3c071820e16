"""Test that byte-level BPE matches tiktoken's token IDs and decodes to the original text."""

import random
import re
import sys
from collections import Counter

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_rows,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sha256,
    read_table_rows,
)
from traitlens.llm import byte_bpe, jobs
from traitlens.llm.split_patterns import pin_unicode_classes
from traitlens.llm.staging import stage_in_buckets
from traitlens.llm.tokenizer import vocabulary_path
from traitlens.runtime.literals import create_small_dataframe


def encoding(
    ranks: dict[bytes, int], pattern: str = byte_bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return byte_bpe.read_ranks(vocabulary_path(jobs.BYTE_RANKS))


def test_merge_word_matches_tiktoken(ranks):
    whole_word_encoder = encoding(ranks, r"[\s\S]+")

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.text("aeinst .=é", min_size=1, max_size=80) | st.text(min_size=1))
    def check_word(word):
        assert byte_bpe.merge_word(
            word.encode(), ranks
        ) == whole_word_encoder.encode_ordinary(word)

    check_word()


@pytest.mark.parametrize("id_offset", [0, 100_000])
def test_edge_case_rows_round_trip_across_blocks(spark, cluster_like, ranks, id_offset):
    ranks = {token: rank + id_offset for token, rank in ranks.items()}
    rows = make_edge_case_rows() + [(key, generate_text(key, 150)) for key in range(30)]
    encode = encoding(ranks).encode_ordinary

    encoded_df = byte_bpe.encode(
        create_documents_df(spark, rows), ranks, block_bytes=2_000
    )

    expected = [(key, encode(text or ""), (text or "").encode()) for key, text in rows]
    assert_rows(byte_bpe.with_decoded(encoded_df, ranks), expected)


@pytest.mark.parametrize("pattern", [byte_bpe.SPLIT_PATTERN, r"\S+ ?|\s"])
def test_whitespace_splitting_matches_tiktoken(spark, ranks, pattern):
    rng = random.Random(1)
    parts = [
        *filter(str.isspace, map(chr, range(0x3001))),
        *" " * 20,
        *"aé1.'s€©",
        "'ll",
    ]
    rows = [(key, "".join(rng.choices(parts, k=key % 40))) for key in range(2_000)]

    encoded_df = byte_bpe.encode(
        create_documents_df(spark, rows), ranks, pattern=pattern
    )

    encode = encoding(ranks, pattern).encode_ordinary
    assert_rows(encoded_df, [(key, encode(text)) for key, text in rows])


def test_splitting_matches_tiktoken_for_every_code_point():
    # Each prefix merges with any following byte, so the IDs show whether both are in the same word.
    prefixes = "a1!"
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [prefix.encode() + byte for prefix in prefixes for byte in tokens]
    encoder = encoding({token: rank for rank, token in enumerate(tokens)})
    split = regex.compile(pin_unicode_classes(byte_bpe.SPLIT_PATTERN)).findall
    characters = list(
        map(chr, [*range(128, 0xD800), *range(0xE000, sys.maxunicode + 1)])
    )

    for prefix in prefixes:
        text = "".join(f"\t{prefix}{character}" for character in characters)
        ids = encoder.encode_ordinary(text)
        is_merged = [
            token > 255 for token in ids if token > 255 or token == ord(prefix)
        ]
        assert len(is_merged) == len(characters)
        assert [len(word) > 1 for word in split(text) if word[0] == prefix] == is_merged


def test_encoding_matches_tiktoken_for_recently_assigned_code_points(spark, ranks):
    codes = [*range(0x0880, 0x08A0), *range(0xA7C0, 0xA800), *range(0x11DB0, 0x11DF0)]
    rows = [(code, f"a{chr(code)}'s 1{chr(code)}'ll") for code in codes]

    encoded_df = byte_bpe.encode(create_documents_df(spark, rows), ranks)

    assert_rows(
        encoded_df,
        zip(codes, encoding(ranks).encode_ordinary_batch([t for _, t in rows])),
    )


def test_staging_assigns_one_bucket_per_task(spark):
    staged_df = stage_in_buckets(spark.range(60, numPartitions=20), "block", 20)

    buckets = Counter(
        re.search(r"_(\d+)\.c000", path)[1] for path in staged_df.inputFiles()
    )
    assert sorted(buckets.values()) == [1] * 20
    assert len({row.block for row in staged_df.collect()}) == 60


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encode_handles_empty_and_null_input(spark, ranks, rows):
    encoded_df = byte_bpe.encode(
        create_documents_df(spark, rows), ranks, round_trip=True
    )

    assert_rows(encoded_df, [(key, [], b"") for key, _ in rows])


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [None, [], [ranks[b"a"], None], [10**6], [ranks[b"a"], ranks[b"\xff"]]]
    ids_df = create_small_dataframe(
        spark, enumerate(id_lists), "n int, ids array<int>"
    ).coalesce(1)

    decoded_df = byte_bpe.with_decoded(ids_df, ranks).select("n", "decoded")

    assert_rows(decoded_df, enumerate([None, b"", None, None, b"a\xff"]))


def test_encode_uses_bucketed_scans_and_drops_staging_tables(
    spark, cluster_like, ranks
):
    encoded_df = byte_bpe.encode(create_documents_df(spark, [(1, "some words")]), ranks)

    plan = encoded_df._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [line for line in plan if "FileScan" in line and "sections#" in line]
    assert scans and all("Bucketed: true" in line for line in scans)
    assert not [
        t for t in spark.catalog.listTables() if t.name.startswith("traitlens_stage")
    ]


def test_job_matches_tiktoken_on_sample_data(sample, ranks):
    encode = encoding(ranks).encode_ordinary
    expected = []
    for key, text in read_table_rows(sample, "documents", "doc_id", "text"):
        ids = encode(text or "")
        expected.append(
            (key, len(ids), sha256(" ".join(map(str, ids))), sha256(text or ""))
        )

    assert_rows(sample.run(jobs.encode_and_decode), expected)
