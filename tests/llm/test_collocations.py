"""Test phrase counts and collocations against brute-force dictionary counts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_rows,
    create_documents_df,
    generate_text,
    read_table_rows,
)
from traitlens.llm import jobs, jobs_sql, phrase_counts
from traitlens.llm.collocations import mine_collocations, score_phrases
from traitlens.llm.double_array import PhraseTrie
from traitlens.llm.word_blocks import WordBlock
from traitlens.runtime.literals import create_small_dataframe

SCHEMA = "lang string, text string"
TEXTS = st.lists(st.text("abAÉé \t.,\n\xa0", max_size=40), min_size=1, max_size=5)


def corpus() -> list[tuple[str | None, str | None]]:
    rows = [
        (("en", "fr", None, "und")[seed % 4], generate_text(seed, 400))
        for seed in range(40)
    ]
    rows += [("en", "Terms And\tconditions apply to all who  enter; ÉTÉ été")] * 12
    rows += [("", text) for text in EDGE_CASE_TEXTS] * 6
    return [
        *rows,
        ("en", generate_text(-1, 40_000)),
        ("silent", None),
        ("rare", "just once"),
    ]


def count_with_trie(trie: PhraseTrie, block: WordBlock) -> list[int]:
    return (
        PhraseTrie.from_row(trie.to_row())
        .count(block.words, block.codes, block.reach)
        .tolist()
    )


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_trie_built_from_one_block_counts_phrases_in_another(source, target):
    blocks = [
        WordBlock.of("en", pa.array(texts, pa.string()), 3)
        for texts in (["a", *source], target)
    ]
    phrases_by_size, frequencies = zip(*blocks[0].phrases(), strict=True)
    phrases = pa.concat_arrays(phrases_by_size)
    source_counts, target_counts = (
        brute_force.phrase_counts((("en", text) for text in texts), 3)
        for texts in (["a", *source], target)
    )

    keys = [("en", tuple(phrase.split(" "))) for phrase in phrases.to_pylist()]
    assert sorted(zip(keys, np.concatenate(frequencies), strict=True)) == sorted(
        source_counts.items()
    )
    assert count_with_trie(PhraseTrie.of(phrases), blocks[1]) == [
        target_counts[key] for key in keys
    ]


@pytest.mark.parametrize("n_words", [255, 256, 70_000])
def test_trie_stays_dense_and_correct_with_large_vocabulary(n_words):
    rng = random.Random(n_words)
    words = [f"w{i}" for i in range(n_words)]
    tokens = [*words, *(words[int(n_words ** rng.random()) - 1] for _ in range(50_000))]
    counts = Counter(map(" ".join, zip(tokens, tokens[1:], strict=False)))
    trie = PhraseTrie.of(pa.array(list(counts)))

    block = WordBlock.of("en", pa.array([" ".join(tokens), "w0 unknown w0"]), 5)
    assert count_with_trie(trie, block) == list(counts.values())
    assert np.mean(trie.check >= 0) > 0.15


def test_pruning_a_phrase_prunes_its_superphrases():
    block = WordBlock.of("en", pa.array(["a b c d e f, g h"]), 4)

    assert block.reach.tolist() == [4, 4, 4, 3, 2, 1, 2, 1]
    assert block.without(np.array([2]), 2).reach.tolist() == [3, 2, 1, 3, 2, 1, 2, 1]
    assert block.without(np.array([2]), 1).reach.tolist() == [2, 1, 3, 2, 1, 2, 1]


def test_collocations_match_reference_on_edge_cases(spark, cluster_like):
    result_df = mine_collocations(
        create_documents_df(spark, corpus(), SCHEMA), min_count=5, top=150
    )

    assert_rows(
        result_df, brute_force.collocations(brute_force.phrase_counts(corpus()), 5, 150)
    )


def test_finds_globally_frequent_phrase_that_is_rare_in_each_chunk(spark, monkeypatch):
    for name, size in {
        "_BLOCK_BYTES": 300,
        "_CHUNK_WORDS": 100,
        "_PAGE_CANDIDATES": 5,
    }.items():
        monkeypatch.setattr(phrase_counts, name, size)
    rows = [("en", f"evenly spread. {generate_text(seed, 20)}") for seed in range(60)]
    rows.append(("en", "only here. " * 60 + "one short. " * 59))

    result_df = phrase_counts.find_frequent_phrases(
        create_documents_df(spark, rows, SCHEMA), "text", "lang", 60, 2
    )

    counts = brute_force.phrase_counts(rows, 2)
    frequent = {(" ".join(words), f) for (_, words), f in counts.items() if f >= 60}
    assert {("evenly spread", 60), ("only here", 60)} < frequent
    assert_rows(result_df.select("phrase", "f"), frequent)


def test_broadcasts_over_size_limit_are_sharded(spark, monkeypatch):
    limit = 12_000
    sizes = []
    broadcast = spark.sparkContext.broadcast

    def broadcast_spy(table):
        sizes.append(table.nbytes)
        return broadcast(table)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    monkeypatch.setattr(phrase_counts, "_PAGE_BUCKETS", 2**15)
    rows = corpus() * 2
    options = {"min_count": 7, "max_words": 3, "broadcast_bytes": limit}
    result_df = phrase_counts.find_frequent_phrases(
        create_documents_df(spark, rows, SCHEMA), **options
    )

    counts = brute_force.phrase_counts(rows, 3)
    frequent = [
        (lang, " ".join(words), f) for (lang, words), f in counts.items() if f >= 7
    ]
    assert_rows(result_df.select("lang", "phrase", "f"), frequent)
    assert len(sizes) > 6
    assert max(sizes) < 1.25 * limit

    expected = brute_force.collocations(counts, 7, len(counts), percent=60)
    assert_rows(
        score_phrases(result_df, 60), [(lang, *rest) for lang, _, *rest in expected]
    )


def test_scores_are_exact_beyond_64_bits(spark):
    n = 10**16 + 7
    left = 3 * 10**14 + 1
    right = 7 * 10**13 + 3
    a = 10**13 + 9
    rows = [("en", "x", left, n), ("en", "y", right, n), ("en", "x y", a, n)]
    scored_df = score_phrases(
        create_small_dataframe(
            spark, rows, "lang string, phrase string, f long, n long"
        )
    )

    assert_rows(
        scored_df, [("en", "x y", a, left, right, n, 1000 * a * n // (left * right))]
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "too rare")]])
def test_no_frequent_phrases_returns_empty_result(spark, rows):
    result_df = mine_collocations(create_documents_df(spark, rows, SCHEMA))

    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert result_df.isEmpty()


def test_job_and_sql_match_reference_on_sample_data(sample):
    counts = brute_force.phrase_counts(
        read_table_rows(sample, "documents", "lang", "text")
    )
    expected = brute_force.collocations(counts, 100, 2_000)

    assert_rows(sample.run(jobs.rank_collocations), expected)
    sql_rows = sample.sql(jobs_sql.RANK_COLLOCATIONS).to_pylist()
    assert sorted(tuple(row.values()) for row in sql_rows) == sorted(expected)
