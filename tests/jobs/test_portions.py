"""Tests that partition counts scale with input size where task memory grows with row count."""

import math

import pytest

from tests.support.data import assert_same_rows, settings
from traitlens.operators import joins, ordering, words
from traitlens.plans import corpus, learning, selection, sentiment
from traitlens.runtime.sizing import PARTITION_BYTES_SETTING, estimate_size_in_bytes
from traitlens.runtime.storage import materialize

NUM_BATCHES = 15

JOBS = [
    corpus.sorted_word_counts,
    corpus.term_frequency,
    learning.word_based_trait_model,
    selection.word_trait_correlations,
    learning.expand_polarity_lexicon,
    corpus.top_words_per_vlogger,
    sentiment.emotion_hit_matrix,
    sentiment.lexicon_hits,
]


@pytest.mark.parametrize("job", JOBS)
def test_texts_are_partitioned_by_size_regardless_of_file_splits(
    sample, monkeypatch, job
):
    expected = sample.run(job).toArrow()
    input_bytes = (sample.folder / "transcripts.parquet").stat().st_size
    partition_counts = []

    # A real input with this many partitions would be too large to repartition for idle cores.
    def record_partition_count(texts, by):
        partition_counts.append(texts.rdd.getNumPartitions())
        return texts

    monkeypatch.setattr(words, "use_all_cores", record_partition_count)
    with settings(
        sample.spark,
        {PARTITION_BYTES_SETTING: str(math.ceil(input_bytes / NUM_BATCHES))},
    ):
        assert_same_rows(sample.run(job), expected)

    assert min(partition_counts) >= NUM_BATCHES


@pytest.fixture
def stored(spark, cluster_like):
    """Yield a materialized DataFrame needing far more shuffle partitions than the session has."""
    df = spark.range(6_000).selectExpr(
        "id", "id % 500 AS key", "string(id % 7) AS word"
    )
    df = materialize(df)
    with settings(
        spark,
        {
            PARTITION_BYTES_SETTING: str(
                math.ceil(estimate_size_in_bytes(df) / NUM_BATCHES)
            )
        },
    ):
        yield df


def test_word_counts_scales_partitions_with_input_size(stored):
    counts = words.word_counts(stored, ["key"])

    assert counts.rdd.getNumPartitions() == NUM_BATCHES
    assert_same_rows(counts, stored.groupBy("key", "word").count().collect())


def test_with_position_scales_partitions_with_input_size(stored):
    numbered = ordering.with_position(stored, ["id"])

    assert len(numbered.inputFiles()) == NUM_BATCHES
    assert_same_rows(numbered, stored.selectExpr("*", "id + 1 AS position").toArrow())


def test_with_group_total_scales_partitions_with_input_size(stored):
    totals = joins.with_group_total(stored, ["key"], "id", spread_by=["word"])

    assert totals.rdd.getNumPartitions() == NUM_BATCHES
    expected = stored.selectExpr(
        "key", "id", "word", "sum(id) OVER (PARTITION BY key) AS total"
    )
    assert_same_rows(totals, expected.toArrow())


def test_salted_join_scales_partitions_with_input_size(spark, stored):
    lookup = spark.range(400).selectExpr("id AS key", "-id AS found")

    joined = joins.salted_join(stored, lookup, ["key"], "left", spread_by=["id"])

    assert joined.rdd.getNumPartitions() == NUM_BATCHES
    assert_same_rows(joined, stored.join(lookup, "key", "left").toArrow())
