"""Tokenize text and count words."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import literal, is_in, quote
from traitlens.functions.text import words
from traitlens.operators.joins import salted_join, with_group_total
from traitlens.operators.ordering import with_position
from traitlens.operators.reshape import aggregate
from traitlens.operators.sieve import split_by_bloom_filter
from traitlens.runtime.sizing import (
    fits_broadcast,
    use_all_cores,
    repartition_for_aggregation,
    word_list_fits_broadcast,
)
from traitlens.runtime.storage import materialize
from traitlens.schema import ID

# Minimum number of occurrences in the corpus for a word to count as frequent.
FREQUENT_FROM = 370

_SKETCH_GROUPS = 512


def filter_by_speakers(
    corpus: DataFrame,
    speakers: DataFrame,
    key: str = ID,
    document_col: str = "file_path",
) -> DataFrame:
    """Keep documents whose speaker is in ``speakers``. Optimized for when nearly all match.

    If the speaker list is too large to broadcast, compare IDs alone and anti-join on the unknown
    speakers instead. If those are also too large to broadcast, a Bloom filter lets nearly all
    other documents skip the shuffle, and only its candidate matches go through an exact join.
    """
    speaker_ids = speakers.select(key)
    if fits_broadcast(speaker_ids):
        return corpus.join(F.broadcast(speaker_ids), key, "left_semi")
    keyed_docs = corpus.dropna(subset=key)
    unknown_ids = (
        keyed_docs.select(key).distinct().join(speaker_ids.distinct(), key, "left_anti")
    )
    unknown_ids = materialize(unknown_ids)
    if fits_broadcast(unknown_ids):
        return keyed_docs.join(F.broadcast(unknown_ids), key, "left_anti")
    candidates, known_docs = split_by_bloom_filter(keyed_docs, unknown_ids, key)
    return salted_join(
        candidates, unknown_ids, [key], "left_anti", [document_col]
    ).unionByName(known_docs)


def tokenize(
    corpus: DataFrame, text: str = "text", keep_empty: bool = False
) -> DataFrame:
    """Explode text into rows of lowercase ``word`` and 1-based ``position``, keeping other columns.

    With ``keep_empty``, a document without words keeps one row whose word and position are null.
    """
    other_cols = [quote(name) for name in corpus.columns if name != text]
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    explode_expr = f"{explode_fn}({words(quote(text))}) AS (place, word)"
    tokens = use_all_cores(corpus, text).selectExpr(*other_cols, explode_expr)
    return tokens.selectExpr(*other_cols, "place + 1 AS position", "word")


def join_words(
    tokens: DataFrame, word_list: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows to a word list on ``word``.

    The list is broadcast if it fits, which avoids shuffling the tokens. Otherwise a salted join
    handles the skew from common words.
    """
    if word_list_fits_broadcast(word_list):
        return tokens.join(F.broadcast(word_list), "word", how)
    return salted_join(tokens, word_list, ["word"], how, spread_by=tokens.columns)


def drop_stop_words(
    tokens: DataFrame, stop_words: DataFrame, spare: Sequence[str] = ()
) -> DataFrame:
    """Drop rows whose word is a stop word, except for the words in ``spare``."""
    excluded_words = stop_words.select("word").filter(f"NOT {is_in('word', spare)}")
    return join_words(tokens, excluded_words, "left_anti")


def word_counts(tokens: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count each word's occurrences as ``n``, across the corpus or per key.

    Per-key state grows with partition size, so apply ``repartition_by_size`` to the texts first.
    """
    if keys:
        tokens = repartition_for_aggregation(tokens, *keys, "word")
    return aggregate(tokens, [*keys, "word"], n="count(*)")


def word_and_file_counts(corpus: DataFrame, text: str = "text") -> DataFrame:
    """Compute each word's occurrence count, ``n``, and document frequency, ``n_files``.

    Each document emits its tokens and then its distinct words, which avoids shuffling all
    (document, word) pairs.
    """
    documents = use_all_cores(corpus, text).selectExpr(
        f"{words(quote(text))} AS tokens"
    )
    # An inner explode would make Spark tokenize each text again to filter out empty arrays.
    explode_expr = (
        "posexplode_outer(concat(tokens, array_distinct(tokens))) AS (place, word)"
    )
    exploded = documents.selectExpr("size(tokens) AS n_tokens", "*").selectExpr(
        "n_tokens", explode_expr
    )
    return aggregate(
        exploded.filter("word IS NOT NULL"),
        ["word"],
        n="count_if(place < n_tokens)",
        n_files="count_if(place >= n_tokens)",
    )


def term_frequency(tokens: DataFrame, key: str = ID) -> DataFrame:
    """Compute each word's count per key and its ``share`` of that key's tokens."""
    counts = with_group_total(
        word_counts(tokens, [key]), [key], "n", spread_by=["word"]
    )
    return counts.selectExpr(key, "word", "n", "n / total AS share")


def rank_frequent_words(tokens: DataFrame, min_count: int = FREQUENT_FROM) -> DataFrame:
    """Rank words occurring at least ``min_count`` times; ``bar_position`` 1 is least frequent."""
    frequent = word_counts(tokens).filter(f"n >= {min_count}")
    return with_position(frequent, ["n", "word"], "bar_position")


def dominant_words(tokens: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters (words with at least ``min_share`` of all tokens) in bounded memory.

    Frequent-items sketches summarise groups of input partitions, and their estimates are summed.
    The error is at most ``min_share / 5`` of all tokens, so a threshold of ``0.75 * min_share``
    keeps every heavy hitter and excludes all words below ``min_share / 2``.
    """
    capacity = math.ceil(20 / min_share)
    grouped = tokens.selectExpr(
        "word", f"spark_partition_id() % {_SKETCH_GROUPS} AS sketch"
    )
    top_k_expr = f"approx_top_k(word, {capacity}, {capacity})"
    sketches = materialize(
        aggregate(grouped, ["sketch"], n="count(*)", tracked=top_k_expr)
    )
    n_tokens = sketches.selectExpr("coalesce(sum(n), 0)").first()[0]
    partial_counts = sketches.selectExpr("inline(tracked) AS (word, n)")
    estimates = aggregate(partial_counts, ["word"], n_estimate="sum(n)")
    heavy_hitters = estimates.filter(
        f"n_estimate >= {literal(0.75 * min_share * n_tokens)}"
    )
    return heavy_hitters.selectExpr("*", f"{n_tokens}L AS n_tokens")


def vocabulary_sizes(
    tokens: DataFrame, key: str = ID, error: float = 0.02
) -> DataFrame:
    """Return each key's token count and a HyperLogLog estimate of its distinct word count.

    The estimate's relative standard error is at most ``error``.
    """
    estimate_expr = f"least(approx_count_distinct(word, {literal(error)}), count(*))"
    return aggregate(tokens, [key], n_tokens="count(*)", n_words_estimate=estimate_expr)
