"""Combine word lists and compute their coverage and agreement on a corpus."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.operators.joins import full_join
from traitlens.operators.reshape import aggregate
from traitlens.operators.words import join_words, word_counts
from traitlens.runtime.storage import materialize

# Placeholder tag for a word that is missing from one of the merged lexicons.
NO_TAG = "0"

# The tag column for each type of word list.
TAG_COLUMNS = {
    "stop": "lexicon",
    "emotion": "sentiment",
    "polarity": "sentiment",
    "valence": "valence",
}


class WordLists(NamedTuple):
    """The stop words, emotion lexicon and polarity lexicon used to compute text features."""

    stop_words: DataFrame
    emotion: DataFrame
    polarity: DataFrame


def union_word_lists(**lists: DataFrame) -> DataFrame:
    """Union word lists, keyed by list type, into rows of ``source``, ``word`` and ``tag``."""
    entry_dfs = (
        df.selectExpr(
            f"'{source}' AS source", "word", f"string({TAG_COLUMNS[source]}) AS tag"
        )
        for source, df in lists.items()
    )
    return reduce(lambda left, right: left.unionByName(right), entry_dfs)


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries, adding their ``valence`` (if any) and occurrence count."""
    counts = aggregate(entries, ["source", "word", "tag"], n_copies="count(*)")
    valence = "if(source = 'valence', try_cast(tag AS int), NULL) AS valence"
    return counts.selectExpr("source", "word", "tag", valence, "n_copies")


def merge_lexicons(emotion: DataFrame, polarity: DataFrame) -> DataFrame:
    """Full outer join each word's emotions (``sentiment``) with its polarities (``polarity``)."""
    lexicons = (lexicon.select("word", "sentiment") for lexicon in (emotion, polarity))
    return (
        full_join(*lexicons, "word")
        .toDF("word", "sentiment", "polarity")
        .fillna(NO_TAG)
    )


def category_sizes(lexicon: DataFrame) -> DataFrame:
    """Count the rows and distinct words in each category."""
    return aggregate(
        lexicon, ["sentiment"], n_rows="count(*)", n_words="count(DISTINCT word)"
    )


def compute_coverage(tokens: DataFrame, entries: DataFrame) -> DataFrame:
    """For each list and tag, count the words found in the corpus and their share of all tokens.

    The valence list is treated as a single tag, ``all``.
    """
    tagged = entries.withColumn(
        "tag", F.expr("if(source = 'valence', 'all', tag)")
    ).distinct()
    vocabulary = (
        entries.select("word").distinct().selectExpr("word", "word AS listed_word")
    )
    # Unmatched words are grouped under the null key, so the lists bound the size of the counts.
    mapped_tokens = join_words(tokens, vocabulary, "left").selectExpr(
        "listed_word AS word"
    )
    counts = materialize(word_counts(mapped_tokens))
    total_tokens = counts.selectExpr("coalesce(sum(n), 0)").first()[0]
    return aggregate(
        tagged.join(counts, "word", "left"),
        ["source", "tag"],
        n_words="count(*)",
        n_words_seen="count(n)",
        n_tokens="coalesce(sum(n), 0)",
        token_share=f"try_divide(coalesce(sum(n), 0), {total_tokens}L)",
    )


def compute_agreement(tokens: DataFrame, entries: DataFrame) -> DataFrame:
    """Count words and tokens for each combination of tones assigned by the three lexicons."""
    valence = "try_cast(tag AS int)"
    flags = entries.selectExpr(
        "source",
        "word",
        f"if(source = 'valence', {valence} > 0, tag = 'positive') AS is_positive",
        f"if(source = 'valence', {valence} < 0, tag = 'negative') AS is_negative",
    )
    tones = {}
    for source in ("emotion", "polarity", "valence"):
        has_positive = f"bool_or(source = '{source}' AND is_positive)"
        has_negative = f"bool_or(source = '{source}' AND is_negative)"
        tones[f"{source}_tone"] = f"""CASE
            WHEN {has_positive} AND {has_negative} THEN 'both'
            WHEN {has_positive} THEN 'positive'
            WHEN {has_negative} THEN 'negative'
        END"""
    words = join_words(word_counts(tokens), aggregate(flags, ["word"], **tones), "left")
    return aggregate(
        words.fillna("none", list(tones)),
        list(tones),
        n_words="count(*)",
        n_tokens="sum(n)",
    )
