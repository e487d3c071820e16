"""Tests for text features on a synthetic corpus that is small enough to verify by hand."""

import pytest

from tests.support.data import assert_same_rows
from traitlens.operators import lexicons, sentiment, style, words
from traitlens.operators.features import assemble_features
from traitlens.runtime.literals import create_small_dataframe
from traitlens.schema import STYLE_FEATURES
from traitlens.sources.tables import WordLists

TEXTS = {
    "VLOG1": "I love you and I love my dog.\nYou hate rain!",
    "VLOG2": "I hate, hate the awesome rain",
    "VLOG3": "You abandon the envious dog",
    "VLOG4": "Zebra quartz",
    "VLOG5": "The doctor",
    "VLOG6": "",
    "VLOG10": "I don't love it",
    "VLOG99": "I love rain",
}
POPULATION = ["VLOG1", "VLOG2", "VLOG3", "VLOG4", "VLOG5", "VLOG6", "VLOG8", "VLOG10"]
STOP = {
    "SMART": "i you the and don't",
    "snowball": "i you the my",
    "onix": "i the and it",
}
EMOTION = {
    "anger": "hate",
    "disgust": "hate",
    "fear": "abandon",
    "joy": "love",
    "negative": "hate abandon",
    "positive": "love doctor",
    "trust": "doctor",
}
POLARITY = {"positive": "love awesome envious", "negative": "hate envious"}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(f"{vlog_id}.txt", vlog_id, text) for vlog_id, text in TEXTS.items()]
    return create_small_dataframe(
        spark, rows, "file_path string, vlog_id string, text string"
    )


@pytest.fixture(scope="module")
def population(spark):
    rows = [(vlog_id, "Male") for vlog_id in POPULATION]
    return create_small_dataframe(spark, rows, "vlog_id string, gender string")


@pytest.fixture(scope="module")
def lists(spark):
    def make_df(words_by_tag, tag_column):
        rows = [
            (word, tag)
            for tag, tag_words in words_by_tag.items()
            for word in tag_words.split()
        ]
        return create_small_dataframe(spark, rows, f"word string, {tag_column} string")

    return WordLists(
        make_df(STOP, "lexicon"),
        make_df(EMOTION, "sentiment"),
        make_df(POLARITY, "sentiment"),
    )


def test_style_features(population, corpus, lists):
    assert_same_rows(
        assemble_features(population, corpus, lists).select("vlog_id", *STYLE_FEATURES),
        [
            ("VLOG1", 2, 2 / 11, 2, 2 / 11, 1 / 2, 6 / 11),
            ("VLOG2", 1, 1 / 6, 0, 0, 1, 1 / 3),
            ("VLOG3", 0, 0, 1, 1 / 5, 0, 2 / 5),
            ("VLOG4", 0, 0, 0, 0, 0, None),
            ("VLOG5", 0, 0, 0, 0, 0, 1 / 2),
            ("VLOG10", 1, 1 / 4, 0, 0, 1, 3 / 4),
            *((vlog_id, *[None] * 6) for vlog_id in ("VLOG6", "VLOG8")),
        ],
    )


def test_sentiment_features(population, corpus, lists):
    features_df = assemble_features(population, corpus, lists)
    assert_same_rows(
        features_df.select("vlog_id", *EMOTION, "num_neg", "num_pos", "prop_positive"),
        [
            ("VLOG1", 1 / 7, 1 / 7, 0, 2 / 7, 1 / 7, 2 / 7, 0, 3, 4, 4 / 7),
            ("VLOG2", 2 / 7, 2 / 7, 0, 0, 2 / 7, 0, 0, 6, 1, 1 / 7),
            ("VLOG3", 0, 0, 1 / 4, 0, 1 / 4, 0, 0, 1, 1, 1 / 2),
            ("VLOG5", 0, 0, 0, 0, 0, 1 / 2, 1 / 2, None, None, None),
            ("VLOG10", 0, 0, 0, 1 / 2, 0, 1 / 2, 0, 0, 2, 1),
            *((vlog_id, *[None] * 10) for vlog_id in ("VLOG4", "VLOG6", "VLOG8")),
        ],
    )


def test_polarity_is_counted_once_per_token(population, corpus, lists):
    filtered_df = words.filter_by_speakers(corpus, population)
    polarity_df = sentiment.token_polarity(
        filtered_df, lists.stop_words, lists.polarity
    )
    assert_same_rows(
        polarity_df.select("vlog_id", "num_neg", "num_pos"),
        [("VLOG1", 1, 2), ("VLOG2", 2, 1), ("VLOG3", 1, 1), ("VLOG10", 0, 1)],
    )


def test_frequent_words(population, corpus, lists):
    tokens_df = words.tokenize(words.filter_by_speakers(corpus, population))
    ranked_df = words.rank_frequent_words(
        words.drop_stop_words(tokens_df, lists.stop_words), 2
    )
    assert_same_rows(
        ranked_df, [("dog", 2, 1), ("rain", 2, 2), ("hate", 3, 3), ("love", 3, 4)]
    )


def test_merge_lexicons_fills_missing_sentiment_with_placeholder(lists):
    merged_df = lexicons.merge_lexicons(lists.emotion, lists.polarity)

    assert merged_df.count() == 12
    assert_same_rows(
        merged_df.filter("word IN ('awesome', 'doctor')"),
        [
            ("awesome", "0", "positive"),
            ("doctor", "positive", "0"),
            ("doctor", "trust", "0"),
        ],
    )


def test_term_usage_supports_multiple_words_per_term(corpus):
    usage_df = style.term_usage(
        corpus, terms={"self": ["i", "my"], "weather": ["rain", "sun"]}
    )
    assert_same_rows(
        usage_df.filter("vlog_id = 'VLOG1'"), [("VLOG1", 3, 3 / 11, 1, 1 / 11, 3 / 4)]
    )
