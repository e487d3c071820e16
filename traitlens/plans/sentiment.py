"""Jobs for lexicon profiling and lexicon-based sentiment analysis of the transcripts."""

from pyspark.sql import DataFrame, SparkSession

from traitlens.operators import lexicons, sentiment
from traitlens.operators.features import filter_to_population
from traitlens.operators.words import tokenize
from traitlens.plans.corpus import load_content_tokens, load_population_tokens
from traitlens.runtime.sizing import repartition_by_size
from traitlens.schema import ID, POLARITY_FEATURES, WORD_LIST_TABLES
from traitlens.sources.tables import Tables


def merge_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the emotion and polarity lexicons into one table of word, emotion and polarity."""
    tables = Tables(spark, data_dir)
    return lexicons.merge_lexicons(
        tables["emotion_lexicon"], tables["polarity_lexicon"]
    )


def emotion_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the emotion lexicon's categories and their sizes, before feature extraction."""
    return lexicons.category_sizes(Tables(spark, data_dir)["emotion_lexicon"])


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each word list occurs in the corpus, and the share of tokens covered."""
    tables = Tables(spark, data_dir)
    return lexicons.compute_coverage(
        load_population_tokens(tables), _load_lexicon_entries(tables)
    )


def lexicon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where the three sentiment lexicons agree or conflict on the words in the corpus."""
    tables = Tables(spark, data_dir)
    return lexicons.compute_agreement(
        load_content_tokens(tables), _load_lexicon_entries(tables)
    )


def lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lexicon hits by vlogger, word, emotion and polarity."""
    tables = Tables(spark, data_dir)
    group_cols = [ID, "word", "sentiment", "polarity"]
    return sentiment.count_hits(
        load_population_tokens(tables, portioned=True), tables.word_lists(), group_cols
    )


def emotion_hit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each vlogger's hit counts into one column per emotion lexicon category.

    Hits without an emotion go to ``no_emotion``. Each column is named after its category. If that
    name is empty or collides case-insensitively, underscores are appended until it is unique.
    """
    tables = Tables(spark, data_dir)
    tokens = tokenize(repartition_by_size(tables["transcripts"], "file_path"))
    matrix = sentiment.hit_matrix(tokens, tables.word_lists())
    return filter_to_population(matrix, tables["vloggers"])


def top_words_per_emotion(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank the words that contribute most to each emotion across the corpus."""
    tables = Tables(spark, data_dir)
    return sentiment.top_emotion_words(
        load_population_tokens(tables), tables.word_lists(), count
    )


def emotion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten emotion shares and five polarity features for each vlogger with a lexicon hit."""
    tables = Tables(spark, data_dir)
    profiles = sentiment.emotion_profile(tables["transcripts"], tables.word_lists())
    return filter_to_population(profiles, tables["vloggers"])


def polarity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vlogger's negative and positive hits, where a word counts once per emotion."""
    profiles = emotion_profile(spark, data_dir)
    return profiles.filter("num_pos IS NOT NULL").select(ID, *POLARITY_FEATURES)


def polarity_by_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vlogger's negative and positive words, once per token."""
    tables = Tables(spark, data_dir)
    profiles = sentiment.token_polarity(
        tables["transcripts"], tables["stop_words"], tables["polarity_lexicon"]
    )
    return filter_to_population(profiles, tables["vloggers"]).drop("npos_to_npsng")


def valence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vlogger's transcripts with the valence lexicon's values from -5 to 5."""
    tables = Tables(spark, data_dir)
    profiles = sentiment.valence_profile(
        tables["transcripts"], tables["stop_words"], tables["valence_lexicon"]
    )
    return filter_to_population(profiles, tables["vloggers"])


def _load_lexicon_entries(tables: Tables) -> DataFrame:
    return lexicons.union_word_lists(
        **{kind: tables[name] for kind, name in WORD_LIST_TABLES.items()}
    )
