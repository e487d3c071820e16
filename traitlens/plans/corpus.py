"""Word-level transcript jobs. Each vlogger's files are combined without deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.functions.values import finite_or_null
from traitlens.operators import style, words
from traitlens.operators.features import filter_to_population
from traitlens.operators.joins import lookup_join
from traitlens.operators.ordering import top_n_rows, top_per_group, with_position
from traitlens.runtime.sizing import repartition_by_size
from traitlens.schema import ID, LABEL, STYLE_FEATURES
from traitlens.sources.tables import Tables


def load_population_tokens(tables: Tables, portioned: bool = False) -> DataFrame:
    """Load the tokens of the vloggers in the population.

    ``portioned`` repartitions the texts to bound partition size, as per-vlogger counts require.
    """
    texts = words.filter_by_speakers(tables["transcripts"], tables["vloggers"])
    return words.tokenize(
        repartition_by_size(texts, "file_path") if portioned else texts
    )


def load_content_tokens(
    tables: Tables, spare: Sequence[str] = (), portioned: bool = False
) -> DataFrame:
    """Load the known vloggers' tokens, excluding stop words not listed in ``spare``."""
    return words.drop_stop_words(
        load_population_tokens(tables, portioned), tables["stop_words"], spare
    )


def preview_transcripts(
    spark: SparkSession, data_dir: str, count: int = 6
) -> DataFrame:
    """Return the first ``count`` transcripts by file path, without truncating the text."""
    transcripts = Tables(spark, data_dir)["transcripts"].select("file_path", ID, "text")
    return top_n_rows(transcripts, ["file_path"], count)


def unlabelled_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transcripts of unlabelled vloggers, whose scores need to be predicted."""
    tables = Tables(spark, data_dir)
    labelled_ids = (
        tables["trait_scores"]
        .filter(f"{finite_or_null(LABEL)} IS NOT NULL")
        .select(ID)
        .distinct()
    )
    unlabelled_ids = (
        tables["vloggers"].select(ID).distinct().join(labelled_ids, ID, "left_anti")
    )
    transcripts = lookup_join(
        tables["transcripts"],
        unlabelled_ids,
        [ID],
        "left_semi",
        spread_by=["file_path"],
    )
    return transcripts.select("file_path", ID, "text")


def tokenize_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the known vloggers' transcripts into one lowercase word per row."""
    return load_population_tokens(Tables(spark, data_dir)).select(
        "file_path", "position", ID, "word"
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens with stop words removed, preserving their original positions."""
    return load_content_tokens(Tables(spark, data_dir)).select(
        "file_path", "position", ID, "word"
    )


def sorted_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global row number to the per-vlogger word counts, most frequent first."""
    counts = words.word_counts(
        load_population_tokens(Tables(spark, data_dir), portioned=True), [ID]
    )
    return with_position(counts, [F.desc("n"), ID, "word"])


def top_words_per_vlogger(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank each vlogger's most common words, excluding stop words."""
    tokens = load_content_tokens(Tables(spark, data_dir), portioned=True)
    # The same task aggregates and sorts, so partition coalescing must not increase its input size.
    counts = words.word_counts(repartition_by_size(tokens, ID, "word"), [ID])
    return top_per_group(counts, [ID], "n DESC, word", count).select(
        ID, "rank", "word", "n"
    )


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's count and relative frequency per vlogger."""
    frequencies = words.term_frequency(
        load_population_tokens(Tables(spark, data_dir), portioned=True)
    )
    return frequencies.withColumnRenamed("share", "prop_word_vlog")


def frequent_words(
    spark: SparkSession, data_dir: str, min_count: int = words.FREQUENT_FROM
) -> DataFrame:
    """Rank the corpus's frequent words for a bar chart, excluding stop words."""
    return words.rank_frequent_words(
        load_content_tokens(Tables(spark, data_dir)), min_count
    )


def frequent_words_keeping_i(
    spark: SparkSession, data_dir: str, min_count: int = words.FREQUENT_FROM
) -> DataFrame:
    """Rank the frequent words, keeping the stop word "i" to show how much more common it is."""
    tokens = load_content_tokens(Tables(spark, data_dir), spare=["i"])
    return words.rank_frequent_words(tokens, min_count)


def approx_frequent_words(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate the most frequent words, excluding stop words, without counting every word."""
    return words.dominant_words(load_content_tokens(Tables(spark, data_dir)), min_share)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words each vlogger uses."""
    tables = Tables(spark, data_dir)
    sizes = words.vocabulary_sizes(words.tokenize(tables["transcripts"]))
    return filter_to_population(sizes, tables["vloggers"])


def pronoun_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vlogger's counts and shares of "I" and "you", and the balance between them."""
    tables = Tables(spark, data_dir)
    return filter_to_population(
        style.term_usage(tables["transcripts"]), tables["vloggers"]
    )


def stop_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stop-word share for each vlogger with at least one stop word."""
    profiles = _build_style_profiles(Tables(spark, data_dir))
    return profiles.filter("n_stop > 0").select(ID, "n_tokens", "n_stop", "prop_sw")


def style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each vlogger's pronoun counts, shares and balance, and their stop-word share."""
    return _build_style_profiles(Tables(spark, data_dir)).select(ID, *STYLE_FEATURES)


def style_features_other_corpus(
    spark: SparkSession, data_dir: str, first: str = "it", second: str = "he"
) -> DataFrame:
    """Derive the style features of the ``documents`` corpus using a custom pair of terms."""
    tables = Tables(spark, data_dir)
    terms = {first: [first], second: [second]}
    profiles = style.style_profile(
        tables["documents"], tables["stop_words"], "doc_id", terms
    )
    return profiles.drop("n_stop").withColumnRenamed(
        f"prop_{second}_{first}", "balance"
    )


def _build_style_profiles(tables: Tables) -> DataFrame:
    profiles = style.style_profile(tables["transcripts"], tables["stop_words"])
    return filter_to_population(profiles, tables["vloggers"])
