"""Build the feature table, with one row per vlogger."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import alias_all, quote
from traitlens.functions.values import encode_binary, finite_or_null
from traitlens.operators.joins import left_join_all
from traitlens.operators.lexicons import WordLists
from traitlens.operators.reshape import aggregate
from traitlens.operators.sentiment import (
    POLARITY_COLUMNS,
    Emotions,
    emotion_share_exprs,
    hit_count_exprs,
    build_word_weights,
)
from traitlens.operators.style import style_feature_exprs, style_count_exprs
from traitlens.operators.words import join_words, tokenize
from traitlens.schema import BASE_GENDER, EMOTIONS, ID


def deduplicate_and_clean(df: DataFrame, key: str = ID) -> DataFrame:
    """Deduplicate rows by key, and replace NaN and infinite doubles with nulls."""
    clean_exprs = {
        name: finite_or_null(quote(name)) if data_type == "double" else quote(name)
        for name, data_type in df.dtypes
    }
    return df.dropDuplicates([key]).selectExpr(*alias_all(clean_exprs))


def filter_to_population(
    profiles: DataFrame, population: DataFrame, key: str = ID
) -> DataFrame:
    """Filter a table with one row per key to the keys in ``population``.

    Filtering after aggregation avoids shuffling raw text, and avoids skew from speakers with
    many files.
    """
    return profiles.join(population.select(key).distinct(), key, "left_semi")


def build_entity_table(
    population: DataFrame, *side_tables: DataFrame, key: str = ID
) -> DataFrame:
    """Left join each side table to the population, returning one row per key."""
    cleaned_tables = (deduplicate_and_clean(table, key) for table in side_tables)
    return left_join_all(deduplicate_and_clean(population, key), key, *cleaned_tables)


def text_count_aggregates(emotions: Emotions = EMOTIONS) -> dict[str, str]:
    """Return the token aggregates for all text features, additive across files and batches."""
    file_count_expr = {"n_files": "count_if(coalesce(position, 1) = 1)"}
    return file_count_expr | style_count_exprs() | hit_count_exprs(emotions)


def text_counts(
    corpus: DataFrame,
    lists: WordLists,
    keys: Sequence[str] = (ID,),
    emotions: Emotions = EMOTIONS,
) -> DataFrame:
    """Compute ``text_count_aggregates`` for each key with at least one file.

    The texts are read once, each token is looked up once, and only partial counts are shuffled.
    """
    tokens = join_words(
        tokenize(corpus, keep_empty=True), build_word_weights(lists, emotions), "left"
    )
    return aggregate(tokens, keys, **text_count_aggregates(emotions))


def features_from_counts(
    counts: DataFrame, key: str = ID, emotions: Emotions = EMOTIONS
) -> DataFrame:
    """Return ``n_files`` and all style and sentiment features for each row of ``text_counts``."""
    feature_exprs = (
        style_feature_exprs() | emotion_share_exprs(emotions) | POLARITY_COLUMNS
    )
    return counts.selectExpr(key, "n_files", *alias_all(feature_exprs))


def text_features(
    corpus: DataFrame, lists: WordLists, key: str = ID, emotions: Emotions = EMOTIONS
) -> DataFrame:
    """Compute ``n_files`` and all style and sentiment features for each key with a file."""
    return features_from_counts(
        text_counts(corpus, lists, [key], emotions), key, emotions
    )


def features_per_text(corpus: DataFrame, lists: WordLists) -> DataFrame:
    """Compute features per vlogger and distinct text, using hashes to avoid shuffling the text."""
    digest = "unhex(sha2(text, 256)) AS digest"
    files = corpus.filter("text IS NOT NULL").selectExpr(
        ID, "file_path", "text", digest
    )
    counts = text_counts(files, lists, [ID, "file_path", "digest"])
    return features_from_counts(counts.dropDuplicates([ID, "digest"])).drop("n_files")


def encode_gender(entities: DataFrame) -> DataFrame:
    """Encode the ``gender`` column as 0 or 1 for modelling."""
    return entities.withColumn("gender", F.expr(encode_binary("gender", BASE_GENDER)))


def assemble_features(
    entities: DataFrame,
    corpus: DataFrame,
    lists: WordLists,
    emotions: Emotions = EMOTIONS,
) -> DataFrame:
    """Join vlogger attributes and text features into the modelling table. Nulls are not imputed."""
    text_df = text_features(corpus, lists, emotions=emotions).drop("n_files")
    return left_join_all(encode_gender(entities), ID, text_df)


def audit_ids(
    vloggers: DataFrame,
    scores: DataFrame,
    audiovisual: DataFrame,
    transcripts: DataFrame,
) -> DataFrame:
    """Count each id's rows in the four inputs, and report its first failed check as ``status``."""
    source_ids = [
        vloggers.selectExpr(ID, "'vlogger' AS seen_as"),
        scores.selectExpr(ID, "'score' AS seen_as"),
        audiovisual.selectExpr(ID, "'audiovisual' AS seen_as"),
        transcripts.selectExpr(ID, "if(text <> '', 'file', 'empty file') AS seen_as"),
    ]
    counts = aggregate(
        reduce(lambda left, right: left.unionByName(right), source_ids),
        [ID],
        n_vlogger_rows="count_if(seen_as = 'vlogger')",
        n_score_rows="count_if(seen_as = 'score')",
        n_audiovisual_rows="count_if(seen_as = 'audiovisual')",
        n_files="count_if(seen_as IN ('file', 'empty file'))",
        n_empty_files="count_if(seen_as = 'empty file')",
    )
    status = """CASE
        WHEN n_vlogger_rows = 0 THEN 'unknown'
        WHEN n_files = n_empty_files THEN 'no_text'
        WHEN n_audiovisual_rows = 0 THEN 'no_audiovisual'
        WHEN greatest(n_vlogger_rows, n_score_rows, n_audiovisual_rows) > 1 THEN 'repeated'
        ELSE 'ok'
    END"""
    return counts.selectExpr("*", f"{status} AS status")
