"""Streaming jobs. Each processes a source table's available files and returns the stored result.

When rerun with the same ``output``, a job reads only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from traitlens.models.training import load_models
from traitlens.operators.words import FREQUENT_FROM
from traitlens.plans.features import vlogger_table
from traitlens.plans.regression import fit_trait_models
from traitlens.runtime.storage import resolve_output_folder
from traitlens.sources.outputs import has_output
from traitlens.sources.tables import Tables
from traitlens.streaming import trackers


def stream_frequent_words(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_count: int = FREQUENT_FROM,
) -> DataFrame:
    """Update ``word_counts`` from new transcripts and return the frequent words."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    trackers.track_word_counts(
        tables.stream("transcripts"),
        tables["vloggers"],
        tables["stop_words"],
        output_dir,
    ).awaitTermination()
    return (
        trackers.word_count_table(spark, output_dir).read().filter(f"n >= {min_count}")
    )


def stream_daily_emotions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the daily emotion distribution in ``daily_emotions``, including late files."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    trackers.track_daily_emotions(
        tables.stream("transcripts"),
        tables["vloggers"],
        tables.word_lists(),
        output_dir,
    ).awaitTermination()
    return trackers.daily_emotion_table(spark, output_dir).read()


def stream_style_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each vlogger's ``style_features`` from new transcripts."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    trackers.track_style_features(
        tables.stream("transcripts"),
        tables["vloggers"],
        tables["stop_words"],
        output_dir,
    ).awaitTermination()
    return trackers.style_table(spark, output_dir).read().drop("n_stop")


def stream_trait_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update ``trait_predictions`` for unrated vloggers using the saved ``models``.

    If ``output`` has no models, they are fitted and saved first. Later runs do not refit them.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    if not has_output(spark, f"{output_dir}/models"):
        fit_trait_models(spark, data_dir, output_dir)
    trackers.track_predictions(
        tables.stream("transcripts"),
        vlogger_table(spark, data_dir),
        tables.word_lists(),
        load_models(spark, f"{output_dir}/models"),
        output_dir,
    ).awaitTermination()
    return trackers.prediction_table(spark, output_dir).read()


def stream_side_file_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log valid and invalid line counts for new side files, and quarantine the invalid lines."""
    output_dir = resolve_output_folder(spark, output)
    side_files = Tables(spark, data_dir).stream("side_files")
    trackers.track_side_files(side_files, output_dir).awaitTermination()
    return trackers.check_log_table(spark, output_dir).read()
