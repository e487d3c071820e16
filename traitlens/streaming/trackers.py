"""Streaming queries that incrementally update tables using the same operators as the batch jobs.

Each query stores its Spark checkpoint next to its table in the output directory. When restarted
on that directory, it resumes where it stopped: the checkpoint records which files were read, and
writes are idempotent because the table skips micro-batches it has already applied. There are no
watermarks, so late files are never dropped. Counts are aggregated in the tables rather than held
as streaming state, and intermediate tables are cleaned up after each micro-batch.

Without ``every``, a query processes the available files and stops. With a trigger interval such as
``"5 minutes"`` it keeps running.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from traitlens.functions.sql import alias_all
from traitlens.functions.values import utc_day
from traitlens.models.scoring import predict
from traitlens.models.spec import TRAIT_SPEC
from traitlens.models.training import TraitModels
from traitlens.operators import words
from traitlens.operators.features import (
    encode_gender,
    features_from_counts,
    filter_to_population,
    text_count_aggregates,
    text_counts,
)
from traitlens.operators.lexicons import WordLists
from traitlens.operators.ordering import latest_per_key
from traitlens.operators.reshape import aggregate, sum_by
from traitlens.operators.sentiment import count_hits
from traitlens.operators.style import (
    style_feature_exprs,
    style_count_exprs,
    style_profile,
)
from traitlens.runtime.storage import materialize, temporary_stages
from traitlens.schema import ID, SCORES
from traitlens.sources import deliveries
from traitlens.sources.batch_tables import BatchLog, MergedTable


def word_count_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of cumulative token and file counts per word."""
    schema = "word string, n bigint, n_files bigint"
    merge_counts = partial(sum_by, keys=["word"])
    return MergedTable(spark, f"{output_dir}/word_counts", schema, "word", merge_counts)


def track_word_counts(
    transcripts: DataFrame,
    vloggers: DataFrame,
    stop_words: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge word counts for known vloggers into ``word_count_table``."""
    table = word_count_table(transcripts.sparkSession, output_dir)

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        counts = words.word_and_file_counts(
            words.filter_by_speakers(batch_df, vloggers)
        )
        table.apply(words.drop_stop_words(counts, stop_words), batch_id)

    return _start_query(transcripts, merge_batch, table, every)


def daily_emotion_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of daily hits per emotion. A late file changes all shares for its day."""

    def merge_hits(hits: DataFrame) -> DataFrame:
        daily_hits = aggregate(hits, ["day", "sentiment"], n_hits="sum(n_hits)")
        return daily_hits.selectExpr(
            "*", "n_hits / sum(n_hits) OVER (PARTITION BY day) AS share"
        )

    schema = "day date, sentiment string, n_hits bigint, share double"
    return MergedTable(
        spark,
        f"{output_dir}/daily_emotions",
        schema,
        "day",
        merge_hits,
        compact_after=1,
    )


def track_daily_emotions(
    transcripts: DataFrame,
    vloggers: DataFrame,
    word_lists: WordLists,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge lexicon hits into ``daily_emotion_table`` by each file's UTC modification date."""
    table = daily_emotion_table(transcripts.sparkSession, output_dir)

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        known_transcripts = words.filter_by_speakers(batch_df, vloggers)
        tokens = words.tokenize(
            known_transcripts.selectExpr(f"{utc_day('modified_at')} AS day", "text")
        )
        hits = count_hits(tokens, word_lists, ["day", "sentiment"])
        table.apply(hits.withColumnRenamed("n", "n_hits"), batch_id)

    return _start_query(transcripts, merge_batch, table, every)


def style_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of style features and their underlying counts per known vlogger."""

    def merge_profiles(profiles: DataFrame) -> DataFrame:
        counts = sum_by(profiles.select(ID, *style_count_exprs()), [ID])
        return counts.selectExpr(
            ID, "n_tokens", "n_stop", *alias_all(style_feature_exprs())
        )

    schema = f"""
        {ID} string, n_tokens bigint, n_stop bigint, sum_i bigint, prop_i double, sum_you bigint,
        prop_you double, prop_you_i double, prop_sw double
    """
    return MergedTable(
        spark, f"{output_dir}/style_features", schema, ID, merge_profiles
    )


def track_style_features(
    transcripts: DataFrame,
    vloggers: DataFrame,
    stop_words: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge counts from known vloggers' new files into ``style_table``."""
    table = style_table(transcripts.sparkSession, output_dir)

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.apply(
            filter_to_population(style_profile(batch_df, stop_words), vloggers),
            batch_id,
        )

    return _start_query(transcripts, merge_batch, table, every)


def text_count_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of counts used to derive each unrated vlogger's text features."""
    schema = ", ".join(
        [f"{ID} string", *(f"{name} bigint" for name in text_count_aggregates())]
    )
    return MergedTable(
        spark, f"{output_dir}/text_counts", schema, ID, partial(sum_by, keys=[ID])
    )


def prediction_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the table of predictions and input file counts per unrated vlogger."""
    schema = ", ".join(
        [f"{ID} string", "n_files bigint", *(f"{name} double" for name in SCORES)]
    )
    keep_latest = partial(latest_per_key, keys=[ID], order=["n_files"])
    return MergedTable(
        spark, f"{output_dir}/trait_predictions", schema, ID, keep_latest
    )


def track_predictions(
    transcripts: DataFrame,
    entities: DataFrame,
    word_lists: WordLists,
    models: TraitModels,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Rescore an unrated vlogger in ``prediction_table`` whenever one of their files arrives.

    ``entities`` has one row per vlogger with gender, scores and measurements. New counts are added
    to ``text_count_table``, so earlier files are never read again.
    """
    count_table = text_count_table(transcripts.sparkSession, output_dir)
    table = prediction_table(transcripts.sparkSession, output_dir)
    unrated = materialize(encode_gender(entities).filter(TRAIT_SPEC.unrated))

    def rescore_batch(batch_df: DataFrame, batch_id: str) -> None:
        count_table.apply(
            filter_to_population(text_counts(batch_df, word_lists), unrated), batch_id
        )
        updated_features = features_from_counts(count_table.read_changed_by(batch_id))
        table.apply(
            predict(updated_features.join(unrated, ID), models, keep=["n_files"]),
            batch_id,
        )

    return _start_query(transcripts, rescore_batch, table, every)


def check_log_table(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the table of valid and invalid line counts per side file."""
    return BatchLog(
        spark, f"{output_dir}/side_file_checks", deliveries.CHECK_LOG_SCHEMA
    )


def quarantine_table(spark: SparkSession, output_dir: str) -> BatchLog:
    """Return the table of invalid side file lines and their rejection reasons."""
    return BatchLog(
        spark, f"{output_dir}/side_file_quarantine", deliveries.QUARANTINE_SCHEMA
    )


def track_side_files(
    side_files: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Validate new side files and append to ``check_log_table`` and ``quarantine_table``."""
    check_log = check_log_table(side_files.sparkSession, output_dir)
    quarantine = quarantine_table(side_files.sparkSession, output_dir)

    def validate_batch(batch_df: DataFrame, batch_id: str) -> None:
        lines = deliveries.materialize_parsed_lines(deliveries.validate_lines(batch_df))
        quarantine.apply(deliveries.get_rejected_lines(lines), batch_id)
        check_log.apply(deliveries.build_check_log(batch_df, lines), batch_id)

    return _start_query(side_files, validate_batch, check_log, every)


def _start_query(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, str], None],
    table: BatchLog,
    every: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch_df.sparkSession):
            on_batch(batch_df, str(batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{table.path}_checkpoint").start()
