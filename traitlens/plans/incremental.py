"""Jobs that incrementally merge incoming files into tables, batched by ``modified_at`` period.

Each merge runs independently and reads its state from the target table. Rerunning a job with the
same ``output`` processes only incomplete periods and late-arriving files.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from traitlens.functions.sql import literal, alias_all
from traitlens.functions.values import utc_day
from traitlens.operators import sentiment
from traitlens.operators.features import filter_to_population
from traitlens.operators.joins import selective_semi_join
from traitlens.operators.ordering import latest_per_key
from traitlens.operators.reshape import aggregate, sum_by
from traitlens.plans.ingest import DELIVERY_ORDER, score_lines
from traitlens.runtime.storage import materialize, resolve_output_folder
from traitlens.schema import ID, SCORE_FILE, SCORES, TABLE_SCHEMAS
from traitlens.sources.batch_tables import BatchLog, MergedTable
from traitlens.sources.deliveries import (
    QUARANTINE_SCHEMA,
    get_rejected_lines,
    materialize_parsed_lines,
    to_typed_records,
)
from traitlens.sources.tables import Tables

_NO_ORIGIN = {
    "modified_at": "timestamp(NULL)",
    "file_path": "string(NULL)",
    "line_no": "int(NULL)",
}

# Maximum number of part files to list in a file-pruning filter.
_MAX_NAMED_PARTS = 10_000


def pending_batches(
    files: DataFrame, table: BatchLog, unit: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a batch ID and the unprocessed files for each pending period, oldest first.

    Each batch's file manifest is written next to the table before it is yielded. Late-arriving
    files change a period's batch ID and are identified using the manifests of its applied batches.
    """
    manifests = BatchLog(table.spark, f"{table.path}_files", "file_path string")
    applied_batches = table.applied_batches()
    for period_start, min_micros, max_micros, fingerprint in _summarize_periods(
        files, unit
    ):
        batch_id = f"{period_start}_{fingerprint}"
        if batch_id in applied_batches:
            continue
        period_filter = f"modified_at BETWEEN timestamp_micros({min_micros}) AND timestamp_micros({max_micros})"
        new_files = files.filter(period_filter)
        if prior_batches := {
            name for name in applied_batches if name.startswith(period_start)
        }:
            new_files = _find_unprocessed_files(
                new_files, manifests.read_batches(prior_batches)
            )
        manifests.apply(new_files.select("file_path"), batch_id)
        yield batch_id, new_files


def current_scores(spark: SparkSession, folder: str) -> MergedTable:
    """Return the score table: the latest ingested record per ID, or its initial row if none."""
    lineage_schema = "modified_at timestamp, file_path string, line_no int"
    keep_latest = partial(latest_per_key, keys=[ID], order=DELIVERY_ORDER)
    schema = f"{TABLE_SCHEMAS['trait_scores']}, {lineage_schema}"
    return MergedTable(spark, f"{folder}/current_scores", schema, ID, keep_latest)


def quarantined_score_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input lines rejected while merging into ``current_scores`` in ``folder``.

    Only batches whose valid records were committed are included, so retrying an interrupted merge
    does not produce duplicate rejected lines.
    """
    return _quarantine(spark, folder).read_batches(
        current_scores(spark, folder).applied_batches()
    )


def upsert_trait_scores(
    spark: SparkSession, data_dir: str, output: str | None = None, unit: str = "quarter"
) -> DataFrame:
    """Upsert new and corrected scores into ``current_scores``, keeping the latest per ID."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    target = current_scores(spark, output_dir)
    quarantine = _quarantine(spark, output_dir)
    target.apply(
        tables["trait_scores"].selectExpr("*", *alias_all(_NO_ORIGIN)), "start"
    )
    score_files = tables["side_files"].filter("kind = 'scores'")
    for batch_id, files in pending_batches(score_files, target, unit):
        lines = materialize_parsed_lines(score_lines(files))
        quarantine.apply(get_rejected_lines(lines), batch_id)
        target.apply(
            to_typed_records(lines, SCORE_FILE, keep=["modified_at"]), batch_id
        )
    lineage_exprs = alias_all({"source_file": "file_path", "source_line": "line_no"})
    return target.read().selectExpr(ID, *SCORES, *lineage_exprs)


def current_transcripts(spark: SparkSession, folder: str) -> MergedTable:
    """Return the transcript table, which keeps the most recently modified file per ID."""
    keep_latest = partial(latest_per_key, keys=[ID], order=["modified_at", "file_path"])
    schema = f"{ID} string, file_path string, modified_at timestamp, text string"
    return MergedTable(spark, f"{folder}/current_transcripts", schema, ID, keep_latest)


def upsert_latest_transcripts(
    spark: SparkSession, data_dir: str, output: str | None = None, unit: str = "quarter"
) -> DataFrame:
    """Upsert the latest non-null transcript per ID into ``current_transcripts``.

    A late-arriving older file never overwrites a newer one.
    """
    target = current_transcripts(spark, resolve_output_folder(spark, output))
    for batch_id, files in pending_batches(
        Tables(spark, data_dir)["transcripts"], target, unit
    ):
        target.apply(files.filter("text IS NOT NULL"), batch_id)
    return target.read()


def emotion_counts(spark: SparkSession, folder: str) -> MergedTable:
    """Return the emotion profile table. It stores counts because shares are not additive."""
    schema = ", ".join(
        [f"{ID} string", *(f"{name} bigint" for name in sentiment.hit_count_exprs())]
    )
    return MergedTable(
        spark, f"{folder}/emotion_counts", schema, ID, partial(sum_by, keys=[ID])
    )


def refresh_emotion_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update ``emotion_counts`` in monthly batches without reprocessing earlier transcripts."""
    tables = Tables(spark, data_dir)
    target = emotion_counts(spark, resolve_output_folder(spark, output))
    weights = sentiment.build_word_weights(tables.word_lists())
    for batch_id, files in pending_batches(tables["transcripts"], target, "month"):
        target.apply(sentiment.aggregate_hit_counts(files, weights), batch_id)
    profiles = target.read().selectExpr(
        ID, "n_hits", *alias_all(sentiment.emotion_share_exprs())
    )
    return filter_to_population(profiles, tables["vloggers"])


def _quarantine(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/current_scores_quarantine", QUARANTINE_SCHEMA)


def _find_unprocessed_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the rows of a Parquet table whose ``file_path`` is not in ``manifest``.

    A path-only scan finds the part files with unprocessed rows, and the rest are pruned. Only part
    files with both processed and unprocessed rows need a further join. If more than
    ``_MAX_NAMED_PARTS`` part files match, pruning is skipped and the entire input is joined.
    """
    part_file = F.col("_metadata.file_path")
    paths = files.select("file_path", part_file.alias("part"))
    flagged_paths = paths.join(
        manifest.selectExpr("file_path", "true AS is_listed"), "file_path", "left"
    )

    def filter_unprocessed(df: DataFrame) -> DataFrame:
        unprocessed_paths = materialize(
            flagged_paths.filter("is_listed IS NULL").select("file_path")
        )
        return selective_semi_join(df, unprocessed_paths, "file_path")

    part_counts = aggregate(
        flagged_paths, ["part"], n="count(*)", n_listed="count(is_listed)"
    )
    pending_parts = part_counts.filter("n > n_listed").take(_MAX_NAMED_PARTS + 1)
    if len(pending_parts) > _MAX_NAMED_PARTS:
        return filter_unprocessed(files)
    new_files = files.filter(
        part_file.isin([row.part for row in pending_parts if not row.n_listed])
    )
    if mixed_parts := [row.part for row in pending_parts if row.n_listed]:
        new_files = new_files.unionByName(
            filter_unprocessed(files.filter(part_file.isin(mixed_parts)))
        )
    return new_files


def _summarize_periods(files: DataFrame, unit: str) -> list[Row]:
    """Return the start date, ``modified_at`` range and file path hash of each UTC period.

    ``unit`` is ``week``, ``month``, ``quarter`` or ``year``. Filtering on a plain timestamp range
    allows predicate pushdown, so Parquet statistics can skip rows from other periods.
    """
    period_start_expr = f"string(trunc({utc_day('modified_at')}, {literal(unit)}))"
    periods = aggregate(
        files.selectExpr("*", f"{period_start_expr} AS start"),
        ["start"],
        first="unix_micros(min(modified_at))",
        last="unix_micros(max(modified_at))",
        fingerprint="hex(bit_xor(xxhash64(file_path)))",
    )
    return sorted(periods.collect())
