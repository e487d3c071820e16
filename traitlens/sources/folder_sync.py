"""Incrementally sync a directory of text files to a Parquet table.

The table doubles as the sync state: files whose size and modification time match their row are
skipped. There is no separate log to drift out of sync, and an interrupted run can simply be rerun.
Change detection joins only file metadata; file contents are written directly to the table.
"""

from pyspark.sql import DataFrame, SparkSession

from traitlens.functions.text import id_from_path
from traitlens.operators.joins import selective_anti_join
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.storage import (
    is_folder,
    materialize,
    new_staging_path,
    temporary_stages,
)
from traitlens.schema import ID, TABLE_SCHEMAS
from traitlens.sources.outputs import (
    current_path,
    append_to_table,
    has_output,
    replace_table,
)
from traitlens.sources.text_folder import list_files, with_file_bodies

SCHEMA = f"{TABLE_SCHEMAS['transcripts']}, n_bytes bigint"

_STAMP = "(n_bytes, modified_at)"
_ID = f"{id_from_path('file_path')} AS {ID}"


def sync_folder(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Sync a transcripts table with a directory and return each file's ``change`` status.

    The status is ``added``, ``changed``, ``removed``, ``unchanged`` or ``unreadable``. A file that
    is inaccessible or was deleted after listing keeps any existing row and is retried on the next
    run. New files are appended. Only changed or removed files trigger a full table rewrite.
    """
    report_path = new_staging_path(spark)
    with temporary_stages(spark):
        target_df = _read_current_table(spark, table)
        changes_df = materialize(_detect_changes(list_files(spark, root), target_df))
        added_df, modified_df, removed_df = (
            changes_df.filter(f"change = '{status}'")
            for status in ("added", "changed", "removed")
        )
        updates_df = materialize(_read(modified_df, root))
        stale_paths_df = removed_df.select("file_path").union(
            updates_df.select("file_path")
        )
        if not (is_folder(spark, table) and stale_paths_df.isEmpty()):
            retained_df = selective_anti_join(
                target_df, materialize(stale_paths_df), "file_path"
            )
            replace_table(
                retained_df.unionByName(updates_df).unionByName(_read(added_df, root)),
                table,
            )
        elif not added_df.isEmpty():
            append_to_table(_read(added_df, root), table)
        return materialize(
            _mark_unreadable_files(changes_df, _read_current_table(spark, table)),
            report_path,
        )


def _read_current_table(spark: SparkSession, table: str) -> DataFrame:
    if not has_output(spark, table):
        return create_small_dataframe(spark, [], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(current_path(spark, table))


def _detect_changes(listing_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Diff the listing against the table, returning each file's status and listed metadata."""
    new_df = listing_df.selectExpr("file_path", f"{_STAMP} AS now")
    old_df = target_df.selectExpr("file_path", f"{_STAMP} AS before")
    change_expr = """CASE
        WHEN before IS NULL THEN 'added'
        WHEN now IS NULL THEN 'removed'
        WHEN now <=> before THEN 'unchanged'
        ELSE 'changed'
    END AS change"""
    return new_df.join(old_df, "file_path", "full").selectExpr(
        "file_path", "now.*", change_expr
    )


def _read(files_df: DataFrame, root: str) -> DataFrame:
    readable_df = with_file_bodies(files_df, root).filter("body IS NOT NULL")
    return readable_df.selectExpr(
        "file_path", _ID, "body AS text", "modified_at", "n_bytes"
    )


def _mark_unreadable_files(changes_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Mark listed files as ``unreadable`` if their row is still missing or stale after the sync."""
    synced_df = target_df.selectExpr("file_path", f"{_STAMP} AS after")
    change_expr = (
        f"if(change = 'removed' OR after <=> {_STAMP}, change, 'unreadable') AS change"
    )
    return changes_df.join(synced_df, "file_path", "left").selectExpr(
        "file_path", _ID, change_expr, "n_bytes"
    )
