"""Build row keys for a corpus and join findings back to it with minimal shuffling of text."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import quote, unused_name
from traitlens.operators.sieve import split_by_bloom_filter
from traitlens.runtime.sizing import get_input_files, fits_broadcast, use_all_cores


def sanitize_text(column: str) -> Column:
    """Convert a text column to valid UTF-8, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(quote(column)), F.lit("")))


def row_key(key: str, *content: str) -> Column:
    """Build a composite key from a row's id and a hash of its content.

    The key is never null, and rows share it only if they have the same id and content. Duplicate
    texts with different ids get different keys, so they do not skew joins.
    """
    return F.struct(
        F.col(quote(key)).alias("id"), F.xxhash64(*map(quote, content)).alias("hash")
    )


def select_keyed_texts(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Select only ``row_key`` and the sanitized ``text`` of every row."""
    texts = documents.select(
        row_key(key, text).alias("row_key"), sanitize_text(text).alias("text")
    )
    return use_all_cores(texts, "row_key")


def split_input(df: DataFrame, n_splits: int) -> list[DataFrame]:
    """Divide a DataFrame into at most ``n_splits`` splits for sequential processing.

    A file-backed table is split by file ranges, so it is scanned only once across all splits.
    Any other input is split by a hash of ``row_key`` and recomputed for each split.
    """
    # The metadata column uses a single slash for URIs without a host.
    files = sorted(path.replace(":///", ":/", 1) for path in get_input_files(df))
    if not files:
        return [
            df.filter(f"pmod(xxhash64(row_key), {n_splits}) = {i}")
            for i in range(n_splits)
        ]
    file_path, n_splits = df.metadataColumn("_metadata").file_path, min(
        n_splits, len(files)
    )
    bounds = ["", *(files[len(files) * i // n_splits] for i in range(1, n_splits))]
    splits = [
        df.filter((file_path >= start) & (file_path < end))
        for start, end in pairwise(bounds)
    ]
    return [*splits, df.filter(file_path >= bounds[-1])]


def get_sql_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a SQL string."""
    return df.schema[column].dataType.simpleString()


def join_findings(
    df: DataFrame, key_expr: Column, findings: DataFrame, how: str
) -> DataFrame:
    """Inner, left, semi or anti join ``df`` to materialized findings that match few of its rows.

    ``key_expr`` computes the join key to match against ``findings.row_key``. If the findings are
    too large to broadcast, a Bloom filter lets unmatched rows skip the shuffle.
    """
    join_key = unused_name("row_key", [*df.columns, *findings.columns])
    df = df.withColumn(join_key, key_expr)
    findings = findings.withColumnRenamed("row_key", join_key)
    if fits_broadcast(findings):
        return df.join(F.broadcast(findings), join_key, how).drop(join_key)
    candidates, unmatched = split_by_bloom_filter(df, findings, join_key)
    joined = candidates.join(findings, join_key, how)
    if how in ("left", "left_anti"):
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined.drop(join_key)
