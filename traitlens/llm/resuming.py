"""Checkpoint results and recompute them only when their source tables change."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from traitlens.runtime.storage import (
    create_file,
    exists,
    freeing_shuffles,
    temporary_stages,
)
from traitlens.sources.outputs import replace_table

log = logging.getLogger(__name__)


def load_or_compute_table(
    path: str, sources: Sequence[DataFrame], compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the Parquet table at ``path``, computing it first if missing, incomplete or stale.

    A completed table contains a marker with a fingerprint of its source files. A table without a
    matching marker is replaced only after the new one is fully written, so an interruption at any
    point loses at most this computation.
    """
    spark = sources[0].sparkSession
    digest = hashlib.sha256(
        repr(list(map(_fingerprint_files, sources))).encode()
    ).hexdigest()
    marker_path = f"{path}/_made_from_{digest}"
    if exists(spark, marker_path):
        log.info("Found %s finished", path)
    else:
        with temporary_stages(spark):
            df = compute()
            with freeing_shuffles(spark):
                replace_table(df, path)
        create_file(spark, marker_path)
    return spark.read.parquet(path)


def _fingerprint_files(table: DataFrame) -> int | None:
    """Hash a table's file names, sizes and modification times without reading any data columns."""
    meta = table.metadataColumn("_metadata")
    files = table.select(
        meta.file_name, meta.file_size, meta.file_modification_time
    ).distinct()
    return (
        files.toDF("name", "size", "time").selectExpr("bit_xor(xxhash64(*))").first()[0]
    )
