"""Publish versioned outputs by renaming them to stable paths that any tool can read.

A new result for ``out/name`` is first staged at ``out/_versions/name/v000007``. Once it is
committed, the previous output is archived alongside it as ``v000007-replaced`` and the new one is
renamed into place. An interrupted write therefore leaves the last complete output intact, and no
job deletes or overwrites anything under a path it was given.
"""

import logging
import posixpath
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from traitlens.runtime.storage import exists, glob_paths, rename

log = logging.getLogger(__name__)

_MARKER = "/_SUCCESS"
_VERSION_NAME = re.compile(r"/v(\d{6,})(?:-([\w.-]+))?$")


class Version(NamedTuple):
    """A single write to a versioned directory, with the label assigned by its writer."""

    number: int
    label: str
    path: str


def complete_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List committed versions (those with a ``_SUCCESS`` marker), oldest first."""
    markers = glob_paths(spark, f"{folder}/v*{_MARKER}")
    return _parse_versions([marker.removesuffix(_MARKER) for marker in markers])


def next_version_number(spark: SparkSession, folder: str) -> int:
    """Return the next version number, accounting for uncommitted versions."""
    versions = _parse_versions(glob_paths(spark, f"{folder}/v*"))
    return versions[-1].number + 1 if versions else 1


def write_version(
    writer: DataFrameWriter, folder: str, number: int, label: str = ""
) -> Version:
    """Write a new version using a configured writer."""
    if not re.fullmatch(r"[\w.-]*", label):
        raise ValueError(
            f"a label holds only letters, digits, '_', '.' and '-', unlike {label!r}"
        )
    path = f"{folder}/v{number:06d}" + (f"-{label}" if label else "")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)
    return Version(number, label, path)


def publish(
    spark: SparkSession, writer: DataFrameWriter, output: str, single_file: bool = False
) -> None:
    """Write a new version and move it to ``output``, archiving any previous output.

    The output is a directory of part files or, with ``single_file``, the writer's only part file.
    """
    versions_dir = _get_versions_folder(output)
    version_path = write_version(
        writer, versions_dir, next_version_number(spark, versions_dir)
    ).path
    (staged_path,) = (
        glob_paths(spark, f"{version_path}/part-*") if single_file else [version_path]
    )
    if exists(spark, output):
        rename(spark, output, f"{version_path}-replaced")
    rename(spark, staged_path, output)
    log.info("Wrote %s", output)


def has_output(spark: SparkSession, output: str) -> bool:
    """Return whether a complete output is available to read."""
    return _find_output_path(spark, output) is not None


def current_path(spark: SparkSession, output: str) -> str:
    """Resolve an output's path, using the staged version if publishing stopped before the rename."""
    if (path := _find_output_path(spark, output)) is None:
        raise FileNotFoundError(f"no complete output at {output}")
    return path


def replace_table(df: DataFrame, output: str) -> DataFrame:
    """Create or replace a Parquet table and return a DataFrame that reads from it."""
    spark = df.sparkSession
    # Coalesce local DataFrames to avoid writing one tiny file per core.
    output_df = df.coalesce(1) if df.isLocal() else df
    publish(spark, output_df.write.format("parquet"), output)
    return spark.read.schema(df.schema).parquet(output)


def append_to_table(df: DataFrame, output: str) -> None:
    """Append rows to a Parquet table, adding each part file atomically.

    Avoids Spark's append mode, which may also commit leftover files from an interrupted run.
    """
    spark = df.sparkSession
    versions_dir = _get_versions_folder(output)
    writer = df.write.format("parquet")
    version = write_version(
        writer, versions_dir, next_version_number(spark, versions_dir), "added"
    )
    for part_file in glob_paths(spark, f"{version.path}/part-*"):
        rename(spark, part_file, posixpath.join(output, posixpath.basename(part_file)))
    log.info("Extended %s", output)


def read_table(spark: SparkSession, output: str) -> DataFrame:
    """Read a table written by ``replace_table``."""
    return spark.read.parquet(current_path(spark, output))


def _find_output_path(spark: SparkSession, output: str) -> str | None:
    if exists(spark, output):
        return output
    versions = complete_versions(spark, _get_versions_folder(output))
    staged_paths = (
        v.path for v in versions if v.number == versions[-1].number and not v.label
    )
    return next(
        (path for path in staged_paths if glob_paths(spark, f"{path}/part-*")), None
    )


def _get_versions_folder(output: str) -> str:
    parent, name = posixpath.split(output.rstrip("/"))
    return posixpath.join(parent, "_versions", name)


def _parse_versions(paths: list[str]) -> list[Version]:
    matches = filter(None, map(_VERSION_NAME.search, paths))
    return sorted(
        Version(int(match[1]), match[2] or "", match.string) for match in matches
    )
