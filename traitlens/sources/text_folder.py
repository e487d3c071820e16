"""Recursively read a directory of text files, one row per file.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, and hold the
whole listing in one process. Here tasks list the directories and read the files, so every file is
found. Directories are repartitioned at each depth, and listings are written to a table page by
page, so even a flat directory with many millions of files needs only one page in memory.

A directory may be mounted on all nodes, or be on any file system that the session can read, such as
HDFS, S3 or a mount table. Remote storage is accessed with the session's connectors and credentials.
Symlinks in a mounted directory are followed, unless they form a cycle.
"""

import math
import os
import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from traitlens.functions.sql import literal
from traitlens.functions.text import id_from_path, split_lines
from traitlens.runtime import java
from traitlens.runtime.sizing import task_count
from traitlens.runtime.storage import to_absolute_uri, is_folder, materialize
from traitlens.schema import ID

# Arrow batch sizes for a mounted directory: entries when listing, characters when reading.
_BATCH_NAMES = 10_000
_BATCH_CHARACTERS = 16 * 2**20

# Number of concurrent remote file reads per task.
_CONCURRENT_READS = 16

# Approximate cap on files per task: opening a file costs far more than its row size suggests.
_TASK_FILES = 100_000

# Times are in milliseconds. Only remote listings include each file's size and modification time.
_STAMP = pa.schema(
    [("file_path", pa.string()), ("n_bytes", pa.int64()), ("time", pa.int64())]
)
_ENTRY = _STAMP.append(pa.field("is_folder", pa.bool_()))

# Unlike other errors, these cannot be fixed by retrying the task.
_UNREADABLE = FileNotFoundError, PermissionError

Batches = Iterator[pa.RecordBatch]


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` as ``file_path`` (relative, exactly as on disk) and ``body``.

    Invalid UTF-8 bytes become the replacement character. The listing is materialized before any
    file is read, so a retried task reads the same files even if new ones have arrived.
    """
    tree = _open(spark, root)
    return tree.bodies(_walk(spark, tree).select("file_path"), strict=True)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file's ``file_path``, ``n_bytes`` and ``modified_at`` without opening it."""
    tree = _open(spark, root)
    files = tree.stamped(_walk(spark, tree))
    return files.selectExpr(
        "file_path", "n_bytes", "timestamp_millis(time) AS modified_at"
    )


def with_file_bodies(files: DataFrame, root: str) -> DataFrame:
    """Add a ``body`` column to materialized ``list_files`` rows, in the tasks that read the files.

    The body is null if the file was removed after the listing or read permission is denied.
    """
    return _open(files.sparkSession, root).bodies(
        _repartition_files(files, files.count()), strict=False
    )


def read_corpus(
    spark: SparkSession, root: str, key: str = ID, line_separator: str = "\n"
) -> DataFrame:
    """Read documents as ``file_path``, the ID parsed from the file name, ``text`` and ``n_lines``.

    Lines are joined with ``line_separator``, regardless of the file's original line endings.
    """
    files = read_files(spark, root).selectExpr(
        "file_path", f"{split_lines('body')} AS file_lines"
    )
    return files.selectExpr(
        "file_path",
        f"{id_from_path('file_path')} AS {key}",
        f"array_join(file_lines, {literal(line_separator)}) AS text",
        "bigint(size(file_lines)) AS n_lines",
    )


class _RemoteFolder:
    """A directory in remote storage. Only Hadoop's Java API can list it with pagination."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        source_path = Path(__file__).with_name("RemoteFolder.java")
        self._functions = java.create_java_object(spark, source_path, uri, hadoop_conf)

    def entries(self, folders: DataFrame) -> DataFrame:
        return java.flat_map(
            folders, self._functions.lister(), from_arrow_schema(_ENTRY)
        )

    def stamped(self, files: DataFrame) -> DataFrame:
        return files

    def bodies(self, files: DataFrame, strict: bool) -> DataFrame:
        reader = self._functions.reader(_CONCURRENT_READS, strict)
        return java.map_partitions(files, reader, _add_body_field(files.schema))


@dataclass(frozen=True)
class _MountedFolder:
    """A directory mounted at the same path on every node.

    Bypasses Hadoop, which would load the whole listing at once and omit some file names.
    """

    path: str

    def entries(self, folders: DataFrame) -> DataFrame:
        return folders.mapInArrow(self.list_batches, from_arrow_schema(_ENTRY))

    def stamped(self, files: DataFrame) -> DataFrame:
        return files.mapInArrow(self.stamp_batches, from_arrow_schema(_STAMP))

    def bodies(self, files: DataFrame, strict: bool) -> DataFrame:
        return files.mapInArrow(
            partial(self.read_batches, strict=strict), _add_body_field(files.schema)
        )

    def list_batches(self, folder_batches: Batches) -> Batches:
        entries = (
            entry
            for folder in _iter_file_paths(folder_batches)
            for entry in self._entries_of(folder)
        )
        while page := list(islice(entries, _BATCH_NAMES)):
            yield pa.RecordBatch.from_pylist(page, _ENTRY)

    def stamp_batches(self, file_batches: Batches) -> Batches:
        for batch in file_batches:
            yield pa.RecordBatch.from_pylist(
                list(map(self._stamp_of, _iter_file_paths([batch]))), _STAMP
            )

    def read_batches(self, file_batches: Batches, strict: bool) -> Batches:
        for batch in file_batches:
            bodies, n_chars = [], 0
            for n_read, path in enumerate(_iter_file_paths([batch]), 1):
                bodies.append(self._body_of(path, strict))
                n_chars += len(bodies[-1] or "")
                if n_chars >= _BATCH_CHARACTERS or n_read == len(batch):
                    rows = batch[n_read - len(bodies) : n_read]
                    yield rows.append_column("body", pa.array(bodies, pa.string()))
                    bodies, n_chars = [], 0

    def _entries_of(self, folder: str) -> Iterator[dict]:
        with os.scandir(os.path.join(self.path, folder)) as listing:
            for entry in listing:
                if entry.is_file() or (
                    entry.is_dir() and not self._leads_back(entry, folder)
                ):
                    name = os.fsencode(entry.name).decode("utf-8", errors="replace")
                    yield {
                        "file_path": posixpath.join(folder, name),
                        "is_folder": entry.is_dir(),
                    }

    def _leads_back(self, entry: os.DirEntry, folder: str) -> bool:
        """Return whether the entry is a symlink that would create a cycle in the traversal."""
        if not entry.is_symlink():
            return False
        ancestors = (
            Path(self.path, ancestor).resolve()
            for ancestor in (folder, *Path(folder).parents)
        )
        return any(
            ancestor.is_relative_to(Path(entry).resolve()) for ancestor in ancestors
        )

    def _stamp_of(self, path: str) -> dict:
        try:
            file_stat = Path(self.path, path).stat()
        except _UNREADABLE:
            return {"file_path": path}
        return {
            "file_path": path,
            "n_bytes": file_stat.st_size,
            "time": file_stat.st_mtime_ns // 10**6,
        }

    def _body_of(self, path: str, strict: bool) -> str | None:
        try:
            return Path(self.path, path).read_bytes().decode("utf-8", errors="replace")
        except _UNREADABLE:
            if strict:
                raise
            return None


def _open(spark: SparkSession, root: str) -> _MountedFolder | _RemoteFolder:
    if not is_folder(spark, root):
        raise FileNotFoundError(f"no folder at {root}")
    uri = to_absolute_uri(spark, root)
    if uri.startswith("file:"):
        return _MountedFolder(unquote(urlsplit(uri).path))
    return _RemoteFolder(spark, uri)


def _walk(spark: SparkSession, tree: _MountedFolder | _RemoteFolder) -> DataFrame:
    """List the tree breadth-first, materializing each level, and repartition the file entries."""
    files_by_depth, n_files = [], 0
    folders = spark.sql("SELECT '' AS file_path")
    while folders is not None:
        observation = Observation()
        count_exprs = F.expr("count_if(is_folder) AS folders"), F.expr(
            "count_if(!is_folder) AS files"
        )
        entries = materialize(tree.entries(folders).observe(observation, *count_exprs))
        files_by_depth.append(entries.where("NOT is_folder"))
        n_files += observation.get["files"]
        n_partitions = min(observation.get["folders"], task_count(spark))
        folders = (
            entries.where("is_folder").repartition(n_partitions, "file_path")
            if n_partitions
            else None
        )
    return _repartition_files(reduce(DataFrame.union, files_by_depth), n_files)


def _repartition_files(files: DataFrame, n_files: int) -> DataFrame:
    parallelism = min(
        task_count(files.sparkSession), math.ceil(n_files / _CONCURRENT_READS)
    )
    return files.repartition(max(parallelism, n_files // _TASK_FILES, 1), "file_path")


def _add_body_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField("body", StringType())])


def _iter_file_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["file_path"].to_pylist())
