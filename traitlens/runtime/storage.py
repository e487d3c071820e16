"""Shared cluster storage, file system helpers and staging tables."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Staging directories created within the innermost ``temporary_stages`` block.
_temporary_stage_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary_stages", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local sessions fall
    back to a temporary directory when it is unset.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="traitlens-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/traitlens/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output directory, defaulting to a new path in the shared directory."""
    return output_dir.rstrip("/") if output_dir else new_shared_path(spark, "output")


def new_staging_path(spark: SparkSession) -> str:
    """Allocate a unique path for a staging table.

    It is deleted when the enclosing ``temporary_stages`` block exits, or else on application exit.
    """
    staging_dir = new_shared_path(spark, "stage")
    fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (temp_paths := _temporary_stage_paths.get()) is not None:
        temp_paths.append(staging_dir)
    return f"{staging_dir}/rows"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    The path defaults to ``new_staging_path``. The staged data survives executor loss, supports
    column pruning in later scans, and has a known size.
    """
    spark = df.sparkSession
    path = path or new_staging_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the staging tables created within the block when it exits.

    To keep a result, write it to a path allocated with ``new_staging_path`` before the block.
    """
    staging_dirs: list[str] = []
    token = _temporary_stage_paths.set(staging_dirs)
    try:
        yield
    finally:
        _temporary_stage_paths.reset(token)
        for staging_dir in staging_dirs:
            fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query within the block."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def rotate_staging_paths(spark: SparkSession) -> Iterator[str]:
    """Yield staging paths for a table that is iteratively rewritten from its previous version.

    Each iteration deletes all but the previous path, so at most two versions are retained.
    """
    staging_paths: list[str] = []
    while True:
        if len(staging_paths) == 2:
            fs, hadoop_path = _get_fs_and_path(spark, staging_paths.pop(0))
            fs.delete(hadoop_path, True)
        staging_paths.append(new_staging_path(spark))
        yield staging_paths[-1]


class PartitionedStagingTable:
    """A staging table that supports incremental appends and dropping partitions early."""

    def __init__(self, spark: SparkSession, schema: str, partition_col: str) -> None:
        self._spark = spark
        self._schema = schema
        self._column = partition_col
        self._folder = new_staging_path(spark)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        df.write.parquet(self._folder, mode="append", partitionBy=self._column)

    def read(self, partitions: Sequence[str]) -> DataFrame:
        """Read the current contents of the given partitions."""
        df = self._spark.read.schema(self._schema).parquet(self._folder)
        return df.filter(df[self._column].isin(*partitions))

    def free(self, partitions: Sequence[str]) -> None:
        """Delete the given partitions from the table."""
        partition_dirs = {f"{self._column}={partition}" for partition in partitions}
        fs, table_path = _get_fs_and_path(self._spark, self._folder)
        for status in fs.listStatus(table_path):
            if status.getPath().getName() in partition_dirs:
                fs.delete(status.getPath(), True)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, failing if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as file:
        file.write(content)


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to the shared directory and return its URI. It is deleted on application exit."""
    path = f"{new_shared_path(spark, 'file')}-{name}"
    create_file(spark, path, content)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return to_absolute_uri(spark, path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_path_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing rather than overwriting an existing target."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot rename {source} to {target}")


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, using the default file system if it specifies none."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
