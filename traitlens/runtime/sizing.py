"""DataFrame size estimates for broadcast and partitioning decisions."""

import math

from pyspark.sql import Column, DataFrame, SparkSession

WORD_LIST_LIMIT_SETTING = "spark.traitlens.wordListBroadcastBytes"
DEFAULT_WORD_LIST_LIMIT = 32 * 2**20

PARTITION_BYTES_SETTING = "spark.traitlens.portionBytes"
DEFAULT_PARTITION_BYTES = 8 * 2**20

# Keep the session's shuffle partitions while each is at most this multiple of the target size.
_SHUFFLE_PARTITION_SIZE_FACTOR = 2

# Below this size, processing on a single core is faster than a shuffle.
_MIN_REPARTITION_BYTES = 2**19


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate from the source files, or a very large value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_input_files(df: DataFrame) -> list[str]:
    """Return the input files if the plan only projects and filters a scan, else an empty list."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return df.inputFiles() if plan.nodeName() == "LogicalRelation" else []


def fits_broadcast(df: DataFrame) -> bool:
    """Check if a table that grows with the data is within the session's broadcast threshold."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def word_list_fits_broadcast(word_list: DataFrame) -> bool:
    """Check if a word list is within its own broadcast threshold.

    The threshold is higher because broadcasting a word list avoids shuffling every token.
    """
    limit = word_list.sparkSession.conf.get(
        WORD_LIST_LIMIT_SETTING, str(DEFAULT_WORD_LIST_LIMIT)
    )
    return estimate_size_in_bytes(word_list) <= int(limit)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for work whose cost Spark can't estimate from the input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def use_all_cores(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition an input too small to be read by all cores. Larger inputs are unchanged."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Spark's split size is never below the file open cost, even if that leaves cores idle.
    if (
        _MIN_REPARTITION_BYTES
        < estimate_size_in_bytes(df)
        < cores * spark._jconf.filesOpenCostInBytes()
    ):
        return df.repartition(cores, partition_col)
    return df


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate how many target-size partitions the source tables fill. Return 0 for a stream."""
    if df.isStreaming:
        return 0
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    # Deduplicate sizes, because a table read by several plan branches appears once per branch.
    sizes = {
        int(s.stats().sizeInBytes())
        for s in sources
        if s.nodeName() == "LogicalRelation"
    }
    target_bytes = int(
        df.sparkSession.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
    )
    return math.ceil(sum(sizes) / target_bytes)


def repartition_by_size(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition by the given columns to keep each partition roughly within the target size.

    Use this for operations whose memory usage grows with partition size. A file split can be many
    times the target size, and no split is smaller than a Parquet row group.
    """
    partitions = estimate_partition_count(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(math.ceil(partitions / cores) * cores, *partition_cols)
        if partitions > 1
        else df
    )


def required_shuffle_partitions(df: DataFrame) -> int | None:
    """Return the partition count for a full shuffle, or None if the session setting is enough."""
    configured_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    estimated_count = estimate_partition_count(df)
    return (
        estimated_count
        if estimated_count > _SHUFFLE_PARTITION_SIZE_FACTOR * configured_count
        else None
    )


def repartition_for_aggregation(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by the grouping keys if the session has too few shuffle partitions."""
    partitions = required_shuffle_partitions(df)
    return df.repartition(partitions, *keys) if partitions else df
