"""NumPy aggregations over Arrow batches, for aggregates too wide to express in SQL."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.runtime.sizing import task_count

Summary = TypeVar("Summary")

# Maximum number of partition summaries merged by a single task or the driver.
_FAN_IN = 32

# Matrices with this many rows fit in the CPU cache.
_SLICE_ROWS = 1024


def reduce_batches(
    df: DataFrame,
    summarise_batch: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary],
    empty: Summary,
) -> Summary:
    """Summarise each partition locally, then merge the fixed-size summaries by tree reduction."""

    def merge_summaries(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        if (first := next(summaries, None)) is not None:
            summary = pickle.dumps(reduce(merge, summaries, first))
            yield pa.record_batch(
                {"task": [TaskContext.get().partitionId()], "summary": [summary]}
            )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            b.slice(offset, _SLICE_ROWS)
            for b in batches
            for offset in range(0, len(b), _SLICE_ROWS)
        )
        return merge_summaries(map(summarise_batch, slices))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_summaries(
            pickle.loads(value.as_py())
            for batch in batches
            for value in batch["summary"]
        )

    schema = "task bigint, summary binary"
    num_tasks = task_count(df.sparkSession)
    summaries = df.coalesce(num_tasks).mapInArrow(summarise_partition, schema)
    while num_tasks > _FAN_IN:
        num_tasks = math.ceil(num_tasks / _FAN_IN)
        repartitioned_df = summaries.repartitionById(num_tasks, F.expr("int(task)"))
        summaries = repartitioned_df.mapInArrow(merge_partition, schema)
    return reduce(
        merge, (pickle.loads(row.summary) for row in summaries.collect()), empty
    )


def to_numpy_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a float matrix, replacing nulls with NaN."""
    float_columns = (column.cast(pa.float64(), safe=False) for column in columns)
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in float_columns]
    )


def from_lists(lists: pa.Array) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
