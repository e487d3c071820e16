"""Persistent tables with idempotent, exactly-once batch writes.

Each batch is written as one labeled version in the table's directory. The data and the record
that it was applied are therefore committed atomically, so interruptions and retries are safe.

A table instance caches its directory listing and tracks its own writes, so the cost of a batch
does not grow with the table's history. Create a new instance to see later writes from other jobs.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import accumulate, count

from pyspark.sql import DataFrame, SparkSession

from traitlens.operators.joins import selective_semi_join
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.storage import get_path_size
from traitlens.sources.outputs import (
    Version,
    complete_versions,
    next_version_number,
    write_version,
)

_BATCH = "batch-"

# A compacted version supersedes all earlier versions, or those from the number in its label onward.
_COMPACTED = "compacted"
_FROM = "-from-"

# Partial compaction requires a total input size of at least this multiple of the largest input.
_PARTIAL_GROWTH = 32


@dataclass(frozen=True)
class BatchLog:
    """An append-only table."""

    spark: SparkSession
    path: str
    schema: str

    def applied_batches(self) -> set[str]:
        """Return the IDs of all committed batches."""
        return set(self._batches)

    def apply(self, df: DataFrame, batch_id: str) -> bool:
        """Append a batch unless its ID is already committed. Return whether it was appended."""
        if batch_id in self._batches:
            return False
        self._batches[batch_id] = self._write(df, _BATCH + batch_id)
        return True

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan(self._versions)

    def read_batches(self, batch_ids: Collection[str]) -> DataFrame:
        """Read the given batches, ignoring unknown IDs."""
        return self._scan(
            [self._batches[batch] for batch in batch_ids if batch in self._batches]
        )

    @cached_property
    def _versions(self) -> list[Version]:
        return complete_versions(self.spark, self.path)

    @cached_property
    def _batches(self) -> dict[str, Version]:
        batch_versions = (
            version for version in self._versions if version.label.startswith(_BATCH)
        )
        return {
            version.label.removeprefix(_BATCH): version for version in batch_versions
        }

    @cached_property
    def _unused_numbers(self) -> Iterator[int]:
        return count(next_version_number(self.spark, self.path))

    def _write(self, df: DataFrame, label: str) -> Version:
        number = next(self._unused_numbers)
        self._versions.append(
            write_version(df.write.format("parquet"), self.path, number, label)
        )
        return self._versions[-1]

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )


@dataclass(frozen=True)
class MergedTable(BatchLog):
    """A keyed, merge-on-read table.

    ``combine`` reduces all rows of a key to its current state, for example by summing them or by
    keeping the latest; it must be commutative and associative. Keys must not be null. A batch
    writes only the keys it changes, so its cost does not depend on the size of the table.

    To keep reads cheap, versions become eligible for compaction once there are more than
    ``compact_after``. Full compaction runs only when the deltas are at least as large as the base
    version, so all full copies together are at most twice the size of the batches. Until then,
    partial compaction merges runs of small deltas.
    """

    key: str
    combine: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def apply(self, df: DataFrame, batch_id: str) -> bool:
        """Merge a batch unless its ID is already committed. Return whether it was merged."""
        was_merged = super().apply(self.combine(df), batch_id)
        live = self._live_versions()
        if to_merge := self._due_for_rewriting(live):
            label = (
                _COMPACTED
                if to_merge == live
                else f"{_COMPACTED}{_FROM}{to_merge[0].number}"
            )
            self._write(self._combined(to_merge), label)
        return was_merged

    def read(self) -> DataFrame:
        """Read the current state of every key in a single scan."""
        return self._combined(self._live_versions())

    def read_changed_by(self, batch_id: str) -> DataFrame:
        """Read the current state of the keys changed by a batch, without merging other keys."""
        df = self._scan(self._live_versions())
        batch_df = self.read_batches([batch_id])
        return self.combine(selective_semi_join(df, batch_df, self.key)).select(
            *df.columns
        )

    def _combined(self, versions: Sequence[Version]) -> DataFrame:
        df = self._scan(versions)
        return df if len(versions) < 2 else self.combine(df).select(*df.columns)

    def _live_versions(self) -> list[Version]:
        """Return the versions that have not been superseded by a compaction."""
        live: list[Version] = []
        for version in self._versions:
            if version.label.startswith(_COMPACTED):
                compacted_from = int(version.label.partition(_FROM)[2] or 0)
                live = [v for v in live if v.number < compacted_from]
            live.append(version)
        return live

    def _due_for_rewriting(self, live: list[Version]) -> list[Version]:
        """Select versions to compact: all live ones, the longest eligible trailing run, or none."""
        if len(live) <= self.compact_after:
            return []
        base_size, *delta_sizes = map(self._bytes_of, live)
        if sum(delta_sizes) >= base_size:
            return live
        runs = enumerate(
            zip(accumulate(delta_sizes[::-1]), accumulate(delta_sizes[::-1], max)), 1
        )
        lengths = [
            n for n, (total, largest) in runs if total >= _PARTIAL_GROWTH * largest
        ]
        return (
            live[-lengths[-1] :] if lengths and lengths[-1] > self.compact_after else []
        )

    @cached_property
    def _bytes_of(self) -> Callable[[Version], int]:
        return cache(lambda version: get_path_size(self.spark, version.path))
