"""Shuffle NumPy records as batched *messages*: one row for the records one shard sends another.

With billions of tiny rows, Spark's per-row overhead would far exceed the actual computation.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from traitlens.llm.arrays import compress_ints, find_runs, decompress_ints
from traitlens.llm.staging import PACKED_WRITE_OPTIONS
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.sizing import task_count
from traitlens.runtime.storage import PartitionedStagingTable, exists, freeing_shuffles

SCHEMA = "shard int, sender int, label string, n_records int, records binary"

# Messages with fewer records stay uncompressed, so compression time scales with the record count.
_WORTH_PACKING = 256

# These fields are mostly increasing within a message, so they are delta-encoded.
_RISING = {"key", "place"}


def records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    rows = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        rows[name] = values
    return rows


def sum_by_key(
    keys: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate ``sums`` by key; return sorted unique keys, their records, and inverse indices."""
    order = np.argsort(keys)
    starts, sizes = find_runs(keys[order])
    aggregated = rows.take(order[starts])
    inverse = np.empty(len(keys), np.int32)
    aggregated["sums"] = np.add.reduceat(rows["sums"][order], starts)
    inverse[order] = np.repeat(np.arange(len(starts)), sizes)
    return keys[order[starts]], aggregated, inverse


def encode_messages(
    label: str, rows: np.ndarray, shards: np.ndarray, sender: int = 0
) -> pa.RecordBatch:
    """Encode records as ``SCHEMA`` rows. Records for the same shard must be contiguous."""
    starts, sizes = find_runs(shards)
    payloads = [
        _serialize_records(rows[start : start + n])
        for start, n in zip(starts, sizes, strict=True)
    ]
    return pa.record_batch(
        {
            "shard": shards[starts].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "label": pa.repeat(label, len(starts)),
            "n_records": sizes.astype(np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def decode_messages(sent: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Decode messages and concatenate their records in order."""
    messages = zip(
        sent["records"].to_pylist(), sent["n_records"].to_pylist(), strict=True
    )
    return np.frombuffer(
        b"".join(_deserialize_records(*message, dtype) for message in messages), dtype
    )


def _serialize_records(rows: np.ndarray) -> bytes:
    if len(rows) < _WORTH_PACKING:
        return rows.tobytes()
    for name in _RISING.intersection(rows.dtype.names or ()):
        rows, deltas = rows.copy(), np.diff(rows[name])
        rows[name][1:] = deltas
    return compress_ints(rows)


def _deserialize_records(
    payload: bytes, n_records: int, dtype: np.dtype
) -> bytes | np.ndarray:
    if n_records < _WORTH_PACKING:
        return payload
    rows = decompress_ints(payload, dtype)
    for name in _RISING.intersection(dtype.names or ()):
        rows[name] = np.cumsum(rows[name])
    return rows.view(np.uint8)


class Inbox:
    """The messages received by one ``shard``, read in sender order."""

    def __init__(self, messages: pa.Table) -> None:
        self.shard = messages["shard"][0].as_py()
        self._received = messages

    def open(self, label: str, dtype: np.dtype) -> np.ndarray:
        """Decode all records with the given label."""
        return decode_messages(_filter_by_label(label, self._received), dtype)

    def senders(self, label: str) -> np.ndarray:
        """Return the sender of each record with the given label, in the same order as ``open``."""
        headers = _filter_by_label(label, self._received.drop_columns("records"))
        return np.repeat(headers["sender"].to_numpy(), headers["n_records"].to_numpy())

    def send(self, label: str, rows: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
        """Encode records as messages from this shard to the given shards."""
        return encode_messages(label, rows, shards, self.shard)

    def keep(self, label: str, rows: np.ndarray) -> pa.RecordBatch:
        """Encode records as a message from this shard to itself, for use in a later step."""
        return self.send(label, rows, np.full(len(rows), self.shard))


def _filter_by_label(label: str, messages: pa.Table) -> pa.Table:
    return messages.filter(pc.equal(messages["label"], label)).sort_by("sender")


ShardHandler = Callable[[Inbox], Iterator[pa.RecordBatch]]


def deliver(
    sent: DataFrame, n_shards: int, work: ShardHandler, schema: str = SCHEMA
) -> DataFrame:
    """Group messages by destination shard and apply ``work`` to each shard's inbox."""

    def process_shard(messages: pa.Table) -> pa.Table:
        output = pa.Table.from_batches(work(Inbox(messages)))
        pa.default_memory_pool().release_unused()
        return output

    by_shard = sent.repartitionById(
        min(n_shards, task_count(sent.sparkSession)), "shard"
    )
    return by_shard.groupBy("shard").applyInArrow(process_shard, schema)


@dataclass(frozen=True)
class WaveSchedule:
    """A schedule of ``count`` *waves* of ``width`` consecutive shards, run one wave at a time."""

    count: int
    width: int

    @property
    def n_shards(self) -> int:
        return self.count * self.width


class MessageStore(PartitionedStagingTable):
    """Pending messages, partitioned by label and wave. Shared storage survives executor loss."""

    def __init__(self, spark: SparkSession, waves: WaveSchedule) -> None:
        super().__init__(spark, SCHEMA, "box")
        self._waves = waves

    def waiting(self, labels: Sequence[str], wave: int | None = None) -> DataFrame:
        """Read pending messages with these labels for one or all waves, listing no other files."""
        paths = (
            f"{self._folder}/box={partition}" for partition in self._boxes(labels, wave)
        )
        if existing_paths := [path for path in paths if exists(self._spark, path)]:
            return self._spark.read.schema(SCHEMA).parquet(*existing_paths)
        return create_small_dataframe(self._spark, [], SCHEMA)

    def receive(
        self, sent: DataFrame, work: ShardHandler, wave: int | None = None
    ) -> None:
        """Deliver messages to one or all waves and store the messages that ``work`` emits."""
        output = deliver(
            sent, self._waves.n_shards if wave is None else self._waves.width, work
        )
        keyed = output.selectExpr(
            "*", f"concat(label, '-', shard div {self._waves.width}) AS box"
        )
        with freeing_shuffles(self._spark):
            keyed.write.options(**PACKED_WRITE_OPTIONS).parquet(
                self._folder, "append", "box"
            )

    def pass_on(
        self, labels: Sequence[str], work: ShardHandler, wave: int | None = None
    ) -> None:
        """Process pending messages with these labels, store the output, and delete the input."""
        self.receive(self.waiting(labels, wave), work, wave)
        self.use_up(labels, wave)

    def use_up(self, labels: Sequence[str], wave: int | None = None) -> None:
        """Delete the messages with these labels for one or all waves."""
        self.free(self._boxes(labels, wave))

    def _boxes(self, labels: Sequence[str], wave: int | None) -> list[str]:
        waves = range(self._waves.count) if wave is None else [wave]
        return [f"{label}-{wave_id}" for label in labels for wave_id in waves]
