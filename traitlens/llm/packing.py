"""Pack documents into training sequences without splitting any that fit in a single sequence.

Chunks are hash-partitioned into partitions of bounded size, and each partition is packed by
best-fit decreasing. A lower bound then either certifies that the partition's packing is optimal,
or leaves an *optimality gap*. The underfilled sequences of partitions with a gap are shuffled into
new partitions, repacked and checked again. If the corpus as a whole still has a gap after that,
the underfilled sequences of the optimal partitions are repacked as well.

Only chunk ids and lengths are shuffled during these rounds, never the tokens.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.functions.sql import quote, unused_name
from traitlens.llm.arrays import rebatch_by_bytes, lengths_to_offsets, concat_ranges
from traitlens.llm.bin_packing import Bin, best_fit_decreasing, lower_bound, repack
from traitlens.llm.rows import get_sql_type, sanitize_text
from traitlens.llm.staging import stage
from traitlens.llm.tokenizer import BATCH_BYTES, distribute_tokenizer
from traitlens.operators.reshape import aggregate
from traitlens.runtime.sizing import task_count, use_all_cores

log = logging.getLogger(__name__)

CAPACITY = 2_048
CHUNKS_PER_PARTITION = 4_096

ID_TYPE = np.dtype("<u4")

# Capped because the length histogram, with one entry per length, is collected to the driver.
_MAX_CAPACITY = 2**20

# Repacking continues while each round closes at least this fraction of the overall optimality gap.
_MIN_PROGRESS = 0.1

_PLACEMENT_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, is_full boolean,"
    " partition int, lower_bound bigint, has_gap boolean"
)


@dataclass(frozen=True)
class PackingResult:
    """Chunks (``pieces``) packed into ``n_sequences``; no packing has fewer than ``lower_bound``.

    ``certificates`` holds the same two metrics for each ``partition`` of each ``round``.
    Round 0 is the initial packing, and later rounds repack underfilled sequences.
    """

    pieces: DataFrame
    n_sequences: int
    lower_bound: int
    certificates: DataFrame


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of up to ``capacity`` tokens.

    The result has ``key``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Every chunk of a document except the
    first has ``capacity`` tokens. A null or empty text yields only ``end_id``. Null or duplicate
    keys get no special handling, other columns are ignored, and empty input gives empty output.
    """
    _check_capacity(capacity)
    tokenizer = distribute_tokenizer(documents.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            yield _build_chunk_batch(
                batch["id"], tokenizer.get().encode(batch["text"]), end_id, capacity
            )

    texts = documents.select(
        F.col(quote(key)).alias("id"), sanitize_text(text).alias("text")
    )
    schema = f"id {get_sql_type(texts, 'id')}, piece int, start bigint, length bigint, ids binary"
    return (
        use_all_cores(texts, "id")
        .mapInArrow(chunk_batches, schema)
        .withColumnRenamed("id", key)
    )


def pack(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    length: str = "length",
    partition_pieces: int = CHUNKS_PER_PARTITION,
) -> PackingResult:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, overwriting those columns.

    Offsets are contiguous from 0, and no sequence exceeds ``capacity``. Sequence ids are arbitrary
    and may differ between runs. Rows whose length is null or outside 1 to ``capacity`` get nulls.
    Duplicate rows are packed independently, and empty input gives empty output.
    """
    _check_capacity(capacity)
    item_col = unused_name("item", chunks.columns)
    indexed = stage(chunks.withColumn(item_col, F.monotonically_increasing_id()))
    items = indexed.select(item_col, F.col(quote(length)).cast("bigint")).toDF(
        "item", "length"
    )
    items = items.filter(f"length BETWEEN 1 AND {capacity}")
    bound = lower_bound(_count_lengths(items, capacity))

    rounds = [_pack_partitions(items, "item", capacity, partition_pieces)]
    n_sequences = _count_sequences(rounds[0])
    underfilled = rounds[0].filter("NOT is_full")
    for is_candidate in F.col("has_gap"), F.lit(True):
        while (gap := n_sequences - bound) and (
            n := _count_sequences(underfilled.filter(is_candidate))
        ):
            candidates = underfilled.filter(is_candidate).select(
                "item", "length", "sequence_id"
            )
            partition_key = f"sequence_id, {len(rounds)}"
            rounds.append(
                _pack_partitions(candidates, partition_key, capacity, partition_pieces)
            )
            underfilled = underfilled.filter(~is_candidate).union(
                rounds[-1].filter("NOT is_full")
            )
            n_saved = n - _count_sequences(rounds[-1])
            n_sequences -= n_saved
            if n_saved < _MIN_PROGRESS * gap:
                break
    log.info(
        "%d sequences after %d rounds; the bound is %d", n_sequences, len(rounds), bound
    )

    placements = reduce(
        DataFrame.union, (df.filter("is_full") for df in rounds), underfilled
    )
    assignments = placements.select(
        F.col("item").alias(item_col), "sequence_id", "offset"
    )
    packed = (
        indexed.drop("sequence_id", "offset")
        .join(assignments, item_col, "left")
        .drop(item_col)
    )
    return PackingResult(
        packed, n_sequences, bound, _summarise_partition_bounds(rounds)
    )


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Concatenate each sequence's ``ids``, with chunk ``keys`` and ``lengths`` for attention masks.

    A sequence has no more chunks than tokens, so group size is bounded by the capacity.
    """
    rows = packed.filter("sequence_id IS NOT NULL").selectExpr(
        "sequence_id", f"(offset, {quote(key)} AS key, length, ids) AS piece"
    )
    return aggregate(
        rows, ["sequence_id"], pieces="sort_array(collect_list(piece))"
    ).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, binary(''), (before, ids) -> concat(before, ids)) AS ids",
        "pieces.key AS keys",
        "pieces.length AS lengths",
    )


def _check_capacity(capacity: int) -> None:
    if not 0 < capacity <= _MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {_MAX_CAPACITY}")


def _build_chunk_batch(
    keys: pa.Array, encoded: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    tokens = np.insert(
        encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
    )
    n_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    n_chunks = -(-n_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(keys)), n_chunks)
    chunk_idx = concat_ranges(0 * n_chunks, n_chunks)
    stop = n_tokens[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    byte_offsets = (lengths_to_offsets(stop - start) * ID_TYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens.astype(ID_TYPE))]
    return pa.record_batch(
        {
            "id": keys.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(chunk_idx), buffers),
        }
    )


def _count_lengths(items: DataFrame, capacity: int) -> np.ndarray:
    histogram = items.groupBy("length").count().toArrow()
    counts = np.zeros(capacity + 1, np.int64)
    counts[histogram["length"].to_numpy()] = histogram["count"].to_numpy()
    return counts


def _count_sequences(placements: DataFrame) -> int:
    return placements.filter("offset = 0").count()


def _pack_partitions(
    items: DataFrame, partition_key: str, capacity: int, partition_pieces: int
) -> DataFrame:
    """Hash-partition items and pack each partition, or repack it if it already has sequence ids."""

    def pack_partition(table: pa.Table) -> pa.Table:
        # Sort for determinism: a retried task gets the same rows, but not in the same order.
        table = table.sort_by("item")
        lengths = table["length"].to_pylist()
        bound = lower_bound(np.bincount(lengths, minlength=capacity + 1))
        if "sequence_id" in table.column_names:
            bins = repack(
                _group_into_bins(table["sequence_id"].to_pylist()),
                lengths,
                capacity,
                bound,
            )
        else:
            bins = best_fit_decreasing(range(len(table)), lengths, capacity)
        return _build_placement_table(table, bins, capacity, bound)

    n_partitions = max(math.ceil(items.count() / partition_pieces), 1)
    keyed = items.selectExpr(
        "*", f"int(pmod(xxhash64({partition_key}), {n_partitions})) AS partition"
    )
    partitioned = keyed.repartitionById(
        min(n_partitions, task_count(items.sparkSession)), "partition"
    )
    return stage(
        partitioned.groupBy("partition").applyInArrow(pack_partition, _PLACEMENT_SCHEMA)
    )


def _group_into_bins(sequence_ids: list[int]) -> list[Bin]:
    bins = {}
    for item, sequence_id in enumerate(sequence_ids):
        bins.setdefault(sequence_id, []).append(item)
    return list(bins.values())


def _build_placement_table(
    items: pa.Table, bins: list[Bin], capacity: int, bound: int
) -> pa.Table:
    """Build a partition's ``_PLACEMENT_SCHEMA`` rows. A sequence takes the id of its first item."""
    ordered = items.take([item for bin_items in bins for item in bin_items])
    sizes = list(map(len, bins))
    bin_offsets = lengths_to_offsets(sizes)
    token_offsets = lengths_to_offsets(ordered["length"].to_numpy())
    first_idx = np.repeat(bin_offsets[:-1], sizes)
    return pa.table(
        {
            "item": ordered["item"],
            "length": ordered["length"],
            "sequence_id": ordered["item"].take(first_idx),
            "offset": token_offsets[:-1] - token_offsets[first_idx],
            "is_full": np.repeat(
                np.diff(token_offsets[bin_offsets]) == capacity, sizes
            ),
            "partition": ordered["partition"],
            "lower_bound": np.full(len(ordered), bound),
            "has_gap": np.full(len(ordered), len(bins) > bound),
        }
    )


def _summarise_partition_bounds(rounds: list[DataFrame]) -> DataFrame:
    numbered_rounds = (df.withColumn("round", F.lit(i)) for i, df in enumerate(rounds))
    return aggregate(
        reduce(DataFrame.union, numbered_rounds),
        ["round", "partition"],
        n_sequences="count_if(offset = 0)",
        lower_bound="max(lower_bound)",
    )
