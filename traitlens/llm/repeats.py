"""Remove all long duplicate substrings from a corpus, using suffix arrays of bounded shards.

A corpus-wide suffix array does not fit on one machine, so the search is sharded. Each window of
``min_length`` bytes gets an *anchor* (a minimizer): the minimum hash of its shorter substrings.
Equal windows have equal anchors. Consecutive windows with the same anchor form a *passage*, and a
window can only recur in a passage with that anchor:

* passages with a unique anchor, the majority, are filtered out before any text is shuffled;
* identical passages are marked as repeats in full, then deduplicated to one representative;
* distinct passages with the same anchor go to one shard, where ``burrows_wheeler`` finds exactly
  which windows they share;
* if they exceed the shard size, they are split recursively using longer anchors. At the last level
  a passage is a single window, so even very frequent lines or phrases cannot overflow a shard.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.arrays import (
    rebatch_by_bytes,
    strings_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from traitlens.llm.burrows_wheeler import MAX_SYMBOLS, find_repeated_spans
from traitlens.llm.rows import (
    join_findings,
    select_keyed_texts,
    row_key,
    get_sql_type,
    sanitize_text,
)
from traitlens.llm.spans import replace_spans, merge_spans
from traitlens.llm.staging import stage
from traitlens.operators.joins import lookup_join, with_group_total
from traitlens.operators.reshape import aggregate
from traitlens.operators.sieve import split_by_bloom_filter
from traitlens.runtime.sizing import task_count
from traitlens.runtime.storage import new_staging_path, temporary_stages

MIN_LENGTH = 200
SHARD_BYTES = 2**18

# Anchor length at each recursion level, as a fraction of the window length.
_ANCHOR_LENGTH_RATIOS = (0.5, 0.9, 1.0)

# Rolling hashes are computed in segments that fit the CPU cache, and digests in larger batches.
_SEGMENT_BYTES = 2**15
_BATCH_BYTES = 2**20

# Base of the polynomial hash. Any odd number with well-mixed bits works.
_HASH_BASE = 0x9E3779B97F4A7C15


def with_repeats_removed(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``removed`` (repeated UTF-8 byte spans) and ``kept`` (the remaining bytes) to every row.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs at another
    position, in the same text or a different one. All occurrences are removed, including the first.
    A span boundary may split a multibyte character. Null, empty and shorter texts have nothing
    removed, and long texts are searched in full. Duplicate rows count as repeats of each other,
    null keys are supported, existing output columns are replaced, and empty input returns no rows.
    """
    if not 0 < 2 * min_length <= shard_bytes <= MAX_SYMBOLS // 7:
        raise ValueError(
            f"a shard holds two windows or more, and up to {MAX_SYMBOLS // 7} bytes"
        )
    spark = documents.sparkSession
    texts = select_keyed_texts(documents, key, text).selectExpr(
        "row_key", "binary(text) AS data"
    )
    anchor_lengths = sorted(
        {max(1, round(ratio * min_length)) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    result_path = new_staging_path(spark)
    with temporary_stages(spark):
        spans = _find_repeats(texts, min_length, anchor_lengths, shard_bytes)
        findings = stage(merge_spans(spans).toDF("row_key", "removed"), result_path)
    removed = F.coalesce("removed", F.array())
    return join_findings(
        documents.drop("removed"), row_key(key, text), findings, "left"
    ).withColumns(
        {
            "removed": removed,
            "kept": replace_spans(sanitize_text(text), removed).cast("binary"),
        }
    )


def _find_repeats(
    texts: DataFrame, min_length: int, anchor_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return spans (``row_key``, ``start``, ``end``) covering all repeated windows of ``data``."""
    anchor_length, *remaining_lengths = anchor_lengths
    candidates = _find_candidate_passages(texts, min_length, anchor_length)
    group_keys = ["anchor", "digest", "length", "is_periodic"]
    deduped = stage(
        aggregate(candidates, group_keys, n="count(*)", first="min((row_key, start))")
    )
    duplicate_digests = deduped.filter("n > 1").select("digest")
    duplicates = lookup_join(
        candidates, duplicate_digests, ["digest"], "inner", ["row_key", "start"]
    )
    spans = stage(duplicates.selectExpr("row_key", "start", "start + length AS end"))

    with_totals = with_group_total(deduped, ["anchor"], "length", ["digest"])
    is_oversized = f"total > {shard_bytes}" if remaining_lengths else "false"
    locations = with_totals.filter(
        "total > length OR (is_periodic AND n = 1)"
    ).selectExpr("first.*", "length", "anchor", f"{is_oversized} AS is_crowded")
    passages = _fetch_passage_bytes(texts, locations)
    spans = spans.union(
        stage(
            _find_repeats_in_shards(
                passages.filter("NOT is_crowded"), min_length, shard_bytes
            )
        )
    )

    oversized = passages.filter("is_crowded").selectExpr(
        "(row_key, start) AS row_key", "data"
    )
    if oversized.isEmpty():
        return spans
    subspans = _find_repeats(oversized, min_length, remaining_lengths, shard_bytes)
    return spans.union(
        subspans.selectExpr(
            "row_key.row_key", "row_key.start + start", "row_key.start + end"
        )
    )


def _find_candidate_passages(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Locate passages whose anchor occurs more than once, plus Bloom filter false positives."""
    spark = texts.sparkSession
    result_path = new_staging_path(spark)
    with temporary_stages(spark):
        raw_passages = texts.mapInArrow(
            partial(
                _split_into_passages, min_length=min_length, anchor_length=anchor_length
            ),
            f"row_key {get_sql_type(texts, 'row_key')}, start int, length int, anchor bigint,"
            " digest binary, is_periodic boolean",
        )
        passages = stage(raw_passages)
        anchor_counts = aggregate(passages, ["anchor"], n="sum(if(is_periodic, 2, 1))")
        recurring = stage(anchor_counts.filter("n > 1").select("anchor"))
        return stage(
            split_by_bloom_filter(passages, recurring, "anchor").maybe_listed,
            result_path,
        )


def _fetch_passage_bytes(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the given passages with their bytes, once each even if their row is duplicated."""
    collect_expr = "collect_list((start, length, anchor, is_crowded))"
    locations_by_row = stage(aggregate(locations, ["row_key"], wanted=collect_expr))
    passage = (
        "(w.start AS start, w.anchor AS anchor, w.is_crowded AS is_crowded,"
        " substring(whole, w.start + 1, w.length) AS data)"
    )
    # Bind the text's bytes to a lambda argument so they are copied once, not once per passage.
    passages = f"transform(array(data), whole -> transform(wanted, w -> {passage}))[0]"
    matched_texts = join_findings(texts, F.col("row_key"), locations_by_row, "inner")
    return stage(matched_texts.selectExpr("row_key", f"inline({passages})").distinct())


def _find_repeats_in_shards(
    passages: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    """Pack passages into shards without splitting anchor groups, and find the repeats in each."""

    def search_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = strings_to_bytes(shard["data"])
        indices, start, end = find_repeated_spans(
            np.frombuffer(data, np.uint8), offsets, min_length
        )
        base = shard["start"].to_numpy()[indices]
        span = {
            "start": (base + start).astype(np.int32),
            "end": (base + end).astype(np.int32),
        }
        return pa.record_batch({"row_key": shard["row_key"].take(indices), **span})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in rebatch_by_bytes(batches, "data", shard_bytes):
            batch = pa.concat_batches([*pending, batch])
            last_group_start = find_runs(batch["anchor"].to_numpy())[0][-1]
            pending = [batch.slice(last_group_start)]
            yield search_shard(batch.slice(0, last_group_start))
        yield from map(search_shard, pending)

    by_anchor = passages.repartition(task_count(passages.sparkSession), "anchor")
    schema = f"row_key {get_sql_type(passages, 'row_key')}, start int, end int"
    return by_anchor.sortWithinPartitions("anchor").mapInArrow(search_partition, schema)


def _split_into_passages(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    # Number of windows that contain a single occurrence of an anchor.
    max_windows = min_length - anchor_length + 1
    for batch in rebatch_by_bytes(batches, "data", _BATCH_BYTES):
        data, offsets = strings_to_bytes(batch["data"])
        if len(data) < min_length:
            continue
        hashes, anchors = _hash_windows(data, min_length, anchor_length)

        # Find runs of windows sharing an anchor; split them at text boundaries and at max_windows.
        starts = np.union1d(find_runs(anchors)[0], offsets[offsets < len(anchors)])
        rows = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(anchors)), offsets[rows + 1] - min_length + 1
        )
        n_parts = np.maximum(-((starts - stops) // max_windows), 0)
        rows = np.repeat(rows, n_parts)
        stops = np.repeat(stops, n_parts)
        starts = np.repeat(starts, n_parts) + max_windows * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        n_windows = np.minimum(stops - starts, max_windows)
        ends = starts + n_windows - 1 + min_length

        # A window can repeat within a passage only if the passage contains its anchor twice.
        n_hashes = n_windows + max_windows - 1
        is_anchor = hashes[concat_ranges(starts, n_hashes)] == np.repeat(
            anchors[starts], n_hashes
        )
        n_anchors = np.diff(
            np.searchsorted(np.flatnonzero(is_anchor), lengths_to_offsets(n_hashes))
        )

        contents = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "digest": pa.array(
                    list(map(xxhash.xxh3_128_digest, contents)), pa.binary()
                ),
                "is_periodic": n_anchors > 1,
            }
        )


def _hash_windows(
    data: bytes, min_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``anchor_length`` substring and the minimum hash per window."""

    def combine_hashes(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        return left * np.uint64(pow(_HASH_BASE, shift, 2**64)) + right

    def take_min(left: np.ndarray, right: np.ndarray, _shift: int) -> np.ndarray:
        return np.minimum(left, right)

    symbols = np.frombuffer(data, np.uint8)
    hashes = np.empty(len(data) - anchor_length + 1, np.uint64)
    anchors = np.empty(len(data) - min_length + 1, np.uint64)
    for offset in range(0, len(anchors), _SEGMENT_BYTES):
        segment = symbols[offset : offset + _SEGMENT_BYTES + min_length - 1].astype(
            np.uint64
        )
        hashed = _rolling_reduce(segment, anchor_length, combine_hashes)
        hashes[offset : offset + len(hashed)] = hashed
        anchors[offset : offset + _SEGMENT_BYTES] = _rolling_reduce(
            hashed, min_length - anchor_length + 1, take_min
        )
    return hashes, anchors


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:], shift)
        covered += shift
    return values
