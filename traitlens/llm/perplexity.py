"""Score texts by joining their n-grams to the shards of a Kneser-Ney model.

The bucketed model is never shuffled. Each block of texts sends every shard an inverted index of its
n-grams and receives partial sums for its rows. The model's Bloom filter drops most unseen n-grams
before the shuffle. A saturated filter increases the shuffle size but does not change the scores.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.llm.arrays import (
    rebatch_by_bytes,
    to_list_array,
    lengths_to_offsets,
    compress_ints,
    compress_deltas,
    concat_ranges,
    find_runs,
    decompress_ints,
)
from traitlens.llm.kneser_ney import UNITS_PER_NAT, WEIGHTS, LanguageModel
from traitlens.llm.ngram_keys import (
    bloom_might_contain,
    bloom_false_positive_rate,
    assign_key_ranges,
    rotated,
    to_symbols,
)
from traitlens.llm.rows import get_sql_type
from traitlens.llm.staging import stage

_BLOCK_BYTES = 4 * 2**20

# The corpus is scored in sequential splits to limit scratch space. The number of splits grows
# within these bounds as the Bloom filter's false positive rate rises.
_FEWEST_SHARES, _MOST_SHARES = 3, 8

# A larger model matches more n-grams per text, so add one split per this many model waves.
_WAVES_PER_SHARE = 3

# Per-row aggregates computed by the model shards.
_SUMS = (*WEIGHTS, "n_stock")


class Scorer:
    """Scores texts with a language model. Callers should pass a corpus in ``n_shares`` splits."""

    def __init__(self, model: LanguageModel) -> None:
        spark = model.shards.sparkSession
        fp_rate = bloom_false_positive_rate(model.bloom_filter)
        self.n_shares = _FEWEST_SHARES + round(
            fp_rate * (_MOST_SHARES - _FEWEST_SHARES)
        )
        self.n_shares += model.n_waves // _WAVES_PER_SHARE
        self._model = model
        self._seen = spark.sparkContext.broadcast(model.bloom_filter)

    def score(self, texts: DataFrame) -> DataFrame:
        """Return ``row_key``, ``language``, ``n_words`` and ``log_perplexity`` (in nats) per row.

        Also returns ``n_own`` and ``own_log_perplexity``, which exclude boilerplate words, and
        ``word_log_perplexity`` from the unigram model. The end-of-text token counts as one extra
        word. Perplexities are null for languages without a model.
        """
        sums = stage(self._sum_weights(texts))
        nats = f"-unknown_word * (n_words + 1) - weight / {UNITS_PER_NAT}"
        unigram_nats = f"-unknown_word * (n_words + 1) - word_weight / {UNITS_PER_NAT}"
        return sums.join(
            F.broadcast(self._model.languages), "language", "left"
        ).selectExpr(
            "row_key",
            "language",
            "n_words",
            f"({nats}) / (n_words + 1) AS log_perplexity",
            "n_words + 1 - n_stock AS n_own",
            f"try_divide({nats} - stock_cost / {UNITS_PER_NAT}, n_own) AS own_log_perplexity",
            f"({unigram_nats}) / (n_words + 1) AS word_log_perplexity",
        )

    def _sum_weights(self, texts: DataFrame) -> DataFrame:
        """Sum the model weights per row. Postings are streamed, so no task holds all of them."""
        row_schema = (
            f"row_key {get_sql_type(texts, 'row_key')}, language bigint, n_words bigint"
        )
        metadata_field = f"roster array<struct<{row_schema}>>"
        model = self._model
        emit_postings = partial(
            _emit_ngram_postings,
            order=model.order,
            seen=self._seen,
            copies=model.copies,
        )
        # Sort so that a retried task assigns rows to the same blocks.
        postings = texts.sortWithinPartitions("row_key").mapInArrow(
            emit_postings,
            "block bigint, shard bigint, copy bigint, grams binary, counts binary, holders binary,"
            f" {metadata_field}",
        )
        colocated = _colocate_with_shards(postings, model)
        partial_sums = colocated.mapInArrow(
            _score_postings, f"block bigint, {metadata_field}, sums binary"
        )
        totals_schema = ", ".join(f"{name} bigint" for name in _SUMS)
        return partial_sums.groupBy("block").applyInArrow(
            _sum_shard_scores, f"{row_schema}, {totals_schema}"
        )


def _colocate_with_shards(postings: DataFrame, model: LanguageModel) -> DataFrame:
    """Sort postings by shard, each group after a header row (null ``block``) with the shard's data.

    Only the shard keys are shuffled with the postings. The shard arrays are joined on afterwards.
    """
    join_keys = ["shard", "copy"]
    with_headers = postings.unionByName(
        model.shards.select(join_keys), allowMissingColumns=True
    )
    partitioned = with_headers.repartition(model.n_buckets, *join_keys)
    is_header = (
        "dealt.shard = stored.shard AND dealt.copy = stored.copy AND block IS NULL"
    )
    joined = partitioned.alias("dealt").join(
        model.shards.alias("stored"), F.expr(is_header), "left"
    )
    posting_cols = (f"dealt.{name}" for name in postings.columns if name != "grams")
    colocated = joined.selectExpr(
        *posting_cols, "coalesce(dealt.grams, stored.grams) AS grams", *WEIGHTS
    )
    return colocated.sortWithinPartitions(*join_keys, "block")


def _emit_ngram_postings(
    batches: Iterator[pa.RecordBatch], order: int, seen: Broadcast, copies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the n-grams, their counts and their row indices for each block and shard.

    One output row per block also carries ``roster``, the metadata that identifies the block's rows.
    """
    n_shards = len(copies)
    for batch_index, batch in enumerate(
        rebatch_by_bytes(batches, "text", _BLOCK_BYTES)
    ):
        symbols, starts, n_words = to_symbols(batch, order)
        # Include the last start marker: it is not a word, but the first word's contexts end on it.
        ends = concat_ranges(starts - 1, n_words + 2)
        row_ids = np.repeat(np.arange(len(batch), dtype=np.uint32), n_words + 2)
        grams, counts, posting_rows = _build_inverted_index(
            *_find_candidate_ngrams(symbols, ends, row_ids, order, seen.value)
        )

        boundaries = np.searchsorted(
            assign_key_ranges(grams, n_shards), np.arange(1, n_shards)
        )
        rows_by_shard = np.split(posting_rows, lengths_to_offsets(counts)[boundaries])
        metadata = batch.select(["row_key", "language"]).append_column(
            "n_words", pa.array(n_words)
        )
        partition_id = TaskContext.get().partitionId()
        has_metadata = np.arange(n_shards) == (partition_id + batch_index) % n_shards
        yield pa.record_batch(
            {
                "block": np.full(n_shards, partition_id << 32 | batch_index),
                "shard": np.arange(n_shards),
                "copy": (partition_id + batch_index) % copies,
                "grams": [
                    compress_deltas(part) for part in np.split(grams, boundaries)
                ],
                "counts": [
                    compress_ints(part) for part in np.split(counts, boundaries)
                ],
                "holders": [compress_deltas(part) for part in rows_by_shard],
                "roster": to_list_array(
                    metadata.to_struct_array(),
                    lengths_to_offsets(has_metadata * len(batch)),
                ),
            }
        )


def _find_candidate_ngrams(
    symbols: np.ndarray,
    ends: np.ndarray,
    row_ids: np.ndarray,
    order: int,
    bloom_filter: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and row indices of the n-grams ending at ``ends`` that may be in the model.

    The model contains an n-gram only if it contains both of its (n-1)-grams, so those must also
    pass the Bloom filter.
    """
    keys = np.zeros(len(ends), np.uint64)
    grams = []
    candidate_rows = []
    is_pruned = np.zeros(len(symbols), bool)
    for offset in range(order):
        keys = keys ^ rotated(symbols[ends - offset], offset)
        is_candidate = bloom_might_contain(keys, bloom_filter) & ~is_pruned[ends - 1]
        is_pruned[ends] = ~is_candidate
        candidates = np.flatnonzero(is_candidate)
        ends = ends[candidates]
        keys = keys[candidates]
        row_ids = row_ids[candidates]
        grams.append(keys)
        candidate_rows.append(row_ids)
    return np.concatenate(grams), np.concatenate(candidate_rows)


def _build_inverted_index(
    grams: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, their counts and their concatenated posting lists."""
    encoded = pa.array(grams).dictionary_encode()
    distinct, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    pairs = np.sort(rank[encoded.indices.to_numpy()] << 32 | row_ids)
    return distinct, find_runs(pairs >> 32)[1].astype(np.int32), pairs.astype(np.int32)


class _Shard:
    """A decompressed model shard."""

    def __init__(self, row: dict) -> None:
        self.number = row["shard"]
        self._grams = np.cumsum(decompress_ints(row["grams"], np.uint64))
        self._weights = np.array(
            [decompress_ints(row[name], np.int32) for name in WEIGHTS]
        )

    def answer(self, postings: dict) -> bytes:
        """Return the delta-encoded indices of matching rows, then their ``_SUMS``, compressed."""
        grams = np.cumsum(decompress_ints(postings["grams"], np.uint64))
        counts = decompress_ints(postings["counts"], np.int32)
        row_ids = np.cumsum(decompress_ints(postings["holders"], np.int32))
        positions = np.searchsorted(self._grams[:-1], grams)
        *weights, costs = self._weights[:, positions] * (
            self._grams[positions] == grams
        )
        weight, word_weight = (
            np.bincount(row_ids, np.repeat(w, counts)) for w in weights
        )

        boilerplate = np.flatnonzero(costs)
        boilerplate_rows = row_ids[
            concat_ranges(lengths_to_offsets(counts)[boilerplate], counts[boilerplate])
        ]
        boilerplate_cost = np.bincount(
            boilerplate_rows,
            np.repeat(costs[boilerplate], counts[boilerplate]),
            len(weight),
        )
        n_boilerplate = np.bincount(boilerplate_rows, minlength=len(weight))

        sums = np.array(
            [weight, word_weight, boilerplate_cost, n_boilerplate], np.int64
        )
        matched_rows = np.flatnonzero(sums.any(axis=0))
        return compress_ints(
            np.append(np.diff(matched_rows, prepend=0), sums[:, matched_rows])
        )


def _score_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score postings against the shard in the preceding header row. Empty shards have no header."""
    shard = None
    for batch in batches:
        sums = []
        for record in batch.drop_columns("roster").to_struct_array():
            row = record.as_py()
            if row["block"] is None:
                shard = _Shard(row)
            else:
                sums.append(
                    shard.answer(row)
                    if shard and shard.number == row["shard"]
                    else None
                )
        postings = batch.select(["block", "roster"]).filter(batch["block"].is_valid())
        yield postings.append_column("sums", pa.array(sums, pa.binary()))


def _sum_shard_scores(block: pa.Table) -> pa.Table:
    metadata = pa.Table.from_struct_array(block["roster"].combine_chunks().flatten())
    totals = np.zeros((len(_SUMS), len(metadata)), np.int64)
    for compressed in block["sums"].drop_null().to_pylist():
        deltas, *sums = np.split(decompress_ints(compressed, np.int64), 1 + len(_SUMS))
        totals[:, np.cumsum(deltas)] += sums
    return pa.table([*metadata.columns, *totals], [*metadata.column_names, *_SUMS])
