"""Train a sharded, interpolated modified Kneser-Ney model per language (Chen and Goodman, 1998).

With P(w | h) = max(c(hw) - D, 0) / c(h) + backoff(h) * P(w | shorter h), log P(w | h) equals
log P(w | shorter h), plus log backoff(h) if h was seen, plus a gain if hw was seen. Each seen
n-gram therefore has one weight, and a text's log-probability is a baseline that treats every word
as unknown, plus the weights of all its n-grams. Scoring reduces to a join and a sum.

N-grams are range-partitioned into shards by key. Counts propagate from the highest-order n-grams
down to the shards of their suffixes and contexts, and probabilities propagate back up. Each shard
pre-aggregates its output, so even the most frequent word is sent only once per shard. Requests are
sorted by key and responses use the same order, so responses need no keys.

An n-gram of two or more words shares its penultimate word with its suffix and its context, unless
that suffix is a unigram. N-grams are therefore partitioned by that word into waves, each with its
own shards, and only one wave's messages are shuffled at a time. Only the unigrams and the
discounts are shared across waves. The weights do not depend on the number of waves.

A *stock* word was seen in training in the same context and has a probability above 0.5 there, as
in memorised boilerplate such as a licence or a footer. All other words are a text's *own* words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    compress_ints,
    compress_deltas,
    concat_ranges,
    decompress_ints,
)
from traitlens.llm.ngram_keys import (
    END,
    build_bloom_filter_slice,
    hash_ngrams,
    assign_key_ranges,
    to_symbols,
)
from traitlens.llm.parcels import (
    SCHEMA,
    MessageStore,
    Inbox,
    WaveSchedule,
    sum_by_key,
    deliver,
    decode_messages,
    encode_messages,
    records,
)
from traitlens.llm.staging import (
    MAX_BUCKETS,
    PACKED_WRITE_OPTIONS,
    stage,
    stage_by_keys,
)
from traitlens.operators.reshape import aggregate, sum_by
from traitlens.runtime.literals import create_small_dataframe
from traitlens.runtime.sizing import task_count, use_all_cores
from traitlens.runtime.storage import new_staging_path, temporary_stages

ORDER = 3

# Capped because every task receives the discounts of all languages.
MAX_LANGUAGES = 10_000

# Maximum size of the Bloom filter (one byte per n-gram) that skips most unseen n-grams in scoring.
FILTER_BYTES = 32 * 2**20

# An n-gram's weight, its weight in the unigram model, and the surprisal of its last word if that is
# a stock word. Stored as fixed-point integers, so sums are exact in any order.
WEIGHTS = ("weight", "word_weight", "stock_cost")
UNITS_PER_NAT = 2**20

_STOCK_PROBABILITY = 0.5

# Target bytes of input text per shard. Shards shrink, down to the second value, if task slots
# would otherwise be idle.
_SHARD_BYTES = 2 * 2**20
_SMALL_SHARD_BYTES = 2**19

# Capped because each wave rescans the hashed words.
_MOST_WAVES = 8

# Average number of shards per bucket in a large model.
_SHARDS_PER_BUCKET = 4

# An n-gram's sums are its count and its raw frequency ("uses"). Below the highest order, the count
# is the continuation count: the number of distinct preceding words. A context's sums are the total
# count of its n-grams and how many have count 1, 2 and 3+. Languages are stored by model index.
_GRAM = np.dtype(
    [
        ("key", "u8"),
        ("language", "u2"),
        ("sums", "i8", 2),
        ("context", "i4"),
        ("suffix", "i4"),
    ]
)
_CONTEXT = np.dtype([("key", "u8"), ("language", "u2"), ("sums", "i8", 4)])
_ASKER = np.dtype([("shard", "i4"), ("place", "i4")])
_BACKOFF = np.dtype([("total", "i8"), ("backoff", "f8")])
_PROBABILITY = np.dtype("f8")
_WEIGHT = np.dtype([("key", "u8"), ("sums", "i8", len(WEIGHTS) + 1)])

# The compressed arrays of a dictionary-encoded block of texts: the distinct symbols, the dictionary
# index at each position, and each text's word count and language.
_BLOCK = {
    "symbols": np.uint64,
    "codes": np.int32,
    "n_words": np.int64,
    "languages": np.int64,
}

_CENSUS = ("total", "distinct", "ends", "n1", "n2", "n3", "n4")

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LanguageModel:
    """A trained, sharded n-gram language model.

    ``shards`` has one row per ``shard`` and ``copy`` (replica) with compressed ``grams`` and
    ``WEIGHTS``. It is bucketed by those two columns into ``n_buckets`` and omits empty shards.
    ``copies`` holds each shard's replica count. ``languages`` has one row per ``language``, with
    the log-probabilities of an ``unknown_word`` and of a ``text_end`` after an unknown word.
    """

    order: int
    shards: DataFrame
    copies: np.ndarray
    n_buckets: int
    n_waves: int
    bloom_filter: np.ndarray
    languages: DataFrame


def train(
    texts: DataFrame, order: int = ORDER, filter_bytes: int = FILTER_BYTES
) -> LanguageModel:
    """Train one model per numeric ``language`` id on the ``text`` column.

    The input is evaluated once. Only the Bloom filter and a few statistics per shard and language
    are collected to the driver.
    """
    spark = texts.sparkSession
    output_path = new_staging_path(spark)
    with temporary_stages(spark):
        blocks, languages, n_bytes = _hash_texts(texts, order)
        waves = _plan_waves(spark, n_bytes)
        store = MessageStore(spark, waves)
        n_shards = waves.n_shards
        census = _count_all_ngrams(blocks, languages, store, order, waves)
        _compute_all_weights(store, census, order, waves)

        filter_words = max(min(census.n_grams, filter_bytes) // (8 * n_shards), 1)
        shards = _build_model_shards(store, waves, filter_words)
        uses = np.zeros(n_shards)
        bloom_filter = np.zeros((n_shards, filter_words), np.uint64)
        for shard, n_uses, filter_slice in shards.select(
            "shard", "uses", "filter"
        ).collect():
            uses[shard], bloom_filter[shard] = n_uses, np.frombuffer(
                filter_slice, np.uint64
            )
        replicas, copies = _replicate_hot_shards(shards.drop("uses", "filter"), uses)
        n_buckets = min(
            max(task_count(spark), n_shards // _SHARDS_PER_BUCKET), MAX_BUCKETS
        )
        bucketed = stage_by_keys(
            replicas, ["shard", "copy"], n_buckets, output_path, **PACKED_WRITE_OPTIONS
        )

    schema = "language bigint, unknown_word double, text_end double"
    languages_df = create_small_dataframe(spark, census.unknown_words(), schema)
    return LanguageModel(
        order,
        bucketed,
        copies,
        n_buckets,
        waves.count,
        bloom_filter.ravel(),
        languages_df,
    )


def _hash_texts(texts: DataFrame, order: int) -> tuple[DataFrame, np.ndarray, int]:
    """Return the texts as staged ``_BLOCK`` rows, the sorted language ids, and the total bytes."""
    spark = texts.sparkSession
    output_path = new_staging_path(spark)
    with temporary_stages(spark):
        texts = stage(texts.select("language", "text"))
        language_sizes = aggregate(
            texts, ["language"], n_bytes="sum(octet_length(text) + 1)"
        )
        n_bytes = dict(language_sizes.limit(MAX_LANGUAGES + 1).collect())
        if order < 1 or len(n_bytes) > MAX_LANGUAGES:
            raise ValueError(
                f"a model has an order from 1, and up to {MAX_LANGUAGES} languages"
            )
        schema = ", ".join(f"{name} binary" for name in _BLOCK)
        blocks = use_all_cores(texts, "text").mapInArrow(
            partial(_encode_blocks, order=order), schema
        )
        return (
            stage(blocks, output_path),
            np.array(sorted(n_bytes), np.int64),
            sum(n_bytes.values()),
        )


def _encode_blocks(batches: Batches, order: int) -> Batches:
    for batch in rebatch_by_bytes(batches, "text", _SHARD_BYTES):
        symbols, _, n_words = to_symbols(batch, order)
        encoded = pa.array(symbols).dictionary_encode()
        arrays = map(
            np.asarray,
            (encoded.dictionary, encoded.indices, n_words, batch["language"]),
        )
        yield pa.record_batch(
            [pa.array([compress_ints(array)]) for array in arrays], list(_BLOCK)
        )


def _plan_waves(spark: SparkSession, n_bytes: int) -> WaveSchedule:
    """Plan shards for the input size, in as many waves as still leave one shard per core."""
    n_small_shards = min(math.ceil(n_bytes / _SMALL_SHARD_BYTES), task_count(spark))
    n_shards = max(math.ceil(n_bytes / _SHARD_BYTES), n_small_shards, 1)
    n_waves = min(
        max(n_shards // spark.sparkContext.defaultParallelism, 1), _MOST_WAVES
    )
    return WaveSchedule(n_waves, math.ceil(n_shards / n_waves))


def _count_all_ngrams(
    blocks: DataFrame,
    languages: np.ndarray,
    store: MessageStore,
    order: int,
    waves: WaveSchedule,
) -> "_Census":
    """Count the n-grams one wave at a time, then the unigrams across all waves."""
    count = partial(_count_shard_ngrams, order=order, waves=waves)
    for wave in range(waves.count):
        emit = partial(
            _emit_ngram_counts, languages=languages, order=order, waves=waves, wave=wave
        )
        store.receive(blocks.mapInArrow(emit, SCHEMA), partial(count, size=order), wave)
        for size in range(order - 1, 1, -1):
            store.pass_on([f"mentions_{size}"], partial(count, size=size), wave)
    if order > 1:
        store.pass_on(["mentions_1"], partial(count, size=1))
    grams = store.waiting([f"grams_{size}" for size in range(1, order + 1)])
    return _Census(_compute_count_stats(grams, languages), languages)


def _compute_all_weights(
    store: MessageStore, census: "_Census", order: int, waves: WaveSchedule
) -> None:
    """Convert counts to ``weights``: unigrams first, then higher orders one wave at a time."""
    kwargs = {"order": order, "census": census, "n_shards": waves.n_shards}
    store.pass_on(
        [*_interpolation_input_labels(1), "askers_1"],
        partial(_compute_ngram_weights, size=1, **kwargs),
    )
    higher_orders = range(2, order + 1)
    for wave in range(waves.count) if higher_orders else ():
        context_labels = [f"contexts_{size}" for size in higher_orders]
        store.pass_on(context_labels, partial(_compute_backoff_weights, **kwargs), wave)
        for size in higher_orders:
            labels = [*_interpolation_input_labels(size), f"askers_{size}"]
            store.pass_on(
                labels, partial(_compute_ngram_weights, size=size, **kwargs), wave
            )


def _build_model_shards(
    store: MessageStore, waves: WaveSchedule, filter_words: int
) -> DataFrame:
    """Build one row per model shard, deleting each wave's weight messages once it is staged."""
    merge = partial(_merge_shard_weights, filter_shape=(waves.n_shards, filter_words))
    array_schema = ", ".join(f"{name} binary" for name in ("filter", "grams", *WEIGHTS))
    staged_waves = []
    for wave in range(waves.count):
        messages = store.waiting(["weights"], wave)
        shards = deliver(
            messages, waves.width, merge, f"shard long, uses long, {array_schema}"
        )
        staged_waves.append(stage(shards))
        store.use_up(["weights"], wave)
    return reduce(DataFrame.union, staged_waves)


def _replicate_hot_shards(
    shards: DataFrame, uses: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Replicate shards by training frequency; return a row per ``copy`` and the replica counts.

    A shard with several tasks' worth of load gets that many replicas, which split its postings.
    There are therefore fewer hot shards than tasks.
    """
    spark = shards.sparkSession
    load = uses / max(uses.sum(), 1) * task_count(spark)
    copies = np.maximum(np.rint(load), 1).astype(np.int64)
    hot_shards = [(shard, copies[shard]) for shard in np.flatnonzero(copies > 1)]
    hot_shards = F.broadcast(
        create_small_dataframe(spark, hot_shards, "shard bigint, copies bigint")
    )
    copy_expr = "explode(sequence(0L, coalesce(copies, 1) - 1)) AS copy"
    return (
        shards.join(hot_shards, "shard", "left")
        .selectExpr("*", copy_expr)
        .drop("copies"),
        copies,
    )


def _interpolation_input_labels(size: int) -> list[str]:
    """Return the labels of the messages that ``_interpolate`` reads."""
    return [f"grams_{size}", f"backoffs_{size}", f"shorter_{size}"]


def _ngram_count_dtype(size: int) -> np.dtype:
    return np.dtype([("symbols", "u8", (size,)), ("language", "u2"), ("sums", "i8", 2)])


def _assign_shards(
    keys: np.ndarray, size: int, waves: WaveSchedule, wave: int
) -> np.ndarray:
    """Assign n-gram or context keys to a wave's shards. Unigrams are spread over all shards."""
    if size == 1:
        return assign_key_ranges(keys, waves.n_shards)
    return wave * waves.width + assign_key_ranges(keys, waves.width)


def _emit_ngram_counts(
    batches: Batches, languages: np.ndarray, order: int, waves: WaveSchedule, wave: int
) -> Batches:
    """Count a wave's highest-order n-grams in each block and send the counts to their shards."""
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        symbols, codes, n_words, lang_ids = (
            decompress_ints(block[name], _BLOCK[name]) for name in _BLOCK
        )
        ends = concat_ranges(
            lengths_to_offsets(order + n_words + 1)[:-1] + order, n_words + 1
        )
        in_wave = (assign_key_ranges(symbols, waves.count) == wave)[
            codes[ends - (order > 1)]
        ]
        grams = symbols[codes[ends[in_wave, None] - np.arange(order)[::-1]]]
        lang_ids = np.repeat(np.searchsorted(languages, lang_ids), n_words + 1)
        occurrences = records(_ngram_count_dtype(order), grams, lang_ids[in_wave], 1)
        keys, counts, _ = sum_by_key(hash_ngrams(grams), occurrences)
        yield encode_messages(
            f"mentions_{order}", counts, _assign_shards(keys, order, waves, wave)
        )


def _count_shard_ngrams(
    inbox: Inbox, size: int, order: int, waves: WaveSchedule
) -> Batches:
    """Count a shard's n-grams of one order and send counts to their suffix and context shards."""
    grams = inbox.open(f"mentions_{size}", _ngram_count_dtype(size))
    keys, grams, inverse = sum_by_key(hash_ngrams(grams["symbols"]), grams)
    symbols, languages, (n, uses) = grams["symbols"], grams["language"], grams["sums"].T
    if size < order:
        requesters = records(_ASKER, inbox.senders(f"mentions_{size}"), inverse)
        yield inbox.keep(f"askers_{size}", requesters)
    context_idx = suffix_idx = 0
    if size > 1:
        assign_shards = partial(
            _assign_shards, waves=waves, wave=inbox.shard // waves.width
        )
        requests = records(
            _ngram_count_dtype(size - 1), symbols[:, 1:], languages, np.c_[n > 0, uses]
        )
        request_keys, requests, suffix_idx = sum_by_key(
            hash_ngrams(symbols[:, 1:]), requests
        )
        yield inbox.send(
            f"mentions_{size - 1}", requests, assign_shards(request_keys, size - 1)
        )
        context_counts = np.c_[n, n == 1, n == 2, n > 2]
        requests = records(
            _CONTEXT, hash_ngrams(symbols[:, :-1]), languages, context_counts
        )
        request_keys, requests, context_idx = sum_by_key(requests["key"], requests)
        yield inbox.send(
            f"contexts_{size}", requests, assign_shards(request_keys, size)
        )
    gram_counts = records(
        _GRAM, keys, languages, grams["sums"], context_idx, suffix_idx
    )
    yield inbox.keep(f"grams_{size}", gram_counts)


def _compute_count_stats(grams: DataFrame, languages: np.ndarray) -> pa.Table:
    """Compute the ``_CENSUS`` columns per language and label: totals and counts of counts 1-4."""
    end_keys = languages.view(np.uint64) ^ END

    def compute_partial_stats(batches: Batches) -> Batches:
        for message in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            rows = decode_messages(message, _GRAM)
            lang_idx, n = rows["language"].astype(np.intp), rows["sums"][:, 0].copy()
            present, is_end = (
                np.flatnonzero(np.bincount(lang_idx)),
                rows["key"] == end_keys[lang_idx],
            )
            terms = n, n > 0, n * is_end, n == 1, n == 2, n == 3, n == 4
            sums = [
                np.bincount(lang_idx, term)[present].astype(np.int64) for term in terms
            ]
            columns = [present, pa.repeat(message["label"][0], len(present)), *sums]
            yield pa.record_batch(columns, ["language", "label", *_CENSUS])

    schema = "language long, label string, " + ", ".join(
        f"`{name}` long" for name in _CENSUS
    )
    return sum_by(
        grams.mapInArrow(compute_partial_stats, schema), ["language", "label"]
    ).toArrow()


class _Census:
    """Per-language count statistics and smoothing parameters, looked up by language index."""

    def __init__(self, table: pa.Table, languages: np.ndarray) -> None:
        table = table.sort_by("language")
        self._columns = {name: table[name].to_numpy() for name in table.column_names}
        self._languages = languages
        self._all = np.arange(len(languages))
        self.n_grams = int(self._columns["distinct"].sum())

    def discounts(self, languages: np.ndarray, size: int) -> np.ndarray:
        """Estimate discounts for counts 1, 2 and 3+; use 0.5, 1 and 1.5 if data is too sparse."""
        n = np.column_stack([self._column(f"n{k}", size) for k in range(1, 5)])
        counts = np.r_[1:4]
        with np.errstate(all="ignore"):
            ratio = n[:, :1] / (n[:, :1] + 2 * n[:, 1:2]) * n[:, 1:] / n[:, :-1]
        estimates = counts - (counts + 1) * ratio
        discounts = np.where(
            (estimates > 0) & (estimates < counts), estimates, counts / 2
        )
        return discounts[languages]

    def empty_context(self, languages: np.ndarray) -> np.ndarray:
        """Return the unigram total, the unigram backoff, and the uniform base probability."""
        total, distinct, _, n1, n2, *_ = (self._column(name, 1) for name in _CENSUS)
        discount_mass = np.c_[n1, n2, distinct - n1 - n2] * self.discounts(self._all, 1)
        stats = np.array([total, discount_mass.sum(axis=1) / total, 1 / (distinct + 1)])
        return stats[:, languages]

    def unknown_words(self) -> Iterator[tuple[int, float, float]]:
        """Return (language, log P(unknown word), log P(end | unknown word)) for each language."""
        total, backoff, uniform = self.empty_context(self._all)
        discounted = _apply_discounts(
            self._column("ends", 1), self.discounts(self._all, 1)
        )
        p_unknown = backoff * uniform
        return zip(
            self._languages,
            np.log(p_unknown),
            np.log(discounted / total + p_unknown),
            strict=True,
        )

    def _column(self, name: str, size: int) -> np.ndarray:
        return self._columns[name][self._columns["label"] == f"grams_{size}"]


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts[np.arange(len(counts)), np.minimum(counts, 3) - 1]


def _compute_ngram_weights(
    inbox: Inbox, size: int, order: int, census: _Census, n_shards: int
) -> Batches:
    """Compute weights for one n-gram order and send probabilities to higher-order requesters."""
    weights, probabilities = _interpolate(inbox, size, census)
    if size == order:
        surprisal = np.ceil(-np.log(probabilities) * UNITS_PER_NAT)
        is_stock = probabilities > _STOCK_PROBABILITY
        weights["sums"][:, WEIGHTS.index("stock_cost")] = surprisal * is_stock
    requesters = inbox.open(f"askers_{size}", _ASKER)
    yield inbox.send("weights", weights, assign_key_ranges(weights["key"], n_shards))
    yield inbox.send(
        f"shorter_{size + 1}", probabilities[requesters["place"]], requesters["shard"]
    )


def _compute_backoff_weights(
    inbox: Inbox, order: int, census: _Census, n_shards: int
) -> Batches:
    """Compute each context's backoff weight and send its total and backoff to the requesters."""
    for size in range(2, order + 1):
        contexts = inbox.open(f"contexts_{size}", _CONTEXT)
        keys, contexts, inverse = sum_by_key(contexts["key"], contexts)
        total = contexts["sums"][:, 0]
        counts_of_counts = contexts["sums"][:, 1:]
        backoff = (counts_of_counts * census.discounts(contexts["language"], size)).sum(
            axis=1
        ) / total
        weights = records(_WEIGHT, keys, 0)
        weights["sums"][:, 0] = np.rint(np.log(backoff) * UNITS_PER_NAT)
        yield inbox.send("weights", weights, assign_key_ranges(keys, n_shards))
        responses = records(_BACKOFF, total, backoff).take(inverse)
        yield inbox.send(
            f"backoffs_{size}", responses, inbox.senders(f"contexts_{size}")
        )


def _interpolate(
    inbox: Inbox, size: int, census: _Census
) -> tuple[np.ndarray, np.ndarray]:
    """Return weights (with frequencies) and probabilities for a shard's n-grams of one order."""
    grams, backoffs, p_lower = map(
        inbox.open, _interpolation_input_labels(size), (_GRAM, _BACKOFF, _PROBABILITY)
    )
    if size == 1:
        total, backoff, p_lower = census.empty_context(grams["language"])
    else:
        total, backoff = (backoffs[name][grams["context"]] for name in _BACKOFF.names)
        p_lower = p_lower[grams["suffix"]]
    n, uses = grams["sums"].T
    p_discounted = (
        _apply_discounts(n, census.discounts(grams["language"], size)) / total
    )
    gain = np.rint(np.log1p(p_discounted / (backoff * p_lower)) * UNITS_PER_NAT).astype(
        np.int64
    )
    sums = np.c_[gain, gain * (size == 1), np.zeros_like(gain), uses]
    return records(_WEIGHT, grams["key"], sums), p_discounted + backoff * p_lower


def _merge_shard_weights(inbox: Inbox, filter_shape: tuple[int, int]) -> Batches:
    """Sum the weights from all waves for one key range and compress them into a single row."""
    totals = inbox.open("weights", _WEIGHT)
    keys, totals, _ = sum_by_key(totals["key"], totals)
    *weights, uses = totals["sums"].T
    row = {
        "shard": inbox.shard,
        "uses": int(uses.sum()),
        "filter": build_bloom_filter_slice(keys, *filter_shape).tobytes(),
        "grams": compress_deltas(keys),
        **{
            name: compress_ints(values.astype(np.int32))
            for name, values in zip(WEIGHTS, weights, strict=True)
        },
    }
    yield pa.RecordBatch.from_pylist([row])
