"""Byte-level BPE tokenizer that encodes each distinct word in the corpus only once.

1. Tasks split their texts into pre-tokens ("words"), one block of documents at a time. Each block
   is dictionary-encoded: it stores its distinct words and an index ("slot") for every position.
2. The blocks' words are exploded and shuffled. Each distinct word is encoded, and its token ids
   are joined back to its slots.
3. Each block collects the token ids of its slots and assembles them in position order.

A word is therefore shuffled once per block regardless of frequency, and positions never are.
"""

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import count, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traitlens.functions.sql import quote
from traitlens.llm.arrays import (
    rebatch_by_bytes,
    slice_by_bytes,
    strings_to_bytes,
    to_list_array,
    lengths_to_offsets,
    compress_ints,
    find_runs,
    bytes_to_strings,
    decompress_ints,
)
from traitlens.llm.rows import get_sql_type, sanitize_text
from traitlens.llm.split_patterns import pin_unicode_classes
from traitlens.llm.staging import MAX_BUCKETS, stage, stage_in_buckets
from traitlens.operators.reshape import aggregate
from traitlens.runtime.sizing import task_count, use_all_cores

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Possible lead bytes of a UTF-8 whitespace character.
_WHITE_SPACE_LEAD_BYTES = tuple(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")

BLOCK_BYTES = 32 * 2**20

# Within a block, texts are split and reassembled in sections of this size.
_SECTION_BYTES = 2**20

# Words are shuffled in this many sequential shards to reduce peak scratch space.
_VOCABULARY_SHARDS = 3

_PAGE_SLOTS = 4_096

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file: each line has a base64 token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: it lacks some single bytes"
        )
    return ranks


def merge_word(word: bytes, ranks: Ranks) -> list[int]:
    """Apply BPE merges to a word in O(n log n), lowest rank first and leftmost first on ties."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # For the token starting at each index: its end (0 once merged) and its predecessor's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    pairs = ((ranks.get(word[i : i + 2]), i, i + 2) for i in range(size - 1))
    merge_heap = [pair for pair in pairs if pair[0] is not None]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, stop = heapq.heappop(merge_heap)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != stop:
            continue
        ends[start], ends[middle] = stop, 0
        if start and (rank := ranks.get(word[prev_starts[start] : stop])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], stop))
        if stop < size:
            prev_starts[stop] = start
            if (rank := ranks.get(word[start : ends[stop]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[stop]))
    return [ranks[word[start:stop]] for start, stop in enumerate(ends) if stop]


def encode(
    documents: DataFrame,
    ranks: Ranks,
    key: str = "doc_id",
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``key`` and token ``ids``, encoding each ``pattern`` match separately.

    The pattern's Unicode classes match tiktoken's, and there are no special tokens. Null and empty
    texts produce no ids, long texts are not truncated, and rows with null or duplicate keys are
    encoded normally. Other columns are ignored, and empty input produces empty output.
    ``round_trip`` adds the same column as ``with_decoded``, computed within the same task.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(quote(key)).alias("id"), sanitize_text(text).alias("text")
    )
    id_type = get_sql_type(texts, "id")
    section_type = (
        f"struct<keys: array<{id_type}>, n_words: array<bigint>, slots: binary>"
    )
    pinned = pin_unicode_classes(pattern)
    pretokenized = use_all_cores(texts, "id").mapInArrow(
        partial(
            _split_into_blocks, pattern=pattern, pinned=pinned, block_bytes=block_bytes
        ),
        f"words array<string>, sections array<{section_type}>",
    )
    # Spark splits input by size, so one bucket per split keeps tasks from growing with the corpus.
    n_buckets = min(max(texts.rdd.getNumPartitions(), task_count(spark)), MAX_BUCKETS)
    blocks = stage_in_buckets(pretokenized, "block", n_buckets)
    broadcast_ranks = spark.sparkContext.broadcast(dict(ranks))
    id_code = "H" if max(ranks.values()) < 2**16 else "I"

    @F.arrow_udf("binary")
    def merge_words(words: pa.Array) -> pa.Array:
        merged = (
            merge_word(word.encode(), broadcast_ranks.value)
            for word in words.to_pylist()
        )
        return pa.array((array(id_code, ids).tobytes() for ids in merged), pa.binary())

    def encode_shard(shard: int) -> DataFrame:
        slots = blocks.selectExpr("block", "posexplode(words) AS (slot, word)")
        slots = slots.filter(f"pmod(xxhash64(word), {_VOCABULARY_SHARDS}) = {shard}")
        vocabulary = (
            slots.select("word").distinct().withColumn("ids", merge_words("word"))
        )
        return stage(slots.join(vocabulary, "word").drop("word"))

    encoded_slots = reduce(
        DataFrame.union, map(encode_shard, range(_VOCABULARY_SHARDS))
    )
    slot_ids = _collect_slot_ids(encoded_slots.repartition(n_buckets, "block"))
    encoded_blocks = blocks.drop("words").join(slot_ids.hint("merge"), "block", "left")
    token_bytes = _broadcast_token_bytes(spark, ranks) if round_trip else None
    schema = f"id {id_type}, ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    assemble_ids = partial(
        _assemble_token_ids, id_code=id_code, token_bytes=token_bytes
    )
    return encoded_blocks.mapInArrow(assemble_ids, schema).withColumnRenamed("id", key)


def with_decoded(encoded: DataFrame, ranks: Ranks, ids: str = "ids") -> DataFrame:
    """Add or replace the ``decoded`` column, which holds each row's token ids decoded to bytes.

    The id-to-bytes lookup table is only as large as the vocabulary, so it is broadcast to avoid a
    shuffle. A null list, or one containing a null or unknown id, decodes to null.
    """
    token_bytes = _broadcast_token_bytes(encoded.sparkSession, ranks)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        section_ids = id_lists.offsets.to_numpy()[:-1] // _SECTION_BYTES
        sections = (
            id_lists.slice(*run) for run in zip(*find_runs(section_ids), strict=True)
        )
        return pa.concat_arrays(
            [_decode_ids(section, token_bytes.value) for section in sections]
        )

    return encoded.withColumn("decoded", decode(quote(ids)))


def _broadcast_token_bytes(spark: SparkSession, ranks: Ranks) -> Broadcast:
    lookup = pa.record_batch({"id": list(ranks.values()), "bytes": list(ranks)})
    return spark.sparkContext.broadcast(lookup)


def _decode_ids(id_lists: pa.ListArray, token_bytes: pa.RecordBatch) -> pa.Array:
    """Hash-join token ids to the lookup table and concatenate each list's bytes in order."""
    indices = pc.index_in(
        id_lists.flatten(), value_set=token_bytes["id"].cast(id_lists.type.value_type)
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    token_lists = to_list_array(token_bytes["bytes"].take(indices), offsets)
    return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, pinned: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    section_bytes = min(_SECTION_BYTES, block_bytes)
    indexed_sections = enumerate(rebatch_by_bytes(batches, "text", section_bytes))
    for _, group in groupby(
        indexed_sections, lambda pair: pair[0] * section_bytes // block_bytes
    ):
        words, sections = _index_words(
            (section for _, section in group), pattern, pinned
        )
        yield pa.record_batch(
            {
                "words": to_list_array(words, [0, len(words)]),
                "sections": to_list_array(
                    sections.to_struct_array(), [0, len(sections)]
                ),
            }
        )


def _index_words(
    sections: Iterator[pa.RecordBatch], pattern: str, pinned: str
) -> tuple[pa.Array, pa.RecordBatch]:
    """Return a block's distinct words and each section's document keys, word counts and slots."""
    keys, pieces, piece_offsets = zip(
        *(
            (section["id"], *_split_at_spaces(section["text"], pattern))
            for section in sections
        )
    )
    pieces = pa.chunked_array(pieces).unify_dictionaries().chunks
    # Words are allocated as Python objects, which cannot reuse memory held by Arrow's pool.
    pa.default_memory_pool().release_unused()
    words, slots_by_piece = _find_words(pieces, pattern, pinned)
    n_words, compressed_slots = [], []
    for chunk, offsets in zip(pieces, piece_offsets, strict=True):
        slots = slots_by_piece.take(chunk.indices)
        n_words.append(np.diff(slots.offsets.to_numpy()[offsets]).astype(np.int64))
        compressed_slots.append(compress_ints(slots.values.to_numpy()))
    section_keys = to_list_array(
        pa.concat_arrays(keys), lengths_to_offsets(list(map(len, keys)))
    )
    return words, pa.record_batch(
        {"keys": section_keys, "n_words": n_words, "slots": compressed_slots}
    )


def _split_at_spaces(
    texts: pa.Array, pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into pieces at pre-token boundaries, returning the pieces and per-text offsets.

    The default pattern always starts a word at the last space of a whitespace run. With any other
    pattern, texts are not split.
    """
    data, offsets = strings_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if pattern == SPLIT_PATTERN:
        byte_values = np.frombuffer(data, np.uint8)
        spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
        is_boundary[spaces] = np.isin(
            byte_values[spaces + 1], _WHITE_SPACE_LEAD_BYTES, invert=True
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return bytes_to_strings(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _find_words(
    pieces: list[pa.DictionaryArray], pattern: str, pinned: str
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words and the word slots of each entry in the pieces' shared dictionary.

    Frequent words get the lowest slots, which compress best. ASCII text is split without the
    pinned Unicode classes, which are slower.
    """
    find_ascii = regex.compile(pattern).findall
    find_unicode = regex.compile(pinned).findall
    dictionary = pieces[0].dictionary
    word_to_id = defaultdict(count().__next__)
    word_ids = array("I")
    offsets = array("q", [0])
    for batch in slice_by_bytes(dictionary, _SECTION_BYTES):
        for piece in batch.to_numpy(zero_copy_only=False):
            find_all = find_ascii if piece.isascii() else find_unicode
            word_ids.extend(
                map(word_to_id.__getitem__, find_all(piece, concurrent=False))
            )
            offsets.append(len(word_ids))
    piece_counts = sum(
        np.bincount(chunk.indices.to_numpy(), minlength=len(dictionary))
        for chunk in pieces
    )
    word_counts = np.bincount(
        np.asarray(word_ids), np.repeat(piece_counts, np.diff(offsets))
    )
    order = np.argsort(-word_counts, kind="stable")
    slots = np.argsort(order).astype(np.uint32)[np.asarray(word_ids)]
    return pa.array(list(word_to_id), pa.string()).take(order), to_list_array(
        slots, np.asarray(offsets)
    )


def _collect_slot_ids(encoded_slots: DataFrame) -> DataFrame:
    """Collect each block's ``slot_ids`` in slot order, aggregating by page to limit memory use."""
    paged = encoded_slots.selectExpr("*", f"slot DIV {_PAGE_SLOTS} AS page")
    pages = aggregate(
        paged, ["block", "page"], ids="sort_array(collect_list((slot, ids))).ids"
    )
    ordered_ids_expr = "flatten(sort_array(collect_list((page, ids))).ids)"
    return aggregate(pages, ["block"], slot_ids=ordered_ids_expr)


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], id_code: str, token_bytes: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slot_ids, sections in zip(
            batch["slot_ids"], batch["sections"], strict=True
        ):
            lookup = _unpack_id_lists(
                slot_ids.values or pa.array([], pa.binary()), np.dtype(id_code)
            )
            for section in sections.values:
                ids = lookup.take(decompress_ints(section["slots"].as_py(), np.uint32))
                word_offsets = lengths_to_offsets(section["n_words"].values.to_numpy())
                ids_by_document = to_list_array(
                    ids.values, ids.offsets.to_numpy()[word_offsets]
                )
                columns = {"id": section["keys"].values, "ids": ids_by_document}
                if token_bytes:
                    columns["decoded"] = _decode_ids(ids_by_document, token_bytes.value)
                yield pa.record_batch(columns)


def _unpack_id_lists(encoded_words: pa.Array, dtype: np.dtype) -> pa.ListArray:
    data, offsets = strings_to_bytes(encoded_words)
    return to_list_array(
        np.frombuffer(data, dtype).astype(np.int32), offsets // dtype.itemsize
    )
