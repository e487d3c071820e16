"""Helpers for the Arrow batches and NumPy arrays that tasks work on."""

from collections.abc import Iterable, Iterator
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# What a row weighs beside its content, so that a batch of empty texts is bounded too.
_ROW_BYTES = 32

_WHITE_SPACE = whitespace.encode()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows in order, ending each batch with the row that fills it to ``limit`` bytes."""
    held, room = [], limit
    for batch in batches:
        before = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(before, before[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            room -= before[stop] - before[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], limit
    if held:
        yield pa.concat_batches(held)
    # A worker outlives its task, and should not sit on that task's memory.
    pa.default_memory_pool().release_unused()


def slice_by_bytes(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Cut an array of strings into consecutive slices of about ``limit`` bytes."""
    batches = rebatch_by_bytes([pa.record_batch({"value": values})], "value", limit)
    return (batch["value"] for batch in batches)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Consecutive stretches of values as an array of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def strings_to_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Strings as one run of bytes, and the offsets of each in it."""
    joined = pc.binary_join(
        to_list_array(values.cast(pa.binary()), [0, len(values)]), b""
    )
    return joined[0].as_py(), lengths_to_offsets(pc.binary_length(values).to_numpy())


def bytes_to_strings(data: bytes, borders: np.ndarray) -> pa.Array:
    """The stretches of UTF-8 bytes between borders, as strings."""
    offsets = pa.py_buffer(borders.astype(np.int32))
    return pa.StringArray.from_buffers(len(borders) - 1, offsets, pa.py_buffer(data))


def split_words(
    texts: pa.Array, detached: bytes = b""
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space of all texts, and the offsets of each text's words.

    A word also ends where one of the ``detached`` ASCII marks follows an ASCII letter.
    """
    data, offsets = strings_to_bytes(texts)
    # The classes are numbered such that a word starts exactly where they rise by 2 or more.
    classes = np.full(256, 3, np.int8)
    for number, members in {
        0: _WHITE_SPACE,
        2: ascii_letters.encode(),
        4: detached,
    }.items():
        classes[list(members)] = number
    kinds = np.frombuffer(data.translate(classes.tobytes()), np.int8)
    is_start = np.diff(kinds, prepend=np.int8(0)) >= 2
    firsts = offsets[offsets < len(data)]
    is_start[firsts] = kinds[firsts] > 0

    spelled = data.translate(None, _WHITE_SPACE)
    borders = np.append(np.flatnonzero(is_start[kinds > 0]), len(spelled))
    words = bytes_to_strings(spelled, borders).dictionary_encode()
    return words, np.searchsorted(np.flatnonzero(is_start), offsets)


def compress_ints(numbers: np.ndarray) -> bytes:
    """Compress integers. Their bytes are grouped by significance, so small ones cost little."""
    little_endian = np.ascontiguousarray(numbers, numbers.dtype.newbyteorder("<"))
    planes = little_endian.view(np.uint8).reshape(-1, numbers.itemsize).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=numbers.nbytes)
    end_block = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        stream.compress(plane.tobytes()) + stream.flush(end_block) for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def decompress_ints(packed: bytes, dtype: type[np.integer]) -> np.ndarray:
    """The integers that ``pack`` was given, which had this type."""
    little_endian = np.dtype(dtype).newbyteorder("<")
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return (
        np.column_stack(np.split(planes, little_endian.itemsize))
        .view(little_endian)
        .ravel()
    )


def compress_deltas(rising: np.ndarray) -> bytes:
    """Compress rising integers as their differences, whose running sum gives them back."""
    return compress_ints(np.diff(rising, prepend=rising.dtype.type(0)))


def compress_words(words: pa.Array) -> bytes:
    """Compress strings that hold no line feed."""
    joined = pc.binary_join(
        to_list_array(words.cast(pa.binary()), [0, len(words)]), b"\n"
    )
    return zstandard.compress(joined[0].as_py(), level=1)


def decompress_words(packed: bytes) -> pa.Array:
    """The one or more strings that ``pack_words`` was given."""
    joined = zstandard.decompress(packed)
    return pc.split_pattern(
        bytes_to_strings(joined, np.array([0, len(joined)])), "\n"
    ).flatten()
