"""Hash n-grams to 64-bit keys, assign the keys to shards, and build a Bloom filter over them.

Words are split on ASCII whitespace and keep their case and punctuation. A word that repeats the
previous one gets a distinct symbol for each position in the run, since a repeated common word
would otherwise score as fluent text. Every symbol is also salted with its text's language.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash

from traitlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_words,
)

# Arbitrary sentinels for the start and end of a text, and the increment per repeat of a word.
_BEGIN, END, _REPEAT = (
    np.uint64(xxhash.xxh3_64_intdigest(name))
    for name in (b" begin", b" end", b" repeat")
)

# Offsets of the six-bit key fields that each select a bit in the key's 64-bit Bloom filter word.
_FILTER_SHIFTS = (0, 6)


def to_symbols(
    batch: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes padded with sentinels, and each text's start offset and word count."""
    words, offsets = split_words(batch["text"])
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    n_words = np.diff(offsets)
    padded_offsets = lengths_to_offsets(order + n_words + 1)
    starts = padded_offsets[:-1] + order
    symbols = np.full(padded_offsets[-1], _BEGIN)
    symbols[padded_offsets[1:] - 1] = END
    word_idx = concat_ranges(starts, n_words)
    symbols[word_idx] = hashes[words.indices.to_numpy()]
    repeat_idx = word_idx[symbols[word_idx] == symbols[word_idx - 1]]
    _, run_lengths = find_runs(repeat_idx - np.arange(len(repeat_idx)))
    symbols[repeat_idx] += (
        concat_ranges(np.ones_like(run_lengths), run_lengths).astype(np.uint64)
        * _REPEAT
    )
    symbols ^= np.repeat(
        batch["language"].to_numpy().view(np.uint64), np.diff(padded_offsets)
    )
    return symbols, starts, n_words


def rotated(symbols: np.ndarray, back: int) -> np.ndarray:
    """Rotate symbols left by ``back`` bits to encode their distance from the end of an n-gram."""
    return symbols << back | symbols >> (-back % 64)


def hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Hash each row of symbols to a 64-bit key."""
    return reduce(np.bitwise_xor, map(rotated, grams.T[::-1], range(grams.shape[1])))


def assign_key_ranges(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each key to one of ``n_ranges`` equal-width ranges."""
    return ((keys >> 32) * n_ranges >> 32).view(np.int64)


def build_bloom_filter_slice(
    keys: np.ndarray, n_shards: int, n_words: int
) -> np.ndarray:
    """Build one shard's Bloom filter slice. Concatenated in shard order, slices form the filter."""
    words = np.zeros(n_words, np.uint64)
    for shift in _FILTER_SHIFTS:
        bits = np.uint64(1) << (keys >> shift & 63)
        np.bitwise_or.at(
            words, assign_key_ranges(keys, n_shards * n_words) % n_words, bits
        )
    return words


def bloom_might_contain(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return whether each key might be in the Bloom filter."""
    words = bloom_filter[assign_key_ranges(keys, len(bloom_filter))]
    bits = reduce(
        np.bitwise_and, (words >> (keys >> shift & 63) for shift in _FILTER_SHIFTS)
    )
    return (bits & 1).astype(bool)


def bloom_false_positive_rate(bloom_filter: np.ndarray) -> float:
    """Return the expected false positive rate of the Bloom filter."""
    return float(
        np.mean(
            (np.bitwise_count(bloom_filter) / np.float32(64)) ** len(_FILTER_SHIFTS)
        )
    )
