"""Dictionary-encoded word blocks that track the maximum candidate phrase length at each position.

ASCII letters are lowercased. Spaces and tabs delimit words. Line breaks and ``.,;:!?`` also
delimit *segments*, and phrases never cross a segment boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from traitlens.llm.arrays import (
    strings_to_bytes,
    compress_ints,
    compress_words,
    bytes_to_strings,
    decompress_ints,
    decompress_words,
)

_WORD_DELIMITERS = b" \t"
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# ``n_open[k]`` is the number of positions where ``reach`` exceeds ``k``.
SCHEMA = "lang string, n_open array<bigint>, words binary, codes binary, reach binary"


@dataclass(frozen=True)
class WordBlock:
    """Text in a single language, dictionary-encoded as ``words[codes]``.

    ``reach`` is the length of the longest unpruned phrase starting at each position.
    """

    lang: str
    words: pa.Array
    codes: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, lang: str, texts: pa.Array, max_words: int) -> "WordBlock":
        """Build a block whose candidates are all phrases of up to ``max_words`` in a segment."""
        data, offsets = strings_to_bytes(texts)
        class_table = np.zeros(256, np.uint8)
        class_table[list(_WORD_DELIMITERS)], class_table[list(_SEGMENT_DELIMITERS)] = (
            1,
            2,
        )
        byte_classes = np.frombuffer(data.translate(class_table.tobytes()), np.uint8)
        in_word = byte_classes == 0
        text_starts = offsets[offsets < len(data)]
        is_start = np.diff(in_word, prepend=False) & in_word
        is_start[text_starts] = in_word[text_starts]

        word_bytes = data.lower().translate(
            None, _WORD_DELIMITERS + _SEGMENT_DELIMITERS
        )
        boundaries = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        words = bytes_to_strings(word_bytes, boundaries).dictionary_encode()
        segment_ends = np.append(np.flatnonzero(byte_classes == 2), offsets)
        words_before = np.searchsorted(np.flatnonzero(is_start), segment_ends)
        max_lengths = np.full(len(words), max_words, np.uint8)
        max_lengths[words_before[words_before > 0] - 1] = 1
        return cls(
            lang,
            words.dictionary,
            words.indices.to_numpy(),
            _enforce_downward_closure(max_lengths),
        )

    def hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the candidate phrases of ``size`` words."""
        seed = xxhash.xxh3_64_intdigest(self.lang.encode())
        word_bytes = self.words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        starts = np.flatnonzero(self.reach >= size)
        hashes = np.full(len(starts), seed, np.uint64)
        for offset in range(size):
            hashes ^= word_hashes[self.codes[offset:][starts]]
            hashes *= _HASH_MULTIPLIER
        return starts, hashes

    def without(self, starts: np.ndarray, size: int) -> "WordBlock":
        """Prune the phrases of ``size`` words at ``starts``, and all phrases that contain them.

        Pruned unigrams are removed from the returned block.
        """
        max_lengths = self.reach.copy()
        max_lengths[starts] = size - 1
        max_lengths = _enforce_downward_closure(max_lengths)
        if size > 1:
            return WordBlock(self.lang, self.words, self.codes, max_lengths)
        codes = self.codes[max_lengths > 0]
        word_counts = np.bincount(codes, minlength=len(self.words))
        # Assign the lowest codes to the most frequent words for better compression.
        order = np.argsort(-word_counts, kind="stable")
        words = self.words.take(order[: np.count_nonzero(word_counts)])
        remapped_codes = order.argsort().astype(np.int32)[codes]
        return WordBlock(self.lang, words, remapped_codes, max_lengths[max_lengths > 0])

    def phrases(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the distinct unpruned phrases and their counts for each phrase length."""
        starts = np.arange(len(self.codes))
        phrase_codes = self.codes
        phrase_texts = self.words
        for size in range(1, self.reach.max(initial=0) + 1):
            yield phrase_texts, np.bincount(phrase_codes, minlength=len(phrase_texts))
            can_extend = self.reach[starts] > size
            starts = starts[can_extend]
            prefix_codes = phrase_codes[can_extend].astype(np.int64)
            pairs = pa.array(prefix_codes * len(self.words) + self.codes[starts + size])
            pairs = pairs.dictionary_encode()
            prefix_idx, word_idx = np.divmod(
                pairs.dictionary.to_numpy(), len(self.words)
            )
            phrase_texts = pc.binary_join_element_wise(
                phrase_texts.take(prefix_idx), self.words.take(word_idx), " "
            )
            phrase_codes = pairs.indices.to_numpy()

    def to_batch(self) -> pa.RecordBatch:
        """Serialize the block as one ``SCHEMA`` row, or an empty batch if it has no words."""
        sizes = range(self.reach.max(initial=1))
        row = {
            "lang": self.lang,
            "n_open": [int(np.count_nonzero(self.reach > size)) for size in sizes],
            "words": compress_words(self.words),
            "codes": compress_ints(self.codes),
            "reach": compress_ints(self.reach),
        }
        return pa.RecordBatch.from_pylist([row]).slice(0, len(self.codes))


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[WordBlock]:
    """Lazily deserialize ``SCHEMA`` rows into word blocks."""
    for batch in batches:
        for serialized in batch.to_struct_array():
            row = serialized.as_py()
            arrays = decompress_ints(row["codes"], np.int32), decompress_ints(
                row["reach"], np.uint8
            )
            yield WordBlock(row["lang"], decompress_words(row["words"]), *arrays)


def read_chunks(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[Iterator[WordBlock]]:
    """Read blocks in chunks of about ``n_words``. Each chunk must be consumed before the next."""
    words_read = 0

    def assign_chunk(block: WordBlock) -> int:
        nonlocal words_read
        words_read += len(block.codes)
        return words_read // n_words

    return (chunk for _, chunk in groupby(read_blocks(batches), assign_chunk))


def _enforce_downward_closure(max_lengths: np.ndarray) -> np.ndarray:
    """Cap each position's maximum phrase length at the next position's plus one, in place."""
    for _ in range(1, max_lengths.max(initial=0)):
        np.minimum(max_lengths[:-1], max_lengths[1:] + 1, out=max_lengths[:-1])
    return max_lengths
