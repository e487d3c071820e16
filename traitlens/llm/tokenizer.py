"""Apply a pretrained tokenizer to Arrow arrays of full texts with bounded memory.

Texts are split only where the tokenizer starts a new token regardless of context, so tokenizing
the pieces gives exactly the same tokens as tokenizing the full text.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import partial
from itertools import accumulate, compress, count, pairwise
from operator import not_
from pathlib import Path
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from traitlens.llm.arrays import (
    strings_to_bytes,
    to_list_array,
    lengths_to_offsets,
    find_runs,
    split_words,
    bytes_to_strings,
)
from traitlens.llm.staging import WorkerSingleton

FOLDER_VARIABLE = "TOKENIZER_DIR"

# Target bytes of text per input batch, and per call to the tokenizer backend.
BATCH_BYTES = 8 * 2**20
_CALL_BYTES = 2**10

# Size limit for each worker's cache of tokenized pieces.
_MEMO_BYTES = 64 * 2**20

# Long texts are split at a single space between word characters, once a piece reaches this length.
_LONE_SPACE = re.compile(r"(?<=\w) (?=\w)")
_PIECE_CHARS = 2**13

_ID_LISTS = pa.list_(pa.int32())

Encode = Callable[[list[str]], list[list[int]]]
Split = Callable[[pa.Array], tuple[pa.DictionaryArray, np.ndarray]]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(FOLDER_VARIABLE)
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set {FOLDER_VARIABLE}")
    return os.path.join(folder, name)


class Tokenizer:
    """Encodes texts without added special tokens, truncation or padding."""

    def __init__(self, file_type: str, definition: bytes) -> None:
        self._encode, self._split = _LOADERS[file_type](definition)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LISTS)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pieces, offsets = self._split(texts.cast(pa.string()))
        lengths = self._ids_of(pieces.dictionary).value_lengths().take(pieces.indices)
        return np.diff(lengths_to_offsets(lengths.to_numpy())[offsets])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces, offsets = self._split(texts.cast(pa.string()))
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        input_indices = (
            pc.index_in(self._known, value_set=distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )

        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_in_calls(cache_misses)]
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        ids = self._known_ids.take(cache_indices)
        if self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            self._known, self._known_ids = distinct_pieces, ids
        return ids

    def _encode_in_calls(self, pieces: pa.Array) -> pa.ListArray:
        strings = pieces.to_numpy(zero_copy_only=False)
        batch_indices = (
            lengths_to_offsets(pc.binary_length(pieces).to_numpy())[:-1] // _CALL_BYTES
        )
        ids, offsets = array("i"), [0]
        for start, size in zip(*find_runs(batch_indices), strict=True):
            for piece_ids in self._encode(strings[start : start + size].tolist()):
                ids.fromlist(piece_ids)
                offsets.append(len(ids))
        return to_list_array(np.asarray(ids), offsets)


def distribute_tokenizer(spark: SparkSession, path: str) -> WorkerSingleton[Tokenizer]:
    """Send a tokenizers ``.json`` or sentencepiece ``.model`` file to the workers."""
    file = Path(path)
    if file.suffix not in _LOADERS:
        raise ValueError(
            f"a tokenizer is a {' or '.join(_LOADERS)} file, unlike {path}"
        )
    return WorkerSingleton(spark, partial(Tokenizer, file.suffix, file.read_bytes()))


def _load_json(definition: bytes) -> tuple[Encode, Split]:
    # Disable parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    backend = tokenizers.Tokenizer.from_buffer(definition)
    backend.no_truncation()
    backend.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in backend.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def pre_tokenize(*texts: str) -> list[str]:
        normalized = (
            map(backend.normalizer.normalize_str, texts)
            if backend.normalizer
            else texts
        )
        return [
            word
            for text in normalized
            for word, _ in backend.pre_tokenizer.pre_tokenize_str(text)
        ]

    added_tokens = backend.get_added_tokens_decoder().values()
    spans_spaces = any(
        t.lstrip or t.rstrip or re.search(r"\s", t.content) for t in added_tokens
    )
    # Splitting off punctuation leaves far fewer distinct words to encode.
    split_chars = set(punctuation).difference(
        *(token.content for token in added_tokens)
    )
    if _is_plain_byte_level(backend) and not spans_spaces:
        split = partial(
            _split_before_whitespace, detached="".join(split_chars).encode()
        )
        return partial(_encode_by_bytes, encode, _token_sizes(backend)), split
    if backend.pre_tokenizer and not spans_spaces:
        if pre_tokenize(" a\t1  b.\r\n\v\f. ") == pre_tokenize("a", "1", "b.", "."):
            detached = [
                c
                for c in split_chars
                if pre_tokenize(f"a{c}b") == pre_tokenize("a", f"{c}b")
            ]
            split = partial(split_words, detached="".join(detached).encode())
            if suffix := getattr(backend.model, "end_of_word_suffix", None):
                vocabulary = backend.get_vocab()
                last_ids = {
                    vocabulary[token] for token in vocabulary if token.endswith(suffix)
                }
                return partial(_encode_concatenated, encode, last_ids), split
            return encode, split
        if pre_tokenize("a b 1 2 c") == pre_tokenize("a", " b", " 1", " 2", " c"):
            return encode, partial(_split_long_texts, keep_space=True)
    return encode, _no_split


def _load_sentencepiece(definition: bytes) -> tuple[Encode, Split]:
    backend = sentencepiece.SentencePieceProcessor(model_proto=definition)
    encode = partial(backend.encode, num_threads=1)
    pieces = backend.id_to_piece(list(range(len(backend))))
    spans_spaces = any("▁" in piece.lstrip("▁") for piece in pieces)
    # The model prepends a space to every input, which replaces the one dropped at the split.
    if not spans_spaces and encode("a b") == encode("a") + encode("b"):
        return encode, partial(_split_long_texts, keep_space=False)
    return encode, _no_split


_LOADERS = {".json": _load_json, ".model": _load_sentencepiece}


def _encode_concatenated(
    encode: Encode, last_ids: set[int], pieces: list[str]
) -> list[list[int]]:
    """Encode alphabetic words as one string for speed, then split at end-of-word token ids."""
    is_word = list(map(str.isalpha, pieces))
    (ids,) = encode([" ".join(compress(pieces, is_word))])
    return _split_ids_by_piece(
        encode, pieces, is_word, ids, map(last_ids.__contains__, ids)
    )


def _is_plain_byte_level(backend: tokenizers.Tokenizer) -> bool:
    """Check for a byte-level tokenizer with the default regex and no prefix space or normalizer."""
    pre_tokenizer = backend.pre_tokenizer
    return (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or backend.normalizer)
    )


def _token_sizes(backend: tokenizers.Tokenizer) -> dict[int, int]:
    """Map token ids to byte lengths. A byte-level vocabulary uses one character per byte."""
    sizes = {token_id: len(token) for token, token_id in backend.get_vocab().items()}
    added_tokens = backend.get_added_tokens_decoder()
    return sizes | {
        token_id: len(token.content.encode())
        for token_id, token in added_tokens.items()
    }


def _encode_by_bytes(
    encode: Encode, sizes: dict[int, int], pieces: list[str]
) -> list[list[int]]:
    """Encode whitespace-prefixed words as one string, then split the ids by byte offset."""
    is_word = [piece[0] in whitespace and piece[-1].isalpha() for piece in pieces]
    words = list(compress(pieces, is_word))
    (ids,) = encode(["".join(words)])
    word_ends = set(accumulate(map(len, map(str.encode, words))))
    is_word_end = map(word_ends.__contains__, accumulate(map(sizes.__getitem__, ids)))
    return _split_ids_by_piece(encode, pieces, is_word, ids, is_word_end)


def _split_ids_by_piece(
    encode: Encode,
    pieces: list[str],
    is_word: list[bool],
    ids: list[int],
    is_word_end: Iterable[bool],
) -> list[list[int]]:
    """Return token ids per piece, slicing words from ``ids`` and encoding the rest separately."""
    ends = list(compress(count(1), is_word_end))
    if len(ends) != sum(is_word) or (ends and ends[-1] != len(ids)):
        return encode(pieces)
    word_ids = (ids[start:end] for start, end in pairwise([0, *ends]))
    non_word_ids = iter(encode(list(compress(pieces, map(not_, is_word)))))
    return [next(word_ids if word else non_word_ids) for word in is_word]


def _split_before_whitespace(
    texts: pa.Array, detached: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before runs of ASCII whitespace and between a letter and ``detached`` punctuation."""
    data, offsets = strings_to_bytes(texts)
    # Byte classes are numbered so that an increase of 2 or more marks a split point.
    class_table = np.full(256, 1, np.int8)
    for class_id, chars in {
        0: ascii_letters.encode(),
        2: detached,
        4: whitespace.encode(),
    }.items():
        class_table[list(chars)] = class_id
    byte_classes = np.frombuffer(data.translate(class_table.tobytes()), np.int8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = np.diff(byte_classes) >= 2
    # Don't split after a character that shares its UTF-8 lead byte with non-ASCII whitespace.
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary[2:] &= byte_values[:-1] != 0xC2
    is_boundary[3:] &= (byte_values[:-2] < 0xE1) | (byte_values[:-2] > 0xE3)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return bytes_to_strings(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _split_long_texts(
    texts: pa.Array, keep_space: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    pieces, offsets = [], [0]
    for text in texts.to_pylist():
        start = 0
        while space := _LONE_SPACE.search(text, start + _PIECE_CHARS):
            pieces.append(text[start : space.start()])
            start = space.start() if keep_space else space.end()
        pieces.append(text[start:])
        offsets.append(len(pieces))
    return pa.array(pieces, pa.string()).dictionary_encode(), np.array(offsets)


def _no_split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    return texts.dictionary_encode(), np.arange(len(texts) + 1)
