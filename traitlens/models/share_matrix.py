"""A sparse speaker-by-word matrix of relative frequencies (shares), partitioned by speaker.

As in blocked alternating least squares, each word vector is shuffled once to each block that
contains the word, and each block returns one partial sum. Vectors are never joined to individual
counts. More data increases the number of blocks rather than their size, although all of a
speaker's distinct words must be in the same block.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from traitlens.functions.sql import quote
from traitlens.operators.reshape import aggregate
from traitlens.runtime.batches import as_lists, from_lists
from traitlens.runtime.storage import materialize

# Target number of entries per block, reduced as far as the smaller size to avoid idle cores.
_BLOCK_COUNTS, _SMALL_BLOCK_COUNTS = 2**21, 2**17


class ShareMatrix:
    """Word counts normalised by each speaker's total token count plus ``prior_tokens``.

    Both matrix products return one row per ``word``: ``vector`` is the share-weighted sum of its
    speakers' vectors, ``use`` is the sum of those shares, and ``n`` is their count.
    """

    def __init__(
        self, counts: DataFrame, key: str, axes: int, prior_tokens: int
    ) -> None:
        n_counts = counts.count()
        cores = counts.sparkSession.sparkContext.defaultParallelism
        n_small_blocks = min(math.ceil(n_counts / _SMALL_BLOCK_COUNTS), cores)
        self._n_blocks = max(math.ceil(n_counts / _BLOCK_COUNTS), n_small_blocks, 1)
        self._axes = axes

        block_expr = f"pmod(hash({quote(key)}), {self._n_blocks}) AS block"
        entries_df = counts.selectExpr(
            block_expr, f"{quote(key)} AS speaker", "word", "double(n) AS n"
        )
        schema = f"""
            block int, speaker {dict(entries_df.dtypes)["speaker"]}, slots array<int>,
            shares array<double>, word string, slot int
        """
        blocks = self._by_block(entries_df.filter("speaker IS NOT NULL"))
        packed_df = materialize(
            blocks.applyInArrow(lambda group: _pack_block(group, prior_tokens), schema)
        )
        self._rows = packed_df.filter("slot IS NULL").drop("word", "slot")
        self._words = materialize(
            packed_df.filter("slot IS NOT NULL").select("block", "word", "slot")
        )

    def sum_random_speakers(self) -> DataFrame:
        """Multiply the transposed matrix by pseudorandom sign vectors hashed from speaker keys."""
        signs = ", ".join(
            f"sign(xxhash64(speaker, {axis}))" for axis in range(self._axes)
        )
        rows = self._rows.selectExpr(
            "block", "slots", "shares", f"array({signs}) AS vector"
        )
        return self._multiply(rows, self._words, _multiply_speaker_vectors)

    def sum_pulled_speakers(self, vectors_df: DataFrame) -> DataFrame:
        """Compute A'AV, where A is this matrix and V holds the word vectors.

        ``vectors_df`` must have a ``vector`` for every ``word`` in the matrix.
        """
        words = self._words.join(
            vectors_df, self._words["word"].eqNullSafe(vectors_df["word"])
        )
        return self._multiply(
            self._rows.drop("speaker"),
            words.drop(vectors_df["word"]),
            _multiply_word_vectors,
        )

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self._n_blocks, "block").groupBy("block")

    def _multiply(
        self,
        rows: DataFrame,
        words: DataFrame,
        multiply_block: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        blocks = self._by_block(rows).cogroup(self._by_block(words))
        partials_df = blocks.applyInArrow(
            multiply_block, "word string, vector array<double>, use double, n bigint"
        )
        sums = ", ".join(f"sum(vector[{axis}])" for axis in range(self._axes))
        return aggregate(
            partials_df, ["word"], vector=f"array({sums})", use="sum(use)", n="sum(n)"
        )


def _pack_block(counts: pa.Table, prior_tokens: int) -> pa.Table:
    """Encode a block as sparse speaker rows followed by its vocabulary.

    Speaker rows hold word indices (``slots``) and ``shares``. Vocabulary rows map each ``word`` to
    its index within the block (``slot``).
    """
    speakers, words = (
        counts[name].combine_chunks().dictionary_encode("encode")
        for name in ("speaker", "word")
    )
    speaker_indices = speakers.indices.to_numpy()
    n = counts["n"].to_numpy()
    shares = n / (np.bincount(speaker_indices, n) + prior_tokens)[speaker_indices]
    order = np.argsort(speaker_indices, kind="stable")
    offsets = np.append(0, np.cumsum(np.bincount(speaker_indices))).astype(np.int32)
    rows = {
        "speaker": speakers.dictionary,
        "slots": pa.ListArray.from_arrays(offsets, words.indices.take(order)),
        "shares": pa.ListArray.from_arrays(offsets, shares[order]),
    }
    vocab = {
        "word": words.dictionary,
        "slot": np.arange(len(words.dictionary), dtype=np.int32),
    }
    packed = pa.concat_tables(
        [pa.table(rows), pa.table(vocab)], promote_options="default"
    )
    return packed.add_column(0, "block", pa.repeat(counts["block"][0], len(packed)))


class _Block:
    """An unpacked sparse block that multiplies one axis at a time, reusing a scratch buffer."""

    def __init__(self, rows: pa.Table) -> None:
        slots = rows["slots"].combine_chunks()
        sizes = slots.value_lengths().to_numpy()
        self._starts = np.cumsum(sizes) - sizes
        self._owners = np.arange(len(rows)).repeat(sizes)
        self._slots = slots.flatten().to_numpy().astype(np.intp)
        self._shares = rows["shares"].combine_chunks().flatten().to_numpy()
        self._terms = np.empty(len(self._shares))

    def speakers_from(self, word_values: np.ndarray) -> np.ndarray:
        """Return each speaker's share-weighted sum of ``word_values``, which is indexed by slot."""
        return np.add.reduceat(self._weighted(word_values, self._slots), self._starts)

    def word_sums(
        self, speaker_values: Iterable[np.ndarray], words: pa.Table
    ) -> pa.Table:
        """Return this block's partial sums for each word.

        ``speaker_values`` has one array per axis, and ``words`` must be sorted by slot.
        """
        sums = [
            np.bincount(self._slots, self._weighted(axis, self._owners))
            for axis in speaker_values
        ]
        return pa.table(
            {
                "word": words["word"],
                "vector": as_lists(np.column_stack(sums)),
                "use": np.bincount(self._slots, self._shares),
                "n": np.bincount(self._slots),
            }
        )

    def _weighted(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        np.take(values, at, out=self._terms, mode="clip")
        return np.multiply(self._terms, self._shares, out=self._terms)


def _multiply_speaker_vectors(rows: pa.Table, words: pa.Table) -> pa.Table:
    vectors = from_lists(rows["vector"].combine_chunks())
    return _Block(rows).word_sums(vectors.T, words.sort_by("slot"))


def _multiply_word_vectors(rows: pa.Table, words: pa.Table) -> pa.Table:
    block, words = _Block(rows), words.sort_by("slot")
    vectors = from_lists(words["vector"].combine_chunks())
    return block.word_sums(map(block.speakers_from, vectors.T), words)
