"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999).

The original algorithm replaces only the most frequent pair in each step. This version replaces all
frequent pairs in each pass. Where two overlap, the more frequent one takes priority, since the
original would have replaced it first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from traitlens.llm.arrays import to_list_array, lengths_to_offsets, find_runs

# Two symbols and a position are packed into a single 64-bit sort key.
_SYMBOL_BITS, _POSITION_BITS = 22, 20
MAX_TOKENS = 2**_POSITION_BITS
MAX_ID = 2**_SYMBOL_BITS - MAX_TOKENS

# A rule takes about as much space as three symbols, so replacing rarer pairs saves nothing.
MIN_COUNT = 4


@dataclass(frozen=True)
class Grammar:
    """A compressed symbol sequence and its rules. Symbols below ``first_rule`` are token ids.

    Symbol ``first_rule + i`` represents ``left[i]`` followed by ``right[i]``, both of which are
    smaller symbols, and expands to ``lengths[i]`` tokens.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self) -> np.ndarray:
        """Decompress the full token sequence, expanding each rule only once."""
        symbols = np.arange(self.first_rule + len(self.lengths), dtype=np.int32)
        expansions = to_list_array(
            self._spell(symbols), lengths_to_offsets(self.lengths_of(symbols))
        )
        return expansions.take(self.sequence).values.to_numpy()

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the tokens in ``[start, stop)``, expanding only rules that overlap the range."""
        symbols = self.sequence
        while True:
            offsets = lengths_to_offsets(self.lengths_of(symbols))
            overlaps = (offsets[1:] > start) & (offsets[:-1] < stop)
            symbols = symbols[overlaps]
            if (symbols < self.first_rule).all():
                return symbols
            n_skipped = offsets[overlaps.argmax()]
            symbols = self._substitute(symbols)
            start = start - n_skipped
            stop = stop - n_skipped

    def lengths_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the number of tokens that each symbol expands to."""
        return np.concatenate([np.ones(self.first_rule, np.int32), self.lengths])[
            symbols
        ]

    def _spell(self, symbols: np.ndarray) -> np.ndarray:
        while (symbols >= self.first_rule).any():
            symbols = self._substitute(symbols)
        return symbols

    def _substitute(self, symbols: np.ndarray) -> np.ndarray:
        """Replace each rule with its left and right symbols."""
        positions = np.flatnonzero(symbols >= self.first_rule)
        rules = symbols[positions] - self.first_rule
        replaced = symbols.copy()
        replaced[positions] = self.right[rules]
        return np.insert(replaced, positions, self.left[rules])


def compress(
    tokens: np.ndarray, min_count: int = MIN_COUNT, borders: Sequence[int] = ()
) -> Grammar:
    """Replace pairs that occur at least ``min_count`` times with new symbols until none remain.

    ``borders`` are segment boundaries: no rule merges the token at one with the preceding token.
    """
    first_rule = int(tokens.max(initial=0)) + 1
    if len(tokens) > MAX_TOKENS or first_rule > MAX_ID or tokens.min(initial=0) < 0:
        raise ValueError(f"a shard holds up to {MAX_TOKENS} ids from 0 to {MAX_ID - 1}")
    sequence = tokens.astype(np.int32)
    left = right = np.empty(0, np.int32)
    lengths = np.ones(first_rule, np.int32)
    keep_mask = np.ones(len(sequence), bool)
    active = sequence.copy()
    original_idx = np.arange(len(sequence), dtype=np.int32)
    candidates = np.delete(
        np.arange(len(sequence) - 1), np.asarray(borders, np.int64) - 1
    )
    while len(candidates):
        positions, n_uses, may_recur = _choose_pairs(active, candidates, min_count)
        first_positions = positions[lengths_to_offsets(n_uses)[:-1]]
        new_left = active[first_positions]
        new_right = active[first_positions + 1]
        active[positions] = np.repeat(
            len(lengths) + np.arange(len(n_uses), dtype=np.int32), n_uses
        )
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        lengths = np.append(lengths, lengths[new_left] + lengths[new_right])
        sequence[original_idx[positions]] = active[positions]
        keep_mask[original_idx[positions + 1]] = False
        # An infrequent pair cannot become frequent when its symbols are merged into rules, so the
        # next pass needs only the symbols of frequent pairs.
        may_recur[positions] = may_recur[positions + 1]
        active_mask = may_recur.copy()
        active_mask[1:] |= may_recur[:-1]
        active_mask[positions + 1] = False
        active = active.compress(active_mask)
        original_idx = original_idx.compress(active_mask)
        candidates = np.flatnonzero(may_recur.compress(active_mask))
    return Grammar(
        first_rule, left, right, lengths[first_rule:], sequence.compress(keep_mask)
    )


def _choose_pairs(
    sequence: np.ndarray, candidates: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the pairs that start at the candidate positions and select occurrences to replace.

    Return the non-overlapping replacement positions grouped by pair, the number of replacements
    per pair, and a mask of all positions where a frequent pair starts.
    """
    keys = sequence[candidates].astype(np.uint64)
    keys <<= _SYMBOL_BITS
    keys |= sequence[1:][candidates].view(np.uint32)
    keys <<= _POSITION_BITS
    keys |= candidates.view(np.uint64)
    keys.sort()
    _, counts = find_runs(keys >> _POSITION_BITS)
    is_frequent = counts >= min_count
    positions = keys.compress(np.repeat(is_frequent, counts)).view(np.int64) & (
        MAX_TOKENS - 1
    )
    counts = counts[is_frequent]

    frequencies = np.zeros(len(sequence), np.int32)
    frequencies[positions] = np.repeat(counts.astype(np.int32), counts)
    is_peak = _local_peaks(frequencies)[positions]
    n_uses = np.add.reduceat(is_peak, lengths_to_offsets(counts)[:-1], dtype=np.int32)
    # Defer a pair to the next pass if overlapping pairs displaced too many of its occurrences.
    is_selected = n_uses >= min(min_count, n_uses.max(initial=0))
    return (
        positions.compress(is_peak & np.repeat(is_selected, counts)),
        n_uses[is_selected],
        frequencies > 0,
    )


def _local_peaks(counts: np.ndarray) -> np.ndarray:
    """Return a mask of the positive local maxima, keeping every other one in a consecutive run."""
    peaks = counts > 0
    peaks[1:] &= counts[1:] >= counts[:-1]
    peaks[:-1] &= counts[:-1] >= counts[1:]
    tie_idx = np.flatnonzero(peaks[1:] & peaks[:-1]) + 1
    starts, sizes = find_runs(tie_idx - np.arange(len(tie_idx)))
    peaks[tie_idx] = (tie_idx - np.repeat(tie_idx[starts], sizes)) & 1
    return peaks
