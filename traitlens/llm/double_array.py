"""A double-array trie (Aoe, 1989) for phrase matching, vectorised over all positions of a text.

State ``s`` transitions on label ``c`` to ``t = base[s] + c`` if ``check[t] = s``. Each word is
encoded as the bytes of its id in the trie's vocabulary. The small label alphabet keeps the arrays
dense no matter how many distinct words follow a frequent one.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from traitlens.llm.arrays import (
    lengths_to_offsets,
    compress_ints,
    compress_words,
    find_runs,
    decompress_ints,
    decompress_words,
)

_LABELS = 256
_DEAD, _ROOT = 0, 1
_NO_STATE = -1

# A state with at most this many children has them packed into the gaps between occupied slots.
_SMALL_FANOUT = 8
_SPARE_SLOTS = 4_096

_ARRAYS = ("base", "check", "accepting")
SCHEMA = ", ".join(f"{name} binary" for name in ("words", *_ARRAYS))


@dataclass(frozen=True)
class PhraseTrie:
    """A double-array trie. ``accepting`` holds each phrase's final state, in input order."""

    words: pa.Array
    base: np.ndarray
    check: np.ndarray
    accepting: np.ndarray

    @classmethod
    def of(cls, phrases: pa.Array) -> "PhraseTrie":
        """Build a trie from one or more distinct phrases of words separated by single spaces."""
        tokenised = pc.split_pattern(phrases, " ")
        words = tokenised.flatten().dictionary_encode()
        shifts = _byte_shifts(words.dictionary)
        labels = (
            words.indices.to_numpy()[:, None] >> np.array(shifts)
        ).ravel() % _LABELS
        edges, end_nodes = _build_trie_edges(
            labels, tokenised.value_lengths().to_numpy() * len(shifts)
        )
        parents, labels = np.divmod(edges, _LABELS)

        slots = _find_slots(parents, labels)
        node_states = np.append(_ROOT, slots).astype(np.int32)
        base = np.zeros(slots.max() + _LABELS, np.int32)
        check = np.full(len(base), _NO_STATE, np.int32)
        base[node_states[parents]], check[slots] = slots - labels, node_states[parents]
        return cls(words.dictionary, base, check, node_states[end_nodes])

    @classmethod
    def from_row(cls, row: dict) -> "PhraseTrie":
        """Deserialise a trie from a row produced by ``to_row``."""
        return cls(
            decompress_words(row["words"]),
            *(decompress_ints(row[name], np.int32) for name in _ARRAYS),
        )

    def to_row(self) -> dict[str, bytes]:
        """Serialise the trie to a row matching ``SCHEMA``."""
        return {"words": compress_words(self.words)} | {
            n: compress_ints(getattr(self, n)) for n in _ARRAYS
        }

    def count(
        self, words: pa.Array, codes: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Count the occurrences of each phrase in the text ``words[codes]``, including overlaps.

        ``max_lengths`` gives the maximum length, in words, of a match starting at each position.
        """
        word_ids = (
            pc.index_in(words, value_set=self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        # The transition from the root depends only on the word, so compute it once per word.
        first_states = self._advance(np.full(len(words), _ROOT, np.int32), word_ids)
        starts = np.flatnonzero((first_states != _DEAD)[codes])
        states = first_states[codes[starts]]
        visits = np.zeros(len(self.base), np.int64)
        for depth in count(1):
            visits += np.bincount(states, minlength=len(visits))
            is_active = (states != _DEAD) & (max_lengths[starts] > depth)
            if not is_active.any():
                return visits[self.accepting]
            starts = starts[is_active]
            states = self._advance(states[is_active], word_ids[codes[starts + depth]])

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state by one word."""
        for shift in _byte_shifts(self.words):
            targets = self.base[states] + (word_ids >> shift & _LABELS - 1)
            states = np.where(self.check[targets] == states, targets, _DEAD)
        return states


def _byte_shifts(vocabulary: pa.Array) -> range:
    """Return the bit shift of each byte of a word id. Unknown words use id ``len(vocabulary)``."""
    return range(0, len(vocabulary).bit_length(), 8)[::-1]


def _build_trie_edges(
    labels: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie from label sequences, returning its edges and each sequence's end node.

    Edges are encoded as ``parent * 256 + label`` in ascending order. The root is node 0, and edge
    ``i`` leads to node ``i + 1``.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    nodes = np.zeros(len(lengths), np.int64)
    edges = np.empty(0, np.int64)
    for depth in range(lengths.max()):
        active = np.flatnonzero(lengths > depth)
        transitions = nodes[active] * _LABELS + labels[starts[active] + depth]
        level_edges, inverse = np.unique(transitions, return_inverse=True)
        nodes[active] = 1 + len(edges) + inverse
        edges = np.append(edges, level_edges)
    return edges, nodes


def _find_slots(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Assign a slot to each edge so that sibling slots have the same spacing as their labels.

    Large sibling groups get a dedicated range. Small groups are placed by size, largest first: all
    groups of one size probe random free slots at once and retry on collision. At least half of the
    slots stay free, so few retries are needed.
    """
    starts, sizes = find_runs(parents)
    group_ids = np.repeat(np.arange(len(starts)), sizes)
    offsets = labels - labels[starts][group_ids]
    origins = _LABELS + lengths_to_offsets(
        (offsets[starts + sizes - 1] + 1) * (sizes > _SMALL_FANOUT)
    )
    slots = origins[group_ids] + offsets

    is_free = np.ones(max(origins[-1], 2 * len(slots)) + _SPARE_SLOTS, bool)
    is_free[:_LABELS] = is_free[slots[sizes[group_ids] > _SMALL_FANOUT]] = False
    slot_owners = np.empty(len(is_free), np.int64)
    rng = np.random.default_rng(0)
    for size in range(_SMALL_FANOUT, 0, -1):
        pending = starts[sizes == size][:, None] + np.arange(size)
        while len(pending):
            probes = rng.choice(
                np.flatnonzero(is_free[:-_LABELS]), (len(pending), 1), False
            )
            candidates = probes + offsets[pending]
            slot_owners[candidates] = pending
            fits = (is_free[candidates] & (slot_owners[candidates] == pending)).all(
                axis=1
            )
            slots[pending[fits]], is_free[candidates[fits]] = candidates[fits], False
            pending = pending[~fits]
    return slots
