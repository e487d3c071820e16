"""Find minimum-cost edits that make role sequences valid, by dynamic programming over a grammar.

An automaton accepts the role initials ``(s?(ua)+)?``. Each segment of rows is summarised by a
*transfer matrix*, which holds the minimum edit cost between every pair of states. The matrix of two
consecutive segments is the min-plus product of their matrices. Re-Pair finds the segments that
repeat within a batch of conversations, so each product is computed once per batch.

Matrices do not store edit strings. Each entry records only the intermediate state between its
rule's two children, forming a rope over their entries, and its rank in ASCII order within its
matrix row. The edits for an input row end with its single ``K``, ``R`` or ``D``, so no audit string
of a segment is a prefix of another, and the rank of the left child is enough to break ties.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from traitlens.llm.arrays import (
    strings_to_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from traitlens.llm.grammar import compress

N_STATES = 5
START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, ENDED = range(N_STATES)
_NEXT_STATE = {
    (START, "s"): _AFTER_SYSTEM,
    (START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
}

# Each row is encoded as two characters: its role initial ("?" for other roles) and its fault code.
INITIALS = "sua?"
FAULTS = SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"

# Grammar terminals: one per (role, fault) pair, followed by an end-of-conversation marker.
_ROW_KINDS = list(product(INITIALS, FAULTS))
_END = len(_ROW_KINDS)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for a ``truncated`` row that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                "no edit may cost less than 0, and an insertion must cost more"
            )


class Edits(NamedTuple):
    """Per-segment ``cost``, ``audit`` (one letter per edit) and ``due`` (expected role per edit)."""

    cost: np.ndarray
    audit: pa.Array
    due: pa.Array


class TransferMatrices:
    """Transfer matrices for leaf symbols and the grammar rules built from them."""

    def __init__(self, cost: np.ndarray, rank: np.ndarray) -> None:
        self.cost, self.rank = cost, rank
        self._n_leaves = len(cost)
        self._halves = np.zeros((len(cost), 2), np.int64)
        self._middle = np.zeros(cost.shape, np.int8)

    def add_rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Add a rule for each given pair of existing symbols and return the new symbols."""
        left_rank = self.rank[left]
        right_rank = self.rank[right]
        path_costs = self.cost[left][:, :, :, None] + self.cost[right][:, None]
        middle = (path_costs * N_STATES + left_rank[..., None]).argmin(axis=2)
        sort_keys = np.take_along_axis(left_rank, middle, 2) * N_STATES
        sort_keys += np.take_along_axis(right_rank, middle, 1)
        symbols = len(self.cost) + np.arange(len(left))
        self.cost = np.concatenate([self.cost, path_costs.min(axis=2)])
        self.rank = np.concatenate([self.rank, _ranks(sort_keys)])
        self._middle = np.concatenate([self._middle, middle.astype(np.int8)])
        self._halves = np.concatenate([self._halves, np.column_stack([left, right])])
        return symbols

    def fold(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tree-reduce each sequence to a single symbol by repeatedly merging adjacent pairs."""
        symbols = symbols.astype(np.int64)
        while len(symbols) > len(sizes):
            right_idx = np.flatnonzero(concat_ranges(np.zeros_like(sizes), sizes) % 2)
            symbols[right_idx - 1] = self.add_rules(
                symbols[right_idx - 1], symbols[right_idx]
            )
            symbols = np.delete(symbols, right_idx)
            sizes = (sizes + 1) // 2
        return symbols

    def unroll(
        self, symbols: np.ndarray, source: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Backtrack from matrix entries to their leaves, with each leaf's source and target state."""
        steps = np.array([symbols, source, target], np.int64)
        while len(rule_idx := np.flatnonzero(steps[0] >= self._n_leaves)):
            rules, source, target = steps[:, rule_idx]
            (left, right), middle = (
                self._halves[rules].T,
                self._middle[rules, source, target],
            )
            steps[:, rule_idx] = right, middle, target
            steps = np.insert(steps, rule_idx, np.array([left, source, middle]), axis=1)
        return steps


class EditPlanner:
    """Plans edits for batches of segments, each given as strings of role initials and faults."""

    def __init__(self, costs: EditCosts) -> None:
        shape = (_END + 1, N_STATES, N_STATES)
        self._cost = np.full(shape, np.inf)
        audits = np.full(shape, "", object)
        expected_roles = np.full(shape, "", object)
        for terminal, source in product(range(_END + 1), range(ENDED)):
            for cost, audit, roles, target in sorted(
                _enumerate_transitions(terminal, source, costs), reverse=True
            ):
                entry = terminal, source, target
                self._cost[entry], audits[entry], expected_roles[entry] = (
                    cost,
                    audit,
                    roles,
                )
        self._rank = _ranks(audits)
        self._spellings = [
            pa.array(table.ravel(), pa.string()) for table in (audits, expected_roles)
        ]

    def matrices(
        self, initials: pa.Array, faults: pa.Array, is_last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and rank matrices of segments whose boundary states are not yet known."""
        transfers, roots, _ = self._evaluate(initials, faults, is_last)
        return transfers.cost[roots], transfers.rank[roots]

    def edits(
        self,
        initials: pa.Array,
        faults: pa.Array,
        source: np.ndarray,
        target: np.ndarray,
    ) -> Edits:
        """Return each segment's minimum-cost edits from its ``source`` to its ``target`` state."""
        transfers, roots, offsets = self._evaluate(initials, faults, target == ENDED)
        entries = np.ravel_multi_index(
            transfers.unroll(roots, source, target), self._cost.shape
        )
        fragment_lists = (
            to_list_array(table.take(entries), offsets) for table in self._spellings
        )
        cost = transfers.cost[roots, source, target].astype(np.int64)
        return Edits(
            cost, *(pc.binary_join(fragments, "") for fragments in fragment_lists)
        )

    def _evaluate(
        self, initials: pa.Array, faults: pa.Array, is_last: np.ndarray
    ) -> tuple[TransferMatrices, np.ndarray, np.ndarray]:
        """Build a shared grammar and return its matrices, segment roots and terminal offsets."""
        (initial, offsets), (fault, _) = _to_alphabet_indices(
            initials, INITIALS
        ), _to_alphabet_indices(faults, FAULTS)
        terminals = np.insert(initial * len(FAULTS) + fault, offsets[1:][is_last], _END)
        offsets = offsets + lengths_to_offsets(is_last)
        grammar = compress(terminals, min_count=2, borders=offsets[1:-1])

        transfers = TransferMatrices(
            self._cost[: grammar.first_rule], self._rank[: grammar.first_rule]
        )
        max_dependency = np.maximum.accumulate(np.maximum(grammar.left, grammar.right))
        while (n_done := len(transfers.cost) - grammar.first_rule) < len(
            max_dependency
        ):
            n_ready = np.searchsorted(max_dependency, len(transfers.cost))
            transfers.add_rules(
                grammar.left[n_done:n_ready], grammar.right[n_done:n_ready]
            )

        starts = lengths_to_offsets(grammar.lengths_of(grammar.sequence))[:-1]
        _, sizes = find_runs(np.searchsorted(offsets, starts, "right"))
        return transfers, transfers.fold(grammar.sequence, sizes), offsets


def _enumerate_transitions(
    terminal: int, state: int, costs: EditCosts
) -> Iterator[tuple[int, str, str, int]]:
    """Yield (cost, audit, expected roles, target state) for a terminal's candidate transitions."""
    insert_cost, audit, expected_roles = 0, "", ""
    for _ in range(N_STATES):
        next_role = "a" if state == _AFTER_USER else "u"
        if terminal != _END:
            for cost, edit, target in _row_edits(
                *_ROW_KINDS[terminal], state, next_role, costs
            ):
                yield insert_cost + cost, audit + edit, expected_roles + next_role, target
        elif state in (START, _AFTER_ASSISTANT):
            yield insert_cost, audit, expected_roles, ENDED
        insert_cost = insert_cost + costs.insert
        audit = audit + "I"
        expected_roles = expected_roles + next_role
        state = _NEXT_STATE[state, next_role]


def _row_edits(
    initial: str, fault: str, state: int, next_role: str, costs: EditCosts
) -> Iterator[tuple[int, str, int]]:
    yield costs.delete, "D", state
    if fault in (SOUND, TRUNCATED):
        penalty = costs.truncated if fault == TRUNCATED else 0
        yield costs.rerole + penalty, "R", _NEXT_STATE[state, next_role]
        if (state, initial) in _NEXT_STATE:
            yield penalty, "K", _NEXT_STATE[state, initial]


def _ranks(values: np.ndarray) -> np.ndarray:
    return values.argsort(axis=-1, kind="stable").argsort(axis=-1).astype(np.int8)


def _to_alphabet_indices(
    strings: pa.Array, alphabet: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index in ``alphabet`` of every character, along with the string offsets."""
    chars, offsets = strings_to_bytes(strings)
    table = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    return np.frombuffer(chars.translate(table), np.uint8), offsets
