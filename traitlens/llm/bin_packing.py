"""Bin packing within one partition: best-fit decreasing, item swaps and a lower bound on bin count.

An item is an index into a list of lengths, and a bin is a list of items.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

from traitlens.llm.arrays import lengths_to_offsets

# Maximum number of steps in the staircase functions used for the lower bound.
_MAX_STEPS = 20

Bin = list[int]


def best_fit_decreasing(
    items: Iterable[int], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin that can hold it."""
    bins = []
    residuals = []
    bins_by_residual = defaultdict(list)
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        if (best_idx := bisect_left(residuals, lengths[item])) < len(residuals):
            residual = residuals[best_idx]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_idx]
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        if residual := residual - lengths[item]:
            if not bins_by_residual[residual]:
                insort(residuals, residual)
            bins_by_residual[residual].append(target_bin)
    return bins


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count. ``counts`` is indexed by length, up to the capacity.

    A dual-feasible function maps lengths to weights such that items that fit in one bin still do,
    so the total weight also bounds the bin count. This uses the functions of Fekete and Schepers
    (2001): items below a threshold weigh zero, items that can only share a bin with those weigh a
    full bin, and the rest are rounded down by a staircase function. Every combination of threshold
    and staircase function is evaluated.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange((capacity + 1) // 2 + 1)
    n_large = counts.sum() - lengths_to_offsets(counts)[capacity + 1 - thresholds]
    functions = [(lengths, capacity)]
    for n_steps in range(1, _MAX_STEPS + 1):
        step, remainder = np.divmod(lengths * (n_steps + 1), capacity)
        functions.append(
            (
                np.where(remainder, step * capacity, lengths * n_steps),
                capacity * n_steps,
            )
        )

    def compute_bound(weights: np.ndarray, bin_weight: int) -> int:
        prefix_sums = lengths_to_offsets(counts * weights)
        medium_weight = prefix_sums[capacity + 1 - thresholds] - prefix_sums[thresholds]
        return int((n_large - (-medium_weight // bin_weight)).max())

    return max(compute_bound(*function) for function in functions)


def repack(
    bins: list[Bin], lengths: Sequence[int], capacity: int, bound: int
) -> list[Bin]:
    """Swap items between bins, then rerun best-fit decreasing on the bins that are not full.

    Repeats until ``bound`` bins remain or no more can be filled. The bin count never increases.
    """
    closed_bins = []
    while len(closed_bins) + len(bins) > bound:
        full_bins, open_bins = _fill_by_swapping(bins, lengths, capacity)
        repacked = best_fit_decreasing(
            (item for items in open_bins for item in items), lengths, capacity
        )
        bins = min(repacked, open_bins, key=len)
        if not full_bins:
            break
        closed_bins += full_bins
    return closed_bins + bins


def remaining_capacity(items: Bin, lengths: Sequence[int], capacity: int) -> int:
    """Return the unused capacity of a bin."""
    return capacity - sum(map(lengths.__getitem__, items))


def _fill_by_swapping(
    bins: list[Bin], lengths: Sequence[int], capacity: int
) -> tuple[list[Bin], list[Bin]]:
    """Fill bins exactly by moving in an item from another bin, or swapping a shorter item for it.

    This consolidates fragmented free space into fewer bins. Returns the full bins and the
    remaining non-empty bins.
    """
    bins = [list(items) for items in bins]
    residuals = [remaining_capacity(items, lengths, capacity) for items in bins]
    item_to_bin = {
        item: bin_idx for bin_idx, items in enumerate(bins) for item in items
    }
    candidates = defaultdict(dict)
    for bin_idx in np.flatnonzero(residuals):
        for item in bins[bin_idx]:
            candidates[lengths[item]][item] = None

    for bin_idx in sorted(
        np.flatnonzero(residuals).tolist(), key=residuals.__getitem__
    ):
        items = bins[bin_idx]
        for item in items:
            del candidates[lengths[item]][item]
        swaps = {residuals[bin_idx] + lengths[item]: [item] for item in items} | {
            residuals[bin_idx]: []
        }
        if target_length := max(filter(candidates.__getitem__, swaps), default=0):
            incoming_item, _ = candidates[target_length].popitem()
            source_idx = item_to_bin[incoming_item]
            bins[bin_idx] = [
                item for item in items if item not in swaps[target_length]
            ] + [incoming_item]
            bins[source_idx].remove(incoming_item)
            bins[source_idx] += swaps[target_length]
            item_to_bin.update(dict.fromkeys(swaps[target_length], source_idx))
            residuals[bin_idx], residuals[source_idx] = (
                0,
                residuals[source_idx] + residuals[bin_idx],
            )
        for item in swaps[target_length] if target_length else items:
            candidates[lengths[item]][item] = None
    full_bins = [
        items for items, residual in zip(bins, residuals, strict=True) if not residual
    ]
    return full_bins, [
        items
        for items, residual in zip(bins, residuals, strict=True)
        if residual and items
    ]
