"""Find long repeats in a shard of passages using its suffix array and Burrows-Wheeler transform.

The longest common prefix (LCP) array is computed following Beller, Gog, Ohlebusch and
Schnattinger (2013), in increasing order of length, so it can stop early at the required length.
"""

import numpy as np

from traitlens.llm.arrays import find_runs

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def find_repeated_spans(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage, start and end of spans covering all repeated ``min_length`` substrings.

    Passage ``i`` is the bytes ``data[offsets[i]:offsets[i + 1]]``. Matches never cross passages.
    """
    delimited = np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    symbols = np.append(delimited, np.uint16(_END))
    suffixes = suffix_array(symbols)
    is_match = lcp_array(symbols[suffixes - 1], min_length) == min_length
    starts = np.sort(suffixes[is_match[:-1] | is_match[1:]])

    boundaries = offsets + np.arange(len(offsets))
    passage_ids = np.searchsorted(boundaries, starts, "right") - 1
    in_bounds = starts + min_length < boundaries[passage_ids + 1]
    starts = starts[in_bounds]
    passage_ids = passage_ids[in_bounds]
    run_starts, run_lengths = find_runs(starts - np.arange(len(starts)))
    span_starts = starts[run_starts] - boundaries[passage_ids[run_starts]]
    return (
        passage_ids[run_starts],
        span_starts,
        span_starts + run_lengths - 1 + min_length,
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes, using generalised prefix doubling."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard holds up to {MAX_SYMBOLS} symbols")
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    rank = np.cumsum(np.bincount(symbols) > 0, dtype=np.uint32)[symbols]
    prefix_length = 1
    while True:
        rank_bits = int(rank.max()).bit_length()
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = rank.astype(np.uint64)
        for step in range(1, ranks_per_key):
            shifted_rank = rank[step * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_rank)] |= shifted_rank
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = keys.view(np.int64) & (2**position_bits - 1)
        keys >>= position_bits
        is_new_key = np.append(True, keys[1:] != keys[:-1])
        if is_new_key.all():
            return order
        rank[order] = np.cumsum(is_new_key, dtype=np.uint32)
        prefix_length *= ranks_per_key


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    The result has a trailing 0. ``bwt`` holds the symbol preceding each sorted suffix of a text
    that ends in a sentinel (a unique smallest symbol).

    Suffixes with a common prefix form an interval of rows. Prepending a symbol to the prefix maps
    the rows with that symbol in the BWT to another interval (LF mapping). If the LCP at the new
    interval's right boundary is unset, it is set to the old prefix length, and only then is the
    new interval extended further. All intervals of one prefix length are processed together.
    """
    size = len(bwt)
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    # Rows of all active intervals, each with its interval id shifted above the symbol bits.
    rows = np.arange(size)
    interval_ids = np.zeros(size, np.int64)
    for length in range(max_lcp):
        if not len(rows):
            break
        prev_symbols = bwt[rows]
        order = np.argsort(prev_symbols, kind="stable")
        rows = lf_mapping[rows][order]
        run_starts, run_lengths = find_runs((interval_ids | prev_symbols)[order])
        boundaries = rows[run_starts] + run_lengths
        is_unset = lcp[boundaries] == max_lcp
        lcp[boundaries.compress(is_unset)] = length
        rows = rows.compress(np.repeat(is_unset, run_lengths))
        interval_ids = np.repeat(
            np.flatnonzero(is_unset) << 16, run_lengths.compress(is_unset)
        )
    return lcp
