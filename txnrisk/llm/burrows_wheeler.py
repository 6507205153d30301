"""Group a string's suffixes by fixed-length prefix using its Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) algorithm follows Beller, Gog, Ohlebusch and Schnattinger,
"Computing the Longest Common Prefix Array Based on the Burrows-Wheeler Transform", 2013.
"""

import numpy as np

from txnrisk.llm.ragged import concat_ranges, run_start_mask

END, SEPARATOR, FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9


def prefix_classes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Assign each position a class id, shared by positions with the same next ``length`` symbols.

    ``symbols`` must be 16-bit integers below 512, of which only the last is ``END``.
    """
    order = suffix_array(symbols)
    lcp = lcp_array(symbols[order - 1], length)
    classes = np.empty(len(order), np.int64)
    classes[order] = np.cumsum(lcp < length) - 1
    return classes


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, resolving ties by prefix doubling."""
    size = len(symbols)
    prefix_len = 63 // _SYMBOL_BITS
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys <<= _SYMBOL_BITS
        keys[: max(size - shift, 0)] |= symbols[shift:]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        by_key = np.argsort(keys)
        order[rows] = suffixes = suffixes[by_key]
        is_first = run_start_mask(keys[by_key])
        rank[suffixes] = np.maximum.accumulate(rows * is_first)
        tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Suffixes with a common prefix form an interval of rows. Each pass extends all current intervals
    backwards by every symbol that precedes one of their suffixes. An extended interval with a
    previously unseen end sets the LCP value at that position and is kept for the next pass. Values
    are therefore found in increasing order, and the search stops when they reach the limit.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    is_first = run_start_mask(bwt[by_symbol])
    prev_occurrence[by_symbol] = np.where(is_first, -1, np.roll(by_symbol, 1))
    next_occurrence[by_symbol] = np.roll(np.where(is_first, size, by_symbol), -1)

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(limit):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # LF-mapping a symbol's first and last row in an interval gives the extended bounds.
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(starts, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(ends, widths))
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp[ends] == limit
        starts = starts.compress(is_new)
        ends = ends.compress(is_new)
        lcp[ends] = length
    return lcp[:size]
