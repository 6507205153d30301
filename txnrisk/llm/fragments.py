"""Minimizer-based text fragmentation that routes identical byte windows to the same index.

A window's *anchor* (minimizer) is the minimum hash of its shorter substrings, so identical windows
share an anchor regardless of position (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A
*fragment* is the text covered by consecutive windows with the same anchor. Every window belongs to
exactly one fragment.
"""

from typing import NamedTuple

import numpy as np

from txnrisk.llm.ragged import concat_ranges, run_start_mask

# Sized to fit in the CPU cache. This also caps the fragment length.
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Shorter anchors collide more often; longer ones produce more fragments.
_ANCHOR_FRACTION = 0.56


class Fragments(NamedTuple):
    """Spans of a byte string, each with its anchor hash."""

    anchors: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indexer: np.ndarray) -> "Fragments":
        """Select fragments by index array or boolean mask."""
        return Fragments(
            self.anchors[indexer], self.starts[indexer], self.lengths[indexer]
        )


def extract_fragments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int
) -> Fragments:
    """Extract fragments from the texts in ``data`` delimited by ``starts`` and ``ends``."""
    is_window_start = np.zeros(len(data), bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        is_window_start[start : max(end - window + 1, start)] = True

    anchor_length = max(1, round(window * _ANCHOR_FRACTION))
    batches = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        chunk = data[offset : offset + _WINDOWS_PER_BATCH + window - 1]
        hashes = _substring_hashes(chunk, anchor_length)
        min_hashes = _sliding_minimum(hashes, window - anchor_length + 1)
        is_valid = is_window_start[offset : offset + len(min_hashes)]
        run_starts = np.flatnonzero(
            run_start_mask(min_hashes) | run_start_mask(is_valid)
        )
        lengths = np.diff(run_starts, append=len(min_hashes)) + window - 1
        run_starts, lengths = (
            run_starts[is_valid[run_starts]],
            lengths[is_valid[run_starts]],
        )
        # Minimum hashes skew low, so rehash them for a uniform distribution.
        batches.append(
            (_mix_bits(min_hashes[run_starts]), run_starts + offset, lengths)
        )
    return Fragments(*map(np.concatenate, zip(*batches)))


def split_into_windows(
    data: np.ndarray, fragments: Fragments, window: int
) -> Fragments:
    """Split fragments into one fragment per window, anchored by the hash of the full window."""
    n_windows = fragments.lengths - window + 1
    hashes = _substring_hashes(
        data[concat_ranges(fragments.starts, fragments.lengths)], window
    )
    anchors = hashes[
        concat_ranges(np.cumsum(fragments.lengths) - fragments.lengths, n_windows)
    ]
    return Fragments(
        anchors,
        concat_ranges(fragments.starts, n_windows),
        np.full(len(anchors), window),
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    unused_bits = np.uint64(max(64 - 8 * length, 0))
    blocks = np.ndarray(len(data), "<u8", padded, strides=1) << unused_bits
    hashes = np.zeros(max(len(data) - length + 1, 0), np.uint64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes = _mix_bits(hashes ^ blocks[offset : offset + len(hashes)])
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
