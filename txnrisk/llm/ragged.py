"""NumPy helpers for ragged arrays: variable-length lists stored in one flat array."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def chunk_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into slices whose total size exceeds ``target_size`` by at most one item."""
    chunk_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return list(map(slice, chunk_starts, [*chunk_starts[1:], len(sizes)]))


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data) -> pa.BinaryArray:
    """Build an Arrow binary array from offsets and flat bytes, without copying the bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of a numeric list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0)
    return lengths_to_offsets(lengths), lists.flatten().to_numpy(zero_copy_only=False)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat bytes of a string or binary array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
