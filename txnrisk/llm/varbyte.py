"""Variable-byte encoding of 32-bit integers, with separate control and data streams.

Each value takes one to four little-endian data bytes. A control byte stores ``length - 1`` for four
values, two bits each, starting from the least significant bits. Since data bytes carry no
continuation bits, a table lookup on the control bytes locates all data bytes at once (Lemire, Kurz
and Rupp, "Stream VByte", 2018).
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# For each control byte, a mask of which of its four values' 16 bytes are stored.
_IS_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> bytes:
    """Encode ``values`` as all control bytes followed by all data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        length_codes[: len(values)] += values >= limit
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    data = values.view(np.uint8).compress(_stored_byte_mask(control, len(values)))
    return control.tobytes() + data.tobytes()


def decode(encoded: bytes, count: int) -> np.ndarray:
    """Decode the output of ``encode`` back into its ``count`` values."""
    control, data = np.split(np.frombuffer(encoded, np.uint8), [control_size(count)])
    positions = np.flatnonzero(_stored_byte_mask(control, count))
    if len(control) != control_size(count) or len(positions) != len(data):
        raise ValueError("The data bytes do not fit the control bytes")
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[positions] = data
    return values


def _stored_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _IS_STORED.take(control, axis=0).ravel()[: 4 * count]
