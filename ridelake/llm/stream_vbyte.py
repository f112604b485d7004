"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in one to four bytes each.

Byte lengths are stored separately from the data. Each control byte holds the lengths of four values, two bits
each, starting from the least significant bits. Data bytes are little-endian.
"""

from __future__ import annotations

import numpy as np

GROUP = 4

# Lookup tables by control byte: each value's length, the group's total length, and which of its 16 bytes are stored.
_SIZES = (np.arange(256)[:, None] >> 2 * np.arange(GROUP) & 3) + 1
GROUP_BYTES = _SIZES.sum(axis=1).astype(np.uint8)
_STORED_BYTE_MASK = (np.arange(4) < _SIZES[:, :, None]).reshape(256, -1)

# Lookup tables by control byte: each value's offset within the group's data, and its bit mask.
_STARTS = np.cumsum(_SIZES, axis=1) - _SIZES
_MASKS = ((1 << 8 * _SIZES) - 1).astype("<u4")


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control bytes and data bytes. The number of values must be a multiple of :data:`GROUP`."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = sum(
        (values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)
    ).reshape(-1, GROUP)
    control = sum(extra_bytes[:, i] << 2 * i for i in range(GROUP))
    return control, values.view(np.uint8).compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the integers, using the control bytes to look up the offset and mask of each four-byte load."""
    group_sizes = GROUP_BYTES.take(control)
    if group_sizes.sum() != len(data):
        raise ValueError("the control bytes do not match the data")
    positions = _STARTS.take(control, axis=0)
    positions += (np.cumsum(group_sizes, dtype=np.int64) - group_sizes)[:, None]
    unaligned_view = np.ndarray(
        len(data), "<u4", np.concatenate([data, np.zeros(4, np.uint8)]), strides=1
    )
    return (unaligned_view.take(positions) & _MASKS.take(control, axis=0)).ravel()
