"""Byte-aligned variable-length encoding of 32-bit values, with the lengths in separate control bytes.

A value takes one to four little-endian data bytes. Each control byte stores ``length - 1`` for four
values as two-bit fields, least significant first. This is the layout of Lemire, Kurz and Rupp,
"Stream VByte" (2018). Only numpy is needed, so a data loader can decode without Spark.
"""

from __future__ import annotations

import numpy as np

_CONTROL_FIELD_MULTIPLIERS = np.array([1, 4, 16, 64], np.uint8)

# For each control byte, a mask of which of its four values' 16 bytes are stored in the data stream.
_BYTE_MASKS = (
    np.arange(4)
    <= (np.arange(256)[:, None] // _CONTROL_FIELD_MULTIPLIERS % 4)[:, :, None]
).reshape(256, 16)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned integers as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for bits in (8, 16, 24):
        length_codes[: len(values)] += values >= 1 << bits
    control = length_codes.reshape(-1, 4) @ _CONTROL_FIELD_MULTIPLIERS
    return (
        control.tobytes(),
        values.view(np.uint8).take(_get_byte_positions(control, len(values))).tobytes(),
    )


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` packed values. Raises ValueError if ``control``, ``data`` and ``count`` are inconsistent."""
    positions = _get_byte_positions(np.frombuffer(control, np.uint8), count)
    if len(control) != -(-count // 4) or len(positions) != len(data):
        raise ValueError("the control bytes do not describe these data bytes")
    padded = np.zeros(4 * count, np.uint8)
    padded[positions] = np.frombuffer(data, np.uint8)
    return padded.view("<u4")


def _get_byte_positions(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
