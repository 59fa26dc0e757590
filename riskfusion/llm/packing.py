"""Compact binary encoding of non-negative integer arrays, for tables with millions of values per row."""

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compress the values in row-major order. Bytes are grouped by significance so that leading zeros compress well."""
    downcast = np.ascontiguousarray(
        values, np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    )
    return bytes([downcast.itemsize]) + zstandard.compress(
        downcast.reshape(-1, 1).view(np.uint8).T.tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` as a flat array: int32 if the values fit with headroom, otherwise int64."""
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    needs_int64 = len(byte_planes) > 4 or (
        len(byte_planes) == 4 and byte_planes[3].max() >= 0x40
    )
    values = np.zeros((byte_planes.shape[1], 8 if needs_int64 else 4), np.uint8)
    for byte_index, plane in enumerate(byte_planes):
        values[:, byte_index] = plane
    return values.view("<i8" if needs_int64 else "<i4").ravel()
