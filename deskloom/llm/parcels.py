"""Serialize integer arrays into one compressed binary value, so a shuffle moves thousands of values per row."""

from __future__ import annotations

import numpy as np
import zstandard

_RAW_ENCODING = -1
# Byte planes shorter than this do not justify the overhead of a separate entropy table.
_OWN_TABLE_BYTES = 512


def pack(*items: np.ndarray | bytes) -> bytes:
    """Serialize and compress non-negative integer arrays and raw bytes. Arrays are split into byte planes first."""
    header, planes = [len(items)], []
    for item in items:
        if isinstance(item, bytes):
            header += len(item), _RAW_ENCODING
            planes.append(item)
        else:
            values = np.ascontiguousarray(item, "<i8")
            header += len(values), (int(values.max(initial=0)).bit_length() + 7) // 8
            planes += (
                values.view(np.uint8)[byte_idx::8].tobytes()
                for byte_idx in range(header[-1])
            )
    planes.insert(0, np.array(header, "<i8").tobytes())
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    chunks = []
    for plane in planes:
        chunks.append(compressor.compress(plane))
        if len(plane) >= _OWN_TABLE_BYTES:
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(parcel: bytes) -> list[np.ndarray | bytes]:
    data = zstandard.decompress(parcel)
    n_items = int.from_bytes(data[:8], "little")
    items, offset = [], 8 + 16 * n_items
    for length, width in (
        np.frombuffer(data, "<i8", 2 * n_items, 8).reshape(-1, 2).tolist()
    ):
        if width == _RAW_ENCODING:
            items.append(data[offset : offset + length])
            offset += length
            continue
        items.append(np.zeros(length, "<i8"))
        for byte_idx in range(width):
            items[-1].view(np.uint8)[byte_idx::8] = np.frombuffer(
                data, np.uint8, length, offset
            )
            offset += length
    return items
