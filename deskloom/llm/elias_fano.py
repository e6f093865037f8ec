"""Compressed integer sequences that support vectorized lookups without decompression.

Each sequence is encoded as 64-bit words and read zero-copy from any buffer, including a memory map.
"""

from __future__ import annotations

import numpy as np

_EVERY_BYTE = np.uint64(0x0101010101010101)
_TOP_BITS = np.uint64(0x8080808080808080)
# Lookup table of set-bit positions for each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


class PackedInts:
    """A bit-packed array of integers with a fixed `width` of at most 57 bits."""

    def __init__(self, words: np.ndarray):
        self.width = int(words[0])
        self._from_byte = np.ndarray(
            8 * len(words) - 15, "<i8", words, offset=8, strides=1
        )

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        """Pack the lowest `width` bits of each value."""
        value_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return np.concatenate([[width], _words(bits.ravel()), [0]])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self._from_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )


class EliasFano:
    """A non-decreasing sequence of n values below u, stored in about 2 + log2(u / n) bits per value.

    The low bits are bit-packed and the high bits are unary-coded: a zero starts each
    bucket of equal high bits, followed by a one for every value in the bucket.
    """

    def __init__(self, words: np.ndarray):
        self._length, self._last_bucket, low_size = words[:3].tolist()
        self._low = PackedInts(words[3 : 3 + low_size])
        self._high = words[3 + low_size :].view(np.uint64)
        popcounts = np.bitwise_count(self._high)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self._zeros_before = 64 * np.arange(len(popcounts)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        length = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(length, 1)).bit_length() - 1, 0)
        high_bits = np.zeros((max_value >> width) + length + 3, np.uint8)
        high_bits[(values >> width) + np.arange(1, length + 1)] = 1
        low_words = PackedInts.encode(values, width)
        return np.concatenate(
            [[length, max_value >> width, len(low_words)], low_words, _words(high_bits)]
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices - 1
        ) << self._low.width | self._low[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = np.minimum(targets >> self._low.width, self._last_bucket + 1)
        left, right = (
            self._select(bucket, ones=False) - bucket
            for bucket in (buckets, buckets + 1)
        )
        target_low_bits = targets & (1 << self._low.width) - 1
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            diff = self._low[middle] - target_low_bits[active]
            is_equal[active[diff == 0]] = True
            left[active] = np.where(diff < 0, middle + 1, left[active])
            right[active] = np.where(diff < 0, right[active], middle)
            active = active[left[active] < right[active]]
        return left, is_equal

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the one (or zero) bit at each rank, using a rank directory and per-byte popcounts."""
        rank_directory = self._ones_before if ones else self._zeros_before
        word = np.searchsorted(rank_directory, ranks, "right") - 1
        bits = self._high[word] if ones else ~self._high[word]
        rank = (ranks - rank_directory[word]).view(np.uint64)
        prefix_counts = (
            np.bitwise_count(bits.view(np.uint8)).view(np.uint64) * _EVERY_BYTE
        )
        shift = (
            np.bitwise_count(
                (rank * _EVERY_BYTE | _TOP_BITS) - prefix_counts & _TOP_BITS
            )
            << 3
        )
        rank_in_byte = rank - (prefix_counts << 8 >> shift & 255)
        return (
            64 * word
            + shift
            + _SET_BIT_POSITIONS[
                ((bits >> shift & 255) << 3 | rank_in_byte).view(np.int64)
            ]
        )


def _words(bits: np.ndarray) -> np.ndarray:
    data = np.packbits(bits, bitorder="little").tobytes()
    return np.frombuffer(data + bytes(-len(data) % 8), "<i8")
