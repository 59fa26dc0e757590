"""Compressed integer sequences that support vectorised lookup and search without decompression."""

from functools import cached_property

import numpy as np

_WORD_BYTES = 8
# Lookup table from a byte value to the positions of its set bits, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    stable=True,
)


class BitPackedArray:
    """Non-negative integers packed at the bit width of the largest value."""

    def __init__(self, encoded: bytes | memoryview) -> None:
        words = np.frombuffer(encoded, "<u8")
        self._width = int(words[0])
        self._words = words[1:]
        self._next_words = words[2:]

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        width = int(values.max(initial=0)).bit_length()
        bits = np.unpackbits(
            values.astype("<i8")[:, None].view(np.uint8),
            1,
            count=width,
            bitorder="little",
        )
        # Pad the buffer: each lookup reads two words, and callers may read one position past the end.
        return _encode_header(width) + _pack_word_aligned(bits) + bytes(2 * _WORD_BYTES)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offset = positions * self._width
        word_index = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        unmasked = (self._words.take(word_index) >> shift) | (
            self._next_words.take(word_index) << (64 - shift)
        )
        return unmasked.view(np.int64) & ((1 << self._width) - 1)


class _SelectIndex:
    """Finds the n-th set bit of a bit vector in constant time by indexing the byte that contains each set bit."""

    def __init__(self, bits: np.ndarray) -> None:
        counts = np.bitwise_count(bits)
        self._byte_of = np.repeat(np.arange(len(bits), dtype=np.int32), counts)
        self._entry_of = 8 * bits.astype(np.int32) - (
            np.cumsum(counts, dtype=np.int32) - counts
        )

    def __len__(self) -> int:
        return len(self._byte_of)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        byte_index = self._byte_of.take(ranks).astype(np.int64)
        return 8 * byte_index + _SET_BIT_POSITIONS.take(
            self._entry_of.take(byte_index) + ranks
        )


class EliasFano:
    """A non-decreasing sequence encoded in about 2 + log2(mean gap) bits per value (Elias, 1974; Fano, 1971).

    The low bits of each value are bit-packed. The high bits are unary-coded: a 1 for each value, and a 0 each time the
    high part increases by one.
    """

    def __init__(self, encoded: bytes | memoryview) -> None:
        self._n_low, n_bytes = np.frombuffer(encoded, "<u8", count=2).tolist()
        self._unary = np.frombuffer(encoded, np.uint8, n_bytes, offset=2 * _WORD_BYTES)
        self._low = BitPackedArray(encoded[2 * _WORD_BYTES + n_bytes :])

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        max_value = int(values.max(initial=0))
        n_low = (max_value // max(2 * len(values), 1)).bit_length()
        bits = np.zeros(len(values) + (max_value >> n_low) + 1, bool)
        bits[(values >> n_low) + np.arange(len(values))] = True
        unary = _pack_word_aligned(bits)
        return (
            _encode_header(n_low, len(unary))
            + unary
            + BitPackedArray.encode(values & ((1 << n_low) - 1))
        )

    def __len__(self) -> int:
        return len(self._ones)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return ((self._ones[positions] - positions) << self._n_low) | self._low[
            positions
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and whether it is an exact match."""
        high = targets >> self._n_low
        low = targets & ((1 << self._n_low) - 1)
        first = self._count_below(high)
        end = self._count_below(high + 1)
        # Binary search among values with the same high part. A target becomes active once the step fits its range.
        n_steps = np.frexp(end - first)[1].astype(np.int8)
        order = np.argsort(-n_steps, stable=True)
        left = first[order] - 1
        right = end[order] - 1
        target_low = low[order]
        for step in reversed(range(n_steps.max(initial=0))):
            active = slice(np.count_nonzero(n_steps > step))
            probe = np.minimum(left[active] + (1 << step), right[active])
            left[active] += (probe - left[active]) * (
                self._low[probe] < target_low[active]
            )
        first[order] = left + 1
        return first, (first < end) & (self._low[first] == low)

    @cached_property
    def _ones(self) -> _SelectIndex:
        return _SelectIndex(self._unary)

    @cached_property
    def _zeros(self) -> _SelectIndex:
        return _SelectIndex(~self._unary)

    def _count_below(self, high: np.ndarray) -> np.ndarray:
        """Count the values whose high part is less than ``high``."""
        zero_rank = np.clip(high - 1, 0, len(self._zeros) - 1)
        return (self._zeros[zero_rank] - zero_rank) * (high > 0)


def _encode_header(*fields: int) -> bytes:
    return np.array(fields, "<u8").tobytes()


def _pack_word_aligned(bits: np.ndarray) -> bytes:
    """Pack the bits and pad to a word boundary, so that subsequent data stays aligned and can be read in place."""
    packed = np.packbits(bits, bitorder="little").tobytes()
    return packed + bytes(-len(packed) % _WORD_BYTES)
