"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups directly on the encoded buffer.

Each value is split into low and high bits. The low bits are bit-packed and the high bits are unary-coded: the
i-th value sets bit ``high + i``. For n values, this takes about 2 + log2(max_value / n) bits per value.
"""

from functools import cached_property

import numpy as np

HEADER_BYTES = 24

# This limit ensures that the low bits of any value fit within eight consecutive bytes.
MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing, non-negative 64-bit integers."""
    n = len(values)
    max_value = int(values[-1]) if len(values) else 0
    width = min(max((max_value // max(n, 1)).bit_length() - 1, 0), MAX_LOW_BITS)
    low = (values & ((1 << width) - 1)).astype(np.uint64)
    bit_offsets = np.arange(n) * width
    word_indices = bit_offsets >> 6
    shift = (bit_offsets & 63).astype(np.uint64)
    packed = np.zeros(n * width // 64 + 2, "<u8")
    np.add.at(packed, word_indices, low << shift)
    np.add.at(packed, word_indices + 1, low >> np.uint64(1) >> (np.uint64(63) - shift))
    high = np.zeros(n + (max_value >> width) + 2, bool)
    high[(values >> width) + np.arange(n)] = True
    header = np.array([n, width, max_value], "<i8")
    return (
        header.tobytes()
        + packed.tobytes()
        + np.packbits(high, bitorder="little").tobytes()
    )


class EliasFano:
    """A zero-copy view of encoded values. Only the positions of the high bits are materialized, on first use."""

    def __init__(self, buffer):
        self.n, self.width, self.largest = np.frombuffer(buffer, "<i8", 3).tolist()
        low_bytes = 8 * (self.n * self.width // 64 + 2)
        self._low_windows = np.ndarray(
            low_bytes - 7, "<i8", buffer, HEADER_BYTES, strides=1
        )
        self._high = np.frombuffer(buffer, np.uint8, offset=HEADER_BYTES + low_bytes)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices) << self.width | self._low(indices)

    def successor(
        self, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index in each range with a value >= its target (else the range end), and an exact-match mask.

        The zeros in the unary bit vector narrow the search to the few indices that share the target's high bits,
        followed by a binary search on the low bits.
        """
        high = np.minimum(targets >> self.width, (self.largest >> self.width) + 1)
        low = targets & ((1 << self.width) - 1)
        left = np.where(
            high > 0, self._zeros[np.maximum(high - 1, 0)] - high + 1, 0
        ).clip(starts, ends)
        right = (self._zeros[high] - high).clip(starts, ends)
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            diff = self._low(middle) - low[active]
            is_below = diff < 0
            left[active[is_below]] = middle[is_below] + 1
            right[active[~is_below]] = middle[~is_below]
            is_match[active[diff == 0]] = True
            active = active[left[active] < right[active]]
        return left, is_match

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return self._low_windows[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.width) - 1
        )

    @cached_property
    def _ones(self) -> np.ndarray:
        return _set_bit_positions(self._high)

    @cached_property
    def _zeros(self) -> np.ndarray:
        return _set_bit_positions(~self._high)


def _set_bit_positions(packed_bits: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(packed_bits, bitorder="little").view(bool)
    return np.flatnonzero(bits).astype(np.min_scalar_type(-len(bits)))
