"""Ascending numbers in about two bits each beyond their average gap (Elias-Fano).

Each number's low bits are stored as they are; its high bits are counted in a
bit vector with one set bit for each number. ``select`` finds the i-th set bit
from a sample of their places, so one number is read without unpacking others.
"""

from __future__ import annotations

import numpy as np

#: Numbers between two sampled places in the bit vector.
SAMPLE = 256
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


class EliasFano:
    """A sequence of ascending non-negative numbers, packed."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, places: np.ndarray):
        self.size, self.low_bits, self.low, self.high, self.places = size, low_bits, low, high, places

    @classmethod
    def pack(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        size = len(values)
        top = int(values[-1]) if size else 0
        low_bits = max(0, (top // max(size, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(size)
        bits = np.zeros(int(ones[-1]) + 1 if size else 0, np.uint8)
        bits[ones] = 1
        return cls(
            size, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
            np.packbits(bits, bitorder="little"), ones[::SAMPLE].astype(np.uint32),
        )

    def arrays(self) -> list[np.ndarray]:
        """Header and contents, to be written in this order."""
        return [np.array([self.size, self.low_bits, len(self.low), len(self.high)], np.int64), self.places, self.low, self.high]

    @classmethod
    def read(cls, data: np.ndarray, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence whose arrays start at byte ``at``, and the byte after them."""
        size, low_bits, n_low, n_high = (int(x) for x in data[at : at + 32].view(np.int64))
        low = at + 32 + 4 * -(-size // SAMPLE)
        high = low + n_low
        return cls(size, low_bits, data[low:high], data[high : high + n_high], data[at + 32 : low].view(np.uint32)), high + n_high

    def select(self, i: int) -> int:
        """The i-th number."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        place = int(self.places[i // SAMPLE])
        left = i % SAMPLE
        byte = place >> 3
        first = int(self.high[byte]) >> (place & 7) << (place & 7)
        while (ones := int(_ONES[first])) <= left:
            left -= ones
            byte += 1
            first = int(self.high[byte])
        for _ in range(left):
            first &= first - 1
        one = 8 * byte + (first & -first).bit_length() - 1
        start = i * self.low_bits
        part = int.from_bytes(self.low[start >> 3 : (start + self.low_bits + 7) >> 3].tobytes(), "little")
        return ((one - i) << self.low_bits) | (part >> (start & 7) & ((1 << self.low_bits) - 1))

    def values(self) -> np.ndarray:
        """All numbers."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, bitorder="little")[: self.size * self.low_bits].reshape(self.size, self.low_bits)
        return (ones - np.arange(self.size) << self.low_bits) + bits.astype(np.int64) @ (1 << np.arange(self.low_bits))
