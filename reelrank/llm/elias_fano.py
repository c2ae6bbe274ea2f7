"""Elias-Fano codes: a rising sequence of whole numbers in near-minimal space, with access by position.

Of n values up to u, each keeps its low ``log2(u / n)`` bits as they are. The
high parts are written as a bit string with a one for each value, placed at
``high part + position``. A sample of the ones' places lets ``select`` start
close to the one that it looks for. In all this takes about
``2 + log2(u / n)`` bits a value.
"""

from __future__ import annotations

import struct

import numpy as np

HEAD = struct.Struct("<QQB")
# Every so many ones, the place of one is kept.
SAMPLE = 512


class EliasFano:
    """A non-falling sequence of whole numbers from 0."""

    def __init__(self, n: int, top: int, low_bits: int, low: np.ndarray, high: np.ndarray, places: np.ndarray) -> None:
        self.n, self.top, self.low_bits = n, top, low_bits
        self.low, self.high, self.places = low, high, places

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        kept = (values[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, top, low_bits, np.packbits(kept.ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLE].astype("<u4" if len(high) < 2**32 else "<u8"))

    def _low_part(self, first: int, count: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(count, np.int64)
        start, end = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(self.low[start // 8:(end + 7) // 8], bitorder="little")[start % 8:][:end - start]
        return bits.reshape(count, self.low_bits) @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))

    def select(self, first: int, count: int = 1) -> np.ndarray:
        """The values at ``first`` and the ``count - 1`` positions after it."""
        if not 0 <= first <= first + count <= self.n:
            raise IndexError(f"{first} to {first + count} of {self.n} values")
        if not count:
            return np.zeros(0, np.int64)
        sample = first // SAMPLE
        start = int(self.places[sample])
        last = (first + count - 1) // SAMPLE + 1
        end = int(self.places[last]) + 1 if last < len(self.places) else 8 * len(self.high)
        bits = np.unpackbits(self.high[start // 8:(end + 7) // 8], bitorder="little")
        bits[:start % 8] = 0
        ones = np.flatnonzero(bits)[first - sample * SAMPLE:][:count] + start // 8 * 8
        return (ones - np.arange(first, first + count) << self.low_bits) + self._low_part(first, count)

    def to_bytes(self) -> bytes:
        wide = self.places.dtype.itemsize == 8
        return b"".join((HEAD.pack(self.n, self.top, self.low_bits | wide << 7), struct.pack("<QQ", len(self.low), len(self.high)),
                         self.low.tobytes(), self.high.tobytes(), self.places.tobytes()))

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        n, top, flags = HEAD.unpack_from(data)
        n_low, n_high = struct.unpack_from("<QQ", data, HEAD.size)
        at = HEAD.size + 16
        low, high = np.frombuffer(data, np.uint8, n_low, at), np.frombuffer(data, np.uint8, n_high, at + n_low)
        places = np.frombuffer(data, "<u8" if flags >> 7 else "<u4", -(-n // SAMPLE), at + n_low + n_high)
        return cls(n, top, flags & 127, low, high, places)
