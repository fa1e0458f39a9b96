"""Elias-Fano coding of ascending integers, with a select structure.

Each of ``n`` values up to ``u`` is cut in two: about ``log2(u / n)`` low bits are stored as they are,
the high bits as a run of bits in which the i-th one stands at ``high_i + i``. That takes at most
``2 + log2(u / n)`` bits a value. To select the i-th value without reading the others, the number of
ones before every 512-bit block is kept in 32 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK_BITS = 512


@dataclass
class EliasFano:
    n: int
    low_bits: int
    low: np.ndarray  # uint8, the low bits packed
    high: np.ndarray  # uint8, a whole number of blocks
    ranks: np.ndarray  # uint32, ones before each block

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values``: ascending, repeats allowed, none negative."""
        values = np.asarray(values, np.int64)
        n = len(values)
        top = int(values[-1]) if n else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        low = values & ((1 << width) - 1)
        packed = np.packbits(((low[:, None] >> np.arange(width)) & 1).astype(np.uint8).ravel(), bitorder="little")
        blocks = -(-((top >> width) + n + 1) // BLOCK_BITS)
        bits = np.zeros(blocks * BLOCK_BITS, np.uint8)
        bits[(values >> width) + np.arange(n)] = 1
        ones = bits.reshape(blocks, BLOCK_BITS).sum(axis=1)
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype(np.uint32)
        return cls(n, width, packed, np.packbits(bits, bitorder="little"), ranks)

    def select(self, wanted: np.ndarray) -> np.ndarray:
        """The values at the given places, each found in its own block."""
        wanted = np.asarray(wanted, np.int64)
        if not len(wanted):
            return np.empty(0, np.int64)
        blocks = np.searchsorted(self.ranks, wanted, side="right") - 1
        used, which = np.unique(blocks, return_inverse=True)
        rows = self.high.reshape(-1, BLOCK_BITS // 8)[used]
        ones = np.flatnonzero(np.unpackbits(rows, axis=1, bitorder="little"))
        first = np.searchsorted(ones, np.arange(len(used)) * BLOCK_BITS)
        at = ones[first[which] + wanted - self.ranks[blocks]] % BLOCK_BITS + blocks * BLOCK_BITS
        value = (at - wanted) << self.low_bits
        for bit in range(self.low_bits):
            place = wanted * self.low_bits + bit
            value |= ((self.low[place >> 3] >> (place & 7)) & 1).astype(np.int64) << bit
        return value
