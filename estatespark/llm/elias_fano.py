"""Elias-Fano coding of rising integer sequences, with access and search on whole arrays."""

from __future__ import annotations

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ONES = _BITS.sum(1).astype(np.int64)
#: Position of the k-th set bit of each byte.
_SELECT = np.argsort(-_BITS.astype(np.int8), axis=1, kind="stable")


def encode(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """Arrays of a strictly or weakly rising sequence below ``universe``.

    Each value keeps its low bits as they are.  Its high bits become the distance to the previous
    value's in unary code: about two bits a value, whatever the universe.
    """
    n = len(values)
    width = max(0, (max(universe, 1) // max(n, 1)).bit_length() - 1)
    values = values.astype(np.uint64)
    high = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    bits = np.zeros((((universe >> width) + n + 2) // 64 + 1) * 64, np.uint8)
    bits[high] = 1
    low = ((values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    packed = np.packbits(np.r_[low.reshape(-1), np.zeros(128, np.uint8)], bitorder="little")
    words = np.packbits(bits, bitorder="little")
    ones = np.r_[0, np.cumsum(_ONES[words].reshape(-1, 8).sum(1))].astype(np.uint32)
    return {"head": np.array([n, width], np.int64), "high": words, "ones": ones, "low": packed}


class EliasFano:
    """Reads the arrays that ``encode`` made, wherever they lie."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.n, self.width = (int(x) for x in arrays["head"])
        self.high, self.low = arrays["high"].reshape(-1, 8), arrays["low"]
        self.ones = arrays["ones"].astype(np.int64)
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Position of the k-th one or zero among the high bits."""
        before = self.ones if bit else self.zeros
        word = np.searchsorted(before, k, "right") - 1
        parts = self.high[word] if bit else ~self.high[word]
        counts = np.cumsum(_ONES[parts], axis=1)
        rest = k - before[word]
        byte = (counts <= rest[:, None]).sum(1)
        rows = np.arange(len(k))
        rest = rest - np.where(byte > 0, counts[rows, byte - 1], 0)
        return word * 64 + byte * 8 + _SELECT[parts[rows, byte], rest]

    def _low(self, at: np.ndarray) -> np.ndarray:
        """Low bits of the values at some places."""
        if not self.width:
            return np.zeros(len(at), np.int64)
        start = at * self.width
        byte = start >> 3
        value = np.zeros(len(at), np.uint64)
        for i in range((self.width + 14) // 8):
            value |= self.low[byte + i].astype(np.uint64) << np.uint64(8 * i)
        return ((value >> (start & 7).astype(np.uint64)) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self._select(at, 1) - at) << self.width | self._low(at)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands: the place of its successor if that equals the key, else -1."""
        if not self.n or not len(keys):
            return np.full(len(keys), -1)
        high, low = keys >> self.width, keys & ((1 << self.width) - 1)
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) + 1 - high, 0)
        last = end = self._select(high, 0) - high
        while (open_ := start < end).any():
            middle = (start + end) >> 1
            less = open_ & (self._low(np.minimum(middle, self.n - 1)) < low)
            start, end = np.where(less, middle + 1, start), np.where(open_ & ~less, middle, end)
        there = start < last
        return np.where(there & (self._low(np.minimum(start, self.n - 1)) == low), start, -1)
