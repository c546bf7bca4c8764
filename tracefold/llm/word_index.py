"""A compressed full-text index (FM-index) of word sequences.

The index holds the Burrows-Wheeler transform of its text in a wavelet matrix:
one bit per symbol and level, with running counts. Backward search extends a
pattern word by word to the left and always knows how often it occurs.
"""

from __future__ import annotations

import numpy as np

LONGEST = 64  # symbols by which suffixes are sorted at least, and so the longest pattern


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions sorted by the ``LONGEST`` symbols that follow, at least.

    Positions are sorted by a few symbols first. Then those that are still
    equal are sorted by the rank of the position behind, which doubles the
    number of symbols compared each time.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    span = max(1, 63 // bits)
    padded = np.append(symbols.astype(np.int64), np.zeros(span, np.int64))
    key = np.zeros(n, np.int64)
    for k in range(span):
        key = (key << bits) | padded[k : k + n]
    order = np.argsort(key)
    new = np.ones(n, bool)
    new[1:] = np.diff(key[order]) != 0
    slots = np.arange(n)
    rank = np.zeros(n + LONGEST, np.int64)
    while True:
        first = np.maximum.accumulate(np.where(new, slots, 0))
        rank[order[slots]] = first
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        if span >= LONGEST or not len(slots):
            return order
        at = order[slots]
        key = rank[at] * (n + 1) + np.where(at + span < n, rank[np.minimum(at + span, n)] + 1, 0)
        sort = np.argsort(key)
        order[slots] = at[sort]
        new = np.ones(len(slots), bool)
        new[1:] = np.diff(key[sort]) != 0
        span *= 2


class WordIndex:
    """Index of ``symbols``, whole numbers from 0; a pattern must not hold the 0 that parts the sequences."""

    def __init__(self, symbols: np.ndarray):
        size, n = int(symbols.max()) + 1, len(symbols)
        left = symbols[suffix_order(symbols) - 1]
        self.bits = max(1, (size - 1).bit_length())
        self.blocks = n // 64 + 1
        self.words = np.zeros((self.bits, self.blocks), np.uint64)
        self.before = np.zeros((self.bits, self.blocks), np.int32)
        self.zeros = np.zeros(self.bits, np.int64)
        for level in range(self.bits):
            bit = (left >> (self.bits - 1 - level)) & 1 == 1
            packed = np.zeros(self.blocks * 8, np.uint8)
            ones = np.packbits(bit, bitorder="little")
            packed[: len(ones)] = ones
            self.words[level] = packed.view(np.uint64)
            np.cumsum(np.bitwise_count(self.words[level, :-1]), out=self.before[level, 1:])
            self.zeros[level] = n - np.count_nonzero(bit)
            left = np.concatenate([left[~bit], left[bit]])
        self.starts = np.zeros(size + 1, np.int64)
        np.cumsum(np.bincount(symbols, minlength=size), out=self.starts[1:])
        alphabet = np.arange(size)
        self.shift = self.starts[:-1] - self._descend(alphabet, np.zeros(size, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level in range(self.bits):
            block = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.before[level][block] + np.bitwise_count(self.words[level][block] & below)
            place = np.where((symbol >> (self.bits - 1 - level)) & 1 == 1, self.zeros[level] + ones, place - ones)
        return place

    def matching_starts(self, text: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """For each end in ``text``, the least start, not under its limit, from where the text occurs twice or more in the index.

        This is the matching statistic of the end: the match is ``end - start`` words long.
        """
        found = ends.copy()
        symbol = text[ends - 1]
        low, high = self.starts[symbol], self.starts[symbol + 1]
        active = np.arange(len(ends))
        while True:
            twice = high - low >= 2
            active, low, high = active[twice], low[twice], high[twice]
            found[active] -= 1
            going = found[active] > limits[active]
            active, low, high = active[going], low[going], high[going]
            if not len(active):
                return found
            symbol = text[found[active] - 1]
            both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
            low, high = both[: len(active)] + self.shift[symbol], both[len(active) :] + self.shift[symbol]
