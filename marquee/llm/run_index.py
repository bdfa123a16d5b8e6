"""A run-length index of many short byte strings, and how far each place repeats.

The Burrows-Wheeler transform of the collection is kept as runs, with the
suffix positions sampled at both ends of each run.  A place's longest match with
its neighbours in suffix order is computed at run ends only; in between it
shrinks by one with each step to the right, so the matching statistics of the
collection against itself stream out of the samples in text order.
"""

from __future__ import annotations

import numpy as np

_PACK = 7  # symbols of 9 bits in one sort key


class RunLengthIndex:
    """Index of ``segments``; no match crosses from one segment into the next."""

    def __init__(self, segments: list[bytes]):
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        size = int(self.ends[-1]) + 1 if len(segments) else 0
        raw = np.frombuffer(b"\0".join(segments) + b"\0" if segments else b"", np.uint8)
        self._symbols = np.zeros(size + _PACK, np.int64)
        self._symbols[:size] = raw.astype(np.int64) + 1
        self._symbols[self.ends] = 0  # an end mark sorts before every byte
        self._left = np.repeat(self.ends, lengths + 1) - np.arange(size)  # bytes before the end mark
        order = self._suffix_order(size)
        before = self._symbols[order - 1]
        before[order == 0] = 0
        change = (before[1:] != before[:-1]) | (before[1:] == 0)
        heads = np.flatnonzero(np.r_[True, change]) if size else np.empty(0, np.int64)
        tails = np.r_[heads[1:] - 1, size - 1] if size else heads
        self.run_symbols, self.run_lengths = before[heads], tails - heads + 1
        self.head_samples, self.tail_samples = order[heads], order[tails]
        # Suffixes just above each run's head and just below its tail.
        self._above = np.r_[-1, self.tail_samples[:-1]] if size else heads
        self._below = np.r_[self.head_samples[1:], -1] if size else heads
        self.size = size

    def _suffix_order(self, size: int) -> np.ndarray:
        if not size:
            return np.empty(0, np.int64)
        place = np.arange(size)
        key = np.zeros(size, np.int64)
        for j in range(_PACK):
            key = (key << 9) | np.where(j < self._left, self._symbols[j : j + size], 0)
        self._packed = np.r_[key, 0]
        ended = np.where(self._left < _PACK, place + self._left + 1, 0)  # equal ends sort by segment
        order = np.lexsort((ended, key))
        new = np.r_[True, (key[order][1:] != key[order][:-1]) | (ended[order][1:] != ended[order][:-1])]
        rank = np.empty(size, np.int64)
        rank[order] = np.maximum.accumulate(np.where(new, place, 0))
        reach = _PACK
        while True:
            alone = new & np.r_[new[1:], True]
            slots = np.flatnonzero(~alone)
            if not len(slots):
                return order
            held = order[slots]
            pair = rank[held] * (size + 1) + rank[held + reach]
            by_pair = np.argsort(pair, kind="stable")
            order[slots] = held[by_pair]
            pair = pair[by_pair]
            new[slots] = np.r_[True, pair[1:] != pair[:-1]]
            rank[order[slots]] = np.maximum.accumulate(np.where(new[slots], slots, 0))
            reach *= 2

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of the suffixes at a and b; 0 where either is missing."""
        out = np.zeros(len(a), np.int64)
        going = np.flatnonzero((a >= 0) & (b >= 0))
        while len(going):  # whole packs first, while neither side ends
            x, y = a[going] + out[going], b[going] + out[going]
            whole = (self._packed[x] == self._packed[y]) & (self._left[x] >= _PACK) & (self._left[y] >= _PACK)
            going = going[whole]
            out[going] += _PACK
        going = np.flatnonzero((a >= 0) & (b >= 0))
        while len(going):
            x, y = self._symbols[a[going] + out[going]], self._symbols[b[going] + out[going]]
            going = going[(x == y) & (x != 0)]
            out[going] += 1
        return out

    def _streamed(self, at: np.ndarray, match: np.ndarray) -> np.ndarray:
        known = np.full(self.size, -1, np.int64)
        known[at] = match + at
        last = np.maximum.accumulate(np.where(known >= 0, np.arange(self.size), 0))
        return np.maximum(known[last] - np.arange(self.size), 0)

    def matching_statistics(self) -> np.ndarray:
        """For each place, the longest string starting there that starts at another place too."""
        if not self.size:
            return np.empty(0, np.int64)
        above = self._streamed(self.head_samples, self._common(self.head_samples, self._above))
        below = self._streamed(self.tail_samples, self._common(self.tail_samples, self._below))
        return np.maximum(above, below)
