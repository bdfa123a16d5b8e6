"""Static binary fuse filters: one byte or so per key, no false negatives.

A filter is built once for a fixed set of 64-bit keys.  Each key has three
slots in three neighbouring segments; the bytes in them combine to the key's
fingerprint.  Keys are peeled off the slots in rounds, each round at once.
"""

from __future__ import annotations

import numpy as np

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _scrambled(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys + np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _slots(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots for each key, in segments s, s+1 and s+2."""
    first = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    within = [(hashes >> np.uint64(shift)) & np.uint64(segment - 1) for shift in (0, 11, 22)]
    return np.stack([(first + np.uint64(i)) * np.uint64(segment) + w for i, w in enumerate(within)]).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(40))) & np.uint64(0xFF)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter of the distinct 64-bit ``keys``; seed, segment size and count come first in the bytes."""
    keys = np.unique(keys.astype(np.uint64))
    segment = 1 << max(2, min(11, int(np.log2(len(keys) + 1) * 0.7)))
    spare = 1.3 if len(keys) > 10_000 else 2.0
    segments = max(1, int(np.ceil(len(keys) * spare / segment)))
    for seed in range(1, 1000):
        hashes = _scrambled(keys, seed)
        slots = _slots(hashes, segment, segments)
        size = (segments + 2) * segment
        order = _peel(slots, size)
        if order is not None:
            table, prints = np.zeros(size, np.uint8), _fingerprints(hashes)
            for chosen, own in reversed(order):
                a, b, c = slots[:, chosen]
                table[own] = 0
                table[own] = prints[chosen] ^ table[a] ^ table[b] ^ table[c]
            return np.array([seed, segment, segments], np.uint32).tobytes() + table.tobytes()
    raise RuntimeError("no seed lets every key find a slot of its own")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot each has to itself), or None if some keys never get one."""
    count = np.bincount(slots.ravel(), minlength=size)
    held = np.zeros(size, np.int64)  # xor of the keys in a slot: the key itself once it is alone
    for row in slots:
        np.bitwise_xor.at(held, row, np.arange(slots.shape[1]))
    rounds, left = [], slots.shape[1]
    single = np.flatnonzero(count == 1)
    while len(single):
        chosen, first = np.unique(held[single], return_index=True)
        rounds.append((chosen, single[first]))
        left -= len(chosen)
        touched = slots[:, chosen]
        np.subtract.at(count, touched.ravel(), 1)
        np.bitwise_xor.at(held, touched.ravel(), np.tile(chosen, 3))
        touched = np.unique(touched)
        single = touched[count[touched] == 1]
    return None if left else rounds


def may_contain(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key the filter was built from, and for about one in 256 others."""
    seed, segment, segments = (int(v) for v in np.frombuffer(filter_bytes, np.uint32, 3))
    table = np.frombuffer(filter_bytes, np.uint8, offset=12)
    hashes = _scrambled(keys.astype(np.uint64), seed)
    a, b, c = _slots(hashes, segment, segments)
    return (table[a] ^ table[b] ^ table[c]) == _fingerprints(hashes)
