"""Hashes of all runs of consecutive units, and content-chosen anchors of windows.

A unit is a word's 64-bit hash or a byte.  Every function works on one text's
units as a numpy array; Spark deals the texts out.
"""

from __future__ import annotations

import numpy as np

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_POSITION_BITS = np.uint64(22)
# Texts longer than this are worked on in overlapping stretches, so memory stays bounded.
STRETCH = 1 << 20


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each ordered pair."""
    x = a * _A + (b ^ (b >> np.uint64(29)))
    x ^= x >> np.uint64(32)
    x *= _B
    return x ^ (x >> np.uint64(31))


def span_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``units[i:i + length]`` for every i, by doubling the length covered."""
    n = len(units) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    level, size, done, out = units, 1, 0, None
    while True:
        if length & size:
            part = level[done : done + n]
            out = part.copy() if out is None else mix(out, part)
            done += size
        if done == length:
            return out
        level = mix(level[:-size], level[size:])
        size *= 2


def window_anchors(grams: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest of ``span`` consecutive gram hashes, for each start.

    Equal windows choose the gram at the same place within them: ties go to the
    leftmost one.
    """
    n = len(grams) - span + 1
    keys = (grams >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size * 2 <= span:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    keys = np.minimum(keys[:n], keys[span - size : span - size + n])
    return (keys & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)


def anchored_runs(units: np.ndarray, window: int, gram: int):
    """Split the window starts of a text into runs that share one anchor.

    Yields ``(first, part, starts, counts, anchors, places)`` for each stretch
    ``part`` of the text, which begins at unit ``first``: run r holds the
    windows that start at ``starts[r]`` of the stretch and the next
    ``counts[r] - 1`` places, ``anchors[r]`` is the hash of the gram they all
    chose and ``places[r]`` where it stands.  Two equal windows, wherever they
    are, have equal anchors.
    """
    for first in range(0, len(units) - window + 1, STRETCH):
        part = units[first : first + STRETCH + window - 1]
        grams = span_hashes(part, gram)
        chosen = window_anchors(grams, window - gram + 1)
        starts = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        places = chosen[starts]
        yield first, part, starts, np.diff(np.r_[starts, len(chosen)]), grams[places], places


def run_digests(windows: np.ndarray, starts: np.ndarray, counts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash for the whole content of each run, given the hash of every window of its stretch."""
    shape = (places - starts).astype(np.uint64) * np.uint64(1 << 20) + counts.astype(np.uint64)
    return mix(mix(windows[starts], windows[starts + counts - 1]), shape)
