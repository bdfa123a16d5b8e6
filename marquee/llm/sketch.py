"""A count-min sketch of hashes that Spark builds per partition and merges.

Counters stop at two, which is all that a search for repeats asks: each cell is
a bit for "seen" and a bit for "seen again".  An estimate is never below the
true count (up to two), so nothing repeated is missed; with a sketch too small
for the corpus more hashes look repeated, which costs later work and changes no
result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

ROWS = 2
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
_SEGMENT = 1 << 16  # cells of one row that travel together


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (hashes * _SPREAD[row]) >> np.uint64(64 - bits)


def _partial(batches: Iterator, hashes_of: Callable, bits: int) -> Iterator[pd.DataFrame]:
    once = np.zeros((ROWS, 1 << bits), bool)
    twice = np.zeros((ROWS, 1 << bits), bool)
    for batch in batches:
        found = [h for row in batch.itertuples(index=False) for h in hashes_of(row[0])]
        if not found:
            continue
        hashes = np.concatenate(found)
        for row in range(ROWS):
            cells, counts = np.unique(_cells(hashes, row, bits), return_counts=True)
            twice[row, cells[once[row, cells] | (counts > 1)]] = True
            once[row, cells] = True
    step = min(_SEGMENT, 1 << bits)
    for row in range(ROWS):
        for at in range(0, 1 << bits, step):
            if once[row, at : at + step].any():
                yield pd.DataFrame({
                    "cell": [(row << bits) + at],
                    "once": [np.packbits(once[row, at : at + step]).tobytes()],
                    "twice": [np.packbits(twice[row, at : at + step]).tobytes()],
                })


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the segments of equal cells, which arrive one after the other."""
    cell, once, twice = None, None, None
    for batch in batches:
        for c, o, t in batch.itertuples(index=False):
            o, t = np.frombuffer(o, np.uint8), np.frombuffer(t, np.uint8)
            if c != cell:
                if cell is not None:
                    yield pd.DataFrame({"cell": [cell], "twice": [twice.tobytes()]})
                cell, once, twice = c, o, t
            else:
                once, twice = once | o, twice | t | (once & o)
    if cell is not None:
        yield pd.DataFrame({"cell": [cell], "twice": [twice.tobytes()]})


def repeated_cells(texts: DataFrame, hashes_of: Callable, bits: int) -> np.ndarray:
    """Cells counted twice or more over all rows of the one-column frame ``texts``.

    ``hashes_of`` gives the hash arrays of one value.  The result is a packed
    bit array of ``ROWS * 2**bits`` bits whatever the corpus holds (8 MB for 25
    bits), so it may be sent to every task.
    """
    partial = texts.mapInPandas(lambda it: _partial(it, hashes_of, bits), "cell long, once binary, twice binary")
    merged = (
        partial.repartition("cell").sortWithinPartitions("cell")
        .mapInPandas(_merged, "cell long, twice binary")
    )
    cells = np.zeros(ROWS << bits >> 3, np.uint8)
    for row in merged.collect():
        part = np.frombuffer(row["twice"], np.uint8)
        cells[row["cell"] >> 3 : (row["cell"] >> 3) + len(part)] = part
    return cells


def maybe_repeated(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash counted at least twice, and for some that were not."""
    bits = (len(cells) * 8 // ROWS).bit_length() - 1
    out = np.ones(len(hashes), bool)
    for row in range(ROWS):
        at = _cells(hashes, row, bits) + np.uint64(row << bits)
        out &= (cells[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return out
