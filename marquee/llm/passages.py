"""Remove passages that an earlier document already has, to the word.

A window is fifty consecutive words.  A word goes if some window over it also
starts in a document with a smaller id; windows are judged on the corpus as it
came.  A count-min sketch, merged over all partitions, overestimates how often
each window's anchor occurs; only windows estimated repeated are grouped
exactly, so none is lost.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.repeats import TEXT_KEY, Unit, contested, each_window, keyed_texts, repeated_runs, without_spans
from marquee.session import materialize

WINDOW_WORDS = 50
GRAM_WORDS = 16
_KNOWN_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word; words are separated by ASCII white space only."""
    words = text.split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def _window_hashes(text: bytes, windows: np.ndarray, start: int, first: int, count: int) -> bytes:
    return windows[start : start + count].tobytes()


def _window_payload(payloads: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(payloads), np.uint64)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS, sketch_bits: int = 25) -> DataFrame:
    """Each document's words without passages that a document of smaller id has.

    Returns one row per row of ``docs``: (id, kept binary, n_units, n_removed,
    n_spans), ``kept`` being the remaining words joined by one space in UTF-8.
    Null or empty text has no words.  Rows of equal id never remove each
    other's words; a row without id keeps all its words and removes none.
    Other columns of ``docs`` are not read.
    """
    texts = keyed_texts(docs, id_col, text_col)
    unit = Unit(word_hashes, window, min(GRAM_WORDS, window))
    runs = repeated_runs(texts, unit, _window_hashes, sketch_bits)
    groups = materialize(runs.groupBy("anchor", "digest").agg(F.min("id").alias("first_id")))
    whole = (
        runs.select(*TEXT_KEY, "start", "n", "anchor", "digest").join(groups, ["anchor", "digest"])
        .filter("id > first_id").select(*TEXT_KEY, "start", "n")
    )
    # The first document with some content may still have parts of it from an earlier one.
    open_runs = runs.join(contested(groups), ["anchor", "digest"]).filter("id = first_id")
    windows = materialize(each_window(open_runs, _window_payload), compression="zstd")
    firsts = windows.groupBy("anchor", "window").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    parts = (
        windows.join(firsts.filter("first_id < last_id").drop("last_id"), ["anchor", "window"])
        .filter("id > first_id").select(*TEXT_KEY, "start", F.lit(1).cast("long").alias("n"))
    )
    return without_spans(texts, whole.unionByName(parts), bytes.split, b" ", window)
