"""Find runs of windows that occur more than once in a corpus.

Shared by the removal of repeated passages (words) and of repeated byte
strings.  The corpus is read twice: once for a count-min sketch of every
window's anchor, once to write down only the runs whose anchor the sketch
counts twice.  Runs of equal content are then grouped exactly; what is left to
compare window by window are different runs around one anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.sketch import maybe_repeated, repeated_cells
from marquee.llm.spans import anchored_runs, run_digests, span_hashes
from marquee.session import materialize

SKETCH_BITS = 25
TEXT_KEY = ["id", "text_key"]


@dataclass(frozen=True)
class Unit:
    """What a window is made of: ``hashes`` gives one 64-bit value for each unit of a text."""

    hashes: Callable[[bytes], np.ndarray]
    window: int
    gram: int


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, text): null text counts as empty; text_key tells rows of one id apart."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))


def _anchors(text: bytes, unit: Unit) -> Iterator[np.ndarray]:
    for _, _, _, _, anchors, _ in anchored_runs(unit.hashes(text), unit.window, unit.gram):
        yield anchors


def _runs(batches: Iterator[pa.RecordBatch], unit: Unit, cells: np.ndarray, payload: Callable | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, columns, payloads = [], [[], [], [], []], []
        for row, text in enumerate(batch.column("text")):
            text = text.as_py()
            for first, part, starts, counts, anchors, places in anchored_runs(unit.hashes(text), unit.window, unit.gram):
                keep = np.flatnonzero(maybe_repeated(cells, anchors))
                if len(keep):
                    windows = span_hashes(part, unit.window)
                    starts, counts = starts[keep], counts[keep]
                    digests = run_digests(windows, starts, counts, places[keep])
                    if payload:
                        payloads.extend(payload(text, windows, s, first, n) for s, n in zip(starts.tolist(), counts.tolist()))
                    rows.append(np.full(len(keep), row))
                    for column, values in zip(columns, (starts + first, counts, anchors[keep], digests)):
                        column.append(values)
        if rows:
            at = pa.array(np.concatenate(rows))
            start, count, anchor, digest = (np.concatenate(c).view(np.int64) for c in columns)
            found = {
                "id": batch.column("id").take(at), "text_key": batch.column("text_key").take(at), "start": pa.array(start),
                "n": pa.array(count), "anchor": pa.array(anchor), "digest": pa.array(digest),
            }
            if payload:
                found["payload"] = pa.array(payloads, pa.binary())
            yield pa.RecordBatch.from_pydict(found)


def repeated_runs(texts: DataFrame, unit: Unit, payload: Callable | None = None, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Every run of windows whose anchor may occur twice: (id, text_key, start, n, anchor, digest, payload).

    No repeated window is left out; some runs that occur once are included.
    ``payload(text, windows, start, first, count)`` gives what a run brings
    along: its first window is ``windows[start]``, at unit ``first + start``.
    Without it there is no such column.
    """
    cells = repeated_cells(texts.select("text"), lambda text: _anchors(text, unit), sketch_bits)
    shared = texts.sparkSession.sparkContext.broadcast(cells)
    id_type = texts.schema["id"].dataType.simpleString()
    runs = texts.mapInArrow(
        lambda it: _runs(it, unit, shared.value, payload),
        f"id {id_type}, text_key long, start long, n long, anchor long, digest long" + (", payload binary" if payload else ""),
    )
    return materialize(runs, compression="zstd")


def contested(groups: DataFrame) -> DataFrame:
    """Of the (anchor, digest) groups, those whose anchor has other content around it elsewhere."""
    several = groups.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).filter("variants > 1")
    return groups.join(several, "anchor")


def each_window(runs: DataFrame, hashes: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """One row for each window of the runs: (anchor, id, text_key, start, window).

    ``hashes`` turns the payloads of a batch into the hashes of all their windows, in order.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("n").to_numpy()
            at = np.repeat(np.arange(len(counts)), counts)
            within = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
            windows = hashes(batch.column("payload").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(at)) for c in ("anchor", "id", "text_key")]
                + [pa.array(batch.column("start").to_numpy()[at] + within), pa.array(windows.view(np.int64))],
                ["anchor", "id", "text_key", "start", "window"],
            )

    id_type = runs.schema["id"].dataType.simpleString()
    return runs.select("anchor", "id", "text_key", "start", "n", "payload").mapInArrow(
        spread, f"anchor long, id {id_type}, text_key long, start long, window long"
    )


def _cut(units: int, spans: list, window: int) -> np.ndarray:
    """True for each unit that no span of window starts covers."""
    edges = np.zeros(units + 1, np.int64)
    for span in spans:
        edges[span["start"]] += 1
        edges[span["start"] + span["n"] + window - 1] -= 1
    return np.cumsum(edges[:-1]) == 0


def texts_with(texts: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """(id, text_key, text, found): each text with the list of its ``rows``, joined as ``how`` says.

    ``found`` has the columns of ``rows`` other than id and text_key.  All
    joins of this kind in one plan deal the texts out alike, so Spark moves
    them once.
    """
    values = [c for c in rows.columns if c not in TEXT_KEY]
    per_text = rows.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct(*values)).alias("found"))
    per_text = per_text.select(F.col("id").alias("found_id"), F.col("text_key").alias("found_key"), "found")
    same = texts["id"].eqNullSafe(per_text["found_id"]) & (texts["text_key"] == per_text["found_key"])
    return texts.join(per_text, same, how).select(*TEXT_KEY, "text", "found")


def without_spans(texts: DataFrame, spans: DataFrame, split: Callable, glue: bytes, window: int) -> DataFrame:
    """Each text without the units that ``spans`` cover.

    ``split`` gives a text's units.  Returns (id, kept, n_units, n_removed,
    n_spans), one row for each row of ``texts``; n_spans counts the maximal
    removed stretches.
    """
    joined = texts_with(texts, spans, "left").select("id", "text", "found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, stretches = [], [], [], []
            for text, found in zip(batch.column("text"), batch.column("found")):
                units = split(text.as_py())
                keep = _cut(len(units), found.as_py() or [], window)
                kept.append(glue.join(_kept(units, keep)))
                sizes.append(len(units))
                removed.append(len(units) - int(keep.sum()))
                stretches.append(int(np.count_nonzero(np.diff(np.r_[True, keep].astype(np.int8)) == -1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(stretches, pa.int64())],
                ["id", "kept", "n_units", "n_removed", "n_spans"],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"id {id_type}, kept binary, n_units long, n_removed long, n_spans long")


def _kept(units, keep: np.ndarray) -> Iterator[bytes]:
    """Slices of bytes, or single words, that stay."""
    if keep.all():
        return iter([units] if isinstance(units, bytes) else units)
    if isinstance(units, bytes):
        edges = np.flatnonzero(np.diff(np.r_[False, keep, False].astype(np.int8)))
        return (units[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return (units[i] for i in np.flatnonzero(keep))
