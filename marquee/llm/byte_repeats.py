"""Remove long byte strings that occur anywhere else in the corpus.

Every 200-byte string that starts at a second place, in the same text or
another one, is cut out at both.  Candidate stretches are dealt over tasks by
the anchor that equal strings share; each task builds a run-length index of the
stretches around its anchors and reads off, for each place, how far it matches
another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.repeats import TEXT_KEY, Unit, contested, each_window, keyed_texts, repeated_runs, texts_with, without_spans
from marquee.llm.run_index import RunLengthIndex
from marquee.llm.spans import span_hashes
from marquee.session import materialize

MATCH_BYTES = 200
GRAM_BYTES = 32
INDEX_BYTES = 1 << 20
# An anchor with more different surroundings than this is spread over many tasks instead of one index.
INDEX_VARIANTS = 2000

_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_values(text: bytes) -> np.ndarray:
    return _BYTE_VALUES[np.frombuffer(text, np.uint8)]


def _repeated_starts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of starts whose next ``length`` bytes occur in other content around the same anchor."""
    held, size = [], 0

    def spans() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        index = RunLengthIndex(rows.column("payload").to_pylist())
        long_enough = np.r_[False, index.matching_statistics() >= length, False]
        edges = np.flatnonzero(long_enough[1:] != long_enough[:-1])
        begins, stops = edges[::2], edges[1::2]
        row = np.searchsorted(index.ends, begins)
        start = rows.column("start").to_numpy()[row] + begins - index.starts[row]
        return pa.RecordBatch.from_arrays(
            [rows.column("id").take(pa.array(row)), rows.column("text_key").take(pa.array(row)),
             pa.array(start), pa.array(stops - begins)],
            ["id", "text_key", "start", "n"],
        )

    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        bounds = np.r_[0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            same = held and held[-1].column("anchor")[-1].as_py() == anchors[a]
            if held and not same and size >= INDEX_BYTES:
                yield spans()
                held, size = [], 0
            part = batch.slice(a, b - a)
            held.append(part)
            size += part.column("payload").nbytes
    if held:
        yield spans()


def _with_content(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The runs (id, text_key, start, n, anchor) with ``payload``, the bytes that their windows cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found")
            at = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
            start, n, anchor = (found.flatten().field(c) for c in ("start", "n", "anchor"))
            texts = batch.column("text").to_pylist()
            payloads = [texts[row][s : s + count - 1 + length] for row, s, count in zip(at.tolist(), start.to_pylist(), n.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(at)) for c in TEXT_KEY), start, n, anchor, pa.array(payloads, pa.binary())],
                [*TEXT_KEY, "start", "n", "anchor", "payload"],
            )

    id_type = texts.schema["id"].dataType.simpleString()
    joined = texts_with(texts, runs.select(*TEXT_KEY, "start", "n", "anchor"), "inner")
    return joined.mapInArrow(cut, f"id {id_type}, text_key long, start long, n long, anchor long, payload binary")


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = MATCH_BYTES, sketch_bits: int = 25) -> DataFrame:
    """Each text's UTF-8 bytes without those that a string of ``length`` bytes occurring elsewhere covers.

    Returns one row per row of ``docs``: (id, kept binary, n_units, n_removed,
    n_spans).  Null text counts as empty; texts under ``length`` bytes stay
    whole.  Rows that repeat a whole row count as other places, so both lose
    the text they share.  Ids only label rows: null or equal ones change
    nothing.  Other columns of ``docs`` are not read.
    """
    texts = keyed_texts(docs, id_col, text_col)
    unit = Unit(byte_values, length, min(GRAM_BYTES, length))
    runs = repeated_runs(texts, unit, sketch_bits=sketch_bits)
    groups = materialize(
        runs.groupBy("anchor", "digest").agg(
            F.count(F.lit(1)).alias("times"), F.min(F.struct(*TEXT_KEY, "start", "n")).alias("sample")
        )
    )
    whole = (
        runs.select(*TEXT_KEY, "start", "n", "anchor", "digest")
        .join(groups.filter("times > 1").select("anchor", "digest"), ["anchor", "digest"]).select(*TEXT_KEY, "start", "n")
    )
    # Only one run of each content is compared with others, and only these fetch their bytes.
    samples = materialize(contested(groups).select("sample.*", "anchor", "variants"))
    id_type = texts.schema["id"].dataType.simpleString()
    indexed = (
        _with_content(texts, samples.filter(F.col("variants") <= INDEX_VARIANTS), length).select("anchor", *TEXT_KEY, "start", "payload")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(lambda it: _repeated_starts(it, length), f"id {id_type}, text_key long, start long, n long")
    )
    windows = each_window(
        _with_content(texts, samples.filter(F.col("variants") > INDEX_VARIANTS), length),
        lambda payloads: np.concatenate([span_hashes(byte_values(p), length) for p in payloads]),
    )
    again = windows.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    spread = windows.join(again, ["anchor", "window"]).select(*TEXT_KEY, "start", F.lit(1).cast("long").alias("n"))
    return without_spans(texts, whole.unionByName(indexed).unionByName(spread), bytes, b"", length)
