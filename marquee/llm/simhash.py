"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into blocks.  Two fingerprints that differ in at most k
bits agree in all but k blocks, so they meet under at least one choice of the
remaining ones; only fingerprints that meet are compared.  Equal fingerprints
are one entry from the start, and inside a meeting place an entry that already
hangs on another is not compared again, so crowds of near copies cost little
more than their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Fingerprints compared in one go; a larger meeting place is split into tiles of twice this size.
TILE = 50_000
_SLICE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the text's shingle hashes; 0 for no words."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for first in range(0, last, _SLICE):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED)
             for i in range(first, min(last, first + _SLICE))), np.uint64,
        )
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, text_key, fingerprint) for each row; null text has no words."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(found, pa.int64())],
                ["id", "text_key", "fingerprint"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(each, f"id {id_type}, text_key long, fingerprint long")


def near_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all values within reach of each other in steps of at most ``max_bits`` bits."""
    links, waiting = [], values
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            near = np.bitwise_count(waiting ^ one) <= max_bits
            found = waiting[near]
            links.extend((one, other) for other in found)
            reached.extend(found)
            waiting = waiting[~near]
    return links


def _meeting_keys(max_bits: int, blocks: int) -> list[int]:
    """Masks that keep every choice of ``blocks - max_bits`` blocks of a fingerprint."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int | None = None, tile: int = TILE) -> DataFrame:
    """(a, b) pairs that connect all fingerprints linked at ``max_bits`` or fewer differing bits.

    ``distinct`` has one column ``fingerprint`` without repeats.  More
    ``blocks`` make longer keys, hence smaller meeting places, and more rows.
    """
    masks = _meeting_keys(max_bits, blocks or 2 * max(max_bits, 1))
    keyed = distinct.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "key")
    )
    met = keyed.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = keyed.join(met, ["choice", "key"])
    parts = F.ceil(F.col("size") / F.lit(tile)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    tiled = members.select("choice", "key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    place = ["choice", "key", "low", "high"]
    tiled = tiled.select("choice", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in place])
            values = batch.column("fingerprint").to_numpy()
            bounds = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1, len(values)]
            links = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                if last is not None and last != tuple(keys[:, a]):
                    links.extend(near_links(np.concatenate(held), max_bits))
                    held = []
                held.append(values[a:b])
                last = tuple(keys[:, a])
            yield _pairs(links)
        if held:
            yield _pairs(near_links(np.concatenate(held), max_bits))

    ordered = tiled.repartition(*place).sortWithinPartitions(*place)
    return ordered.mapInArrow(link, "a long, b long")


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near copies each document belongs to.

    Returns one row per row of ``docs``: (id, text_key, fingerprint,
    component_id, kept).  Groups are all documents reachable in steps of at
    most ``max_bits`` differing bits; ``component_id`` is the smallest id in
    the group and ``kept`` marks that row (with equal ids, the one of smaller
    text hash; exact repeats of it are marked too).  Documents without words
    have fingerprint 0 and are linked like others.  Null ids sort first for
    ``kept`` and are passed over for ``component_id``.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    each = materialize(rows.groupBy("fingerprint").agg(
        F.min("id").alias("least_id"), F.min(F.struct("id", "text_key")).alias("keeper")
    ))
    linked = connected_components(fingerprint_links(each.select("fingerprint"), max_bits))
    linked = linked.select(F.col("node").alias("fingerprint"), "component")
    labelled = each.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"), F.min("keeper").alias("keeper"))
    known = labelled.select("fingerprint", "component").join(groups, "component").drop("component")
    return rows.join(known, "fingerprint").select(
        "id", "text_key", "fingerprint", "component_id", F.struct("id", "text_key").eqNullSafe(F.col("keeper")).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns kept.

    A row that is repeated with the same id and text stays once.
    """
    kept = near_duplicates(docs, id_col, text_col, shingle_words, max_bits).filter("kept")
    keys = [F.xxhash64("id", "text_key").alias("_row_key"), F.xxhash64("text_key", "id", F.lit(1)).alias("_row_check")]
    keyed = docs.withColumns({"_row_key": F.xxhash64(id_col, F.xxhash64(text_col)),
                              "_row_check": F.xxhash64(F.xxhash64(text_col), id_col, F.lit(1))})
    names = ["_row_key", "_row_check"]
    return keyed.join(kept.select(*keys).distinct(), names, "left_semi").dropDuplicates(names).drop(*names)
