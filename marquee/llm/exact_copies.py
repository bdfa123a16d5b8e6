"""Exact copies of documents, white space aside, with an immutable snapshot of what is known.

A snapshot holds one entry for each distinct text seen so far and, for each
range of digests, a static binary fuse filter.  New documents are grouped among
themselves; their digests are screened by the filters, and only those that pass
are looked up in the snapshot.  Texts that share a digest are compared byte by
byte before they count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import fuse_filter
from marquee.session import materialize

WHITE_SPACE = " \t\n\v\f\r"
FILTER_KEYS = 500_000


def without_white_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, lowercase hex."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts: ``entries`` (digest, keeper, size) and ``filters`` (bucket, filter) over ``buckets`` ranges."""

    entries: DataFrame
    filters: DataFrame
    buckets: int


def _filter_key(digest: Column) -> Column:
    return F.xxhash64(digest)


def build_snapshot(entries: DataFrame, filter_keys: int = FILTER_KEYS) -> Snapshot:
    """Freeze ``entries`` and build the filters of their digests, one task for each range."""
    entries = materialize(entries)
    buckets = max(1, -(-entries.count() // filter_keys))
    keys = entries.select(F.pmod(_filter_key("digest"), F.lit(buckets)).alias("bucket"), _filter_key("digest").alias("key"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        built = fuse_filter.build(rows["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "filter": [built]})

    filters = keys.groupBy("bucket").applyInPandas(build, "bucket long, filter binary")
    return Snapshot(entries, materialize(filters), buckets)


def screen(snapshot: Snapshot, incoming: DataFrame) -> DataFrame:
    """The rows of ``incoming`` whose digest may be in the snapshot; none that is in it goes missing."""
    keyed = incoming.select(
        F.pmod(_filter_key("digest"), F.lit(snapshot.buckets)).alias("bucket"), F.lit(None).cast("binary").alias("filter"),
        F.lit(1).alias("turn"), _filter_key("digest").alias("key"), "digest",
    )
    first = snapshot.filters.select("bucket", "filter", F.lit(0).alias("turn"), F.lit(0).cast("long").alias("key"), F.lit("").alias("digest"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, current = None, None
        for batch in batches:
            buckets, turns = batch.column("bucket").to_numpy(), batch.column("turn").to_numpy()
            keys, passed = batch.column("key").to_numpy().view(np.uint64), np.zeros(batch.num_rows, bool)
            bounds = np.r_[0, np.flatnonzero((buckets[1:] != buckets[:-1]) | (turns[1:] != turns[:-1])) + 1, len(buckets)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                if turns[a] == 0:
                    bucket, current = buckets[a], batch.column("filter")[int(a)].as_py()
                elif bucket == buckets[a]:
                    passed[a:b] = fuse_filter.may_contain(current, keys[a:b])
            yield pa.RecordBatch.from_arrays([batch.column("digest").filter(pa.array(passed))], ["digest"])

    ordered = keyed.unionByName(first).repartition("bucket").sortWithinPartitions("bucket", "turn")
    return incoming.join(ordered.mapInArrow(probe, "digest string"), "digest", "left_semi")


def add_delivery(snapshot: Snapshot, incoming: DataFrame) -> DataFrame:
    """Entries of the snapshot and of ``incoming`` together, one for each digest."""
    known = snapshot.entries
    found = screen(snapshot, incoming).select("digest", F.col("keeper").alias("new_keeper"), F.col("size").alias("new_size"))
    met = materialize(
        known.join(found, "digest")
        .select("digest", F.least("keeper", "new_keeper").alias("keeper"), (F.col("size") + F.col("new_size")).alias("size"))
    )
    alone = known.unionByName(incoming).join(met.select("digest"), "digest", "left_anti")
    return met.unionByName(alone)


def _grouped(rows: DataFrame, *keys: str) -> DataFrame:
    """One entry for each text: the row with the most characters, then the smallest id, and the number of rows."""
    keeper = F.min(F.struct((-F.col("chars")).alias("shortness"), F.col("id").isNull().alias("no_id"), "id"))
    return rows.groupBy(*keys).agg(keeper.alias("keeper"), F.count(F.lit(1)).alias("size"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256_digest,
                 filter_keys: int = FILTER_KEYS) -> DataFrame:
    """The group of equal texts each document belongs to.

    The table is taken in two deliveries, split by a hash of the id: the first
    becomes the snapshot, the second is screened against it.  Returns one row
    per row of ``docs``: (id, keep_id, group_size, kept, digest).  Texts are
    equal when they are identical without ASCII white space; null counts as
    empty.  The longest original stays, then the smallest id; a row without id
    stays only if no equally long row has one.  Rows that repeat an id are
    marked alike.
    """
    text = without_white_space(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), F.char_length(F.coalesce(text_col, F.lit(""))).alias("chars"),
                        digest(text).alias("digest"), text.alias("content"))
    rows = materialize(texts.select("id", "chars", "digest"))
    late = F.pmod(F.xxhash64("id"), F.lit(2)) == 1
    snapshot = build_snapshot(_grouped(rows.filter(~late), "digest"), filter_keys)
    entries = materialize(add_delivery(snapshot, _grouped(rows.filter(late), "digest")))

    # Byte check: a digest that several rows share must stand for one text only.
    shared = texts.join(entries.filter("size > 1").select("digest"), "digest", "left_semi")
    contents = materialize(shared.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("size")).groupBy("digest").agg(
        F.count(F.lit(1)).alias("contents")
    ).filter("contents > 1").select("digest"))
    same = rows.join(entries.join(contents, "digest", "left_anti"), "digest").select("id", "chars", "digest", "keeper", "size")
    clashing = texts.join(contents, "digest", "left_semi")
    apart = clashing.join(_grouped(clashing, "digest", "content"), ["digest", "content"]).select(*same.columns)
    return same.unionByName(apart).select(
        "id", F.col("keeper.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("id").eqNullSafe(F.col("keeper.id")) & (F.col("chars") == -F.col("keeper.shortness"))).alias("kept"), "digest",
    )
