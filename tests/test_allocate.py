"""Allocated variant ids and surrogate keys against one plain window per poll."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpers import as_counter, assert_same, rows_of
from marquee.operators import dedup
from marquee.operators.dedup import ID_OFFSET
from marquee.plans import jobs


def allocate_ids_by_windows(labelled: DataFrame, id_less: DataFrame, offset: int = ID_OFFSET) -> DataFrame:
    """The same ids by sorting each whole poll, which only small polls allow."""
    reserved = (
        labelled.select("poll_id", F.col("id").alias("value"))
        .unionByName(id_less.select("poll_id", F.lit(0).cast("bigint").alias("value")))
        .distinct()
    )
    variants = labelled.filter(F.col("outcome") == "variant").select(
        "poll_id", "id", "occ", (F.col("id") + F.lit(offset)).alias("home")
    )
    lowest = variants.groupBy("poll_id").agg(F.min("home").alias("lowest_home"))
    reserved = reserved.join(lowest, "poll_id").filter(F.col("value") >= F.col("lowest_home")).select(
        "poll_id", "value"
    )

    # free_i: rank of each home among unreserved integers (relative to the dropped prefix).
    events = variants.select(
        "poll_id", F.col("home").alias("value"), F.lit(1).alias("kind"), "id", "occ"
    ).unionByName(
        reserved.select("poll_id", "value", F.lit(0).alias("kind"),
                        F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("int").alias("occ"))
    )
    # At an equal value a variant sorts first, so only strictly smaller reserved ids count.
    by_value = Window.partitionBy("poll_id").orderBy(F.col("value"), F.col("kind").desc(), "id", "occ").rowsBetween(
        Window.unboundedPreceding, 0
    )
    counted = events.withColumn("reserved_below", F.sum(1 - F.col("kind")).over(by_value))
    ranked = counted.filter(F.col("kind") == 1).select(
        "poll_id", "id", "occ", "value", (F.col("value") - F.col("reserved_below")).alias("free")
    )
    by_variant = Window.partitionBy("poll_id").orderBy("id", "occ")
    slots = ranked.withColumn("i", F.row_number().over(by_variant)).withColumn(
        "slot",
        F.col("i") + F.max(F.col("free") - F.col("i")).over(by_variant.rowsBetween(Window.unboundedPreceding, 0)),
    )

    # new_i: map the slot back to an integer by counting reserved ids whose rank is at most the slot.
    by_reserved = Window.partitionBy("poll_id").orderBy("value")
    reserved_ranked = reserved.withColumn("k", F.row_number().over(by_reserved)).select(
        "poll_id",
        (F.col("value") - F.col("k") + 1).alias("key"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("int").alias("occ"),
        F.lit(None).cast("bigint").alias("value"), F.lit(None).cast("bigint").alias("slot"),
    )
    slot_events = slots.select(
        "poll_id", F.col("slot").alias("key"), F.lit(1).alias("kind"), "id", "occ", "value", "slot"
    ).unionByName(reserved_ranked)
    by_key = Window.partitionBy("poll_id").orderBy("key", "kind", "id", "occ").rowsBetween(
        Window.unboundedPreceding, 0
    )
    mapped = slot_events.withColumn("reserved_upto", F.sum(1 - F.col("kind")).over(by_key)).filter(
        F.col("kind") == 1
    )
    new_id = F.col("slot") + F.col("reserved_upto")
    return mapped.select(
        "poll_id", "id", "occ",
        new_id.cast("bigint").alias("new_id"),
        (new_id > F.col("value")).alias("probed"),
    )


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_ids_match_windows(spark, data_root, sample):
    load = jobs.poll_load(spark, f"{data_root}/{sample}")
    by_windows = rows_of(allocate_ids_by_windows(load.labelled, load.id_less))
    assert_same(rows_of(dedup.allocate_ids(load.labelled, load.id_less, chunk=2, value_block=8)), by_windows, sample)
    assert_same(rows_of(dedup.allocate_ids(load.labelled, load.id_less)), by_windows, f"{sample} default blocks")


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_key_offsets_match_windows(spark, data_root, sample):
    load = jobs.poll_load(spark, f"{data_root}/{sample}")
    order = Window.partitionBy("poll_id").orderBy("base_page", "base_pos", "occ").rowsBetween(Window.unboundedPreceding, -1)
    expected = load.stored.select(
        "poll_id", "id", *[F.coalesce(F.sum(f"{c}_rows").over(order), F.lit(0)).alias(f"{c}_rows_offset") for c in ("cast", "crew")]
    )
    assert_same(rows_of(load.key_offsets.select(*expected.columns)), rows_of(expected), sample)


def test_hot_id_among_reserved_ids(spark):
    """Made-up polls: long repeats whose ids run into listed ones, alone and in rows, and into each other."""
    listed = [(1, 5, occ, "variant" if occ else "base") for occ in range(40)]
    listed += [(1, 9, occ, "variant" if occ % 3 else "duplicate") for occ in range(1, 30)] + [(1, 9, 0, "base")]
    listed += [(1, id, 0, "base") for id in (103, 105, 107, 108, 109, 110, 120, 121, 144, 190, 1000)]
    listed += [(2, 5, 0, "base"), (2, 105, 0, "base"), (2, 5, 1, "variant"), (3, 5, 0, "base")]
    labelled = spark.createDataFrame(listed, "poll_id long, id long, occ int, outcome string")
    id_less = spark.createDataFrame([(1,)], "poll_id long")
    taken, expected = {poll: {id for p, id, _, _ in listed if p == poll} | {0} for poll in (1, 2, 3)}, []
    for poll, id, occ, outcome in sorted(listed):
        if outcome == "variant":
            new = id + 100
            while new in taken[poll]:
                new += 1
            taken[poll].add(new)
            expected.append((poll, id, occ, new, new > id + 100))
    for chunk, block in [(1, 1), (4, 8), (7, 512), (4096, 1 << 16)]:
        found = dedup.allocate_ids(labelled, id_less, offset=100, chunk=chunk, value_block=block)
        assert_same(rows_of(found), as_counter(expected), f"{chunk} {block}")
    assert dedup.allocate_ids(labelled.limit(0), id_less).count() == 0
