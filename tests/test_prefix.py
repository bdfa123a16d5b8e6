"""Three-level running sums equal a plain running sum over each group."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same, rows_of
from marquee.operators.prefix import running, sums_before


@pytest.mark.parametrize("page_block,chunk", [(1, 1), (2, 3), (1024, 4096)])
def test_matches_plain_window(spark, page_block, chunk):
    rng = random.Random(7)
    rows = []
    for poll in (1, 2):
        for page in range(1, 9):
            for pos in range(rng.randint(0, 5)):
                for occ in range(rng.choice([1, 1, 2, 7])):
                    rows.append((poll, page, pos, occ, rng.randint(0, 9), rng.choice([None, 1, 4])))
    # A row with NULL keys sorts first, as in an ascending window.
    rows.append((2, None, None, 0, 3, 2))
    df = spark.createDataFrame(rows, "poll int, page int, pos int, occ int, a int, b int")
    got = sums_before(
        df, ["a", "b"], ["poll"], block=F.floor(F.col("page") / page_block),
        cell=[F.col("page"), F.col("pos"), F.floor(F.col("occ") / chunk)], row_order=["occ"],
    )
    w = Window.partitionBy("poll").orderBy("page", "pos", "occ").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("a_before", F.coalesce(F.sum("a").over(w), F.lit(0))).withColumn(
        "b_before", F.coalesce(F.sum("b").over(w), F.lit(0))
    )
    cols = ["poll", "page", "pos", "occ", "a", "b", "a_before", "b_before"]
    assert_same(rows_of(got.select(*cols)), rows_of(want.select(*cols)), f"{page_block}/{chunk}")


@pytest.mark.parametrize("block_size", [1, 3, 100])
def test_running_max_inclusive(spark, block_size):
    rng = random.Random(11)
    rows = [(g, k, rng.choice([None, rng.randint(-50, 50)])) for g in (1, 2) for k in range(40)]
    df = spark.createDataFrame(rows, "g int, k int, v int")
    got = running(df, ["v"], ["g"], block=F.floor(F.col("k") / block_size), cell=[F.col("k")],
                  row_order=["k"], how="max", inclusive=True, suffix="_max")
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("v_max", F.max("v").over(w))
    assert_same(rows_of(got.select("g", "k", "v", "v_max")), rows_of(want), f"block {block_size}")
