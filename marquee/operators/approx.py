"""Approximate summaries that stay cheap at any scale.

Each uses a mergeable sketch that Spark combines map-side: HyperLogLog++ for
distinct counts, a quantile summary for percentiles and a frequent-items
summary for heavy hitters.  Nothing here sorts or groups the full input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import person_name

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def distinct_people_approx(cast: DataFrame, crew: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct trimmed non-blank names across cast and crew."""
    names = cast.select(person_name(F.col("name")).alias("name")).unionByName(
        crew.select(person_name(F.col("name")).alias("name"))
    )
    return names.agg(F.approx_count_distinct("name", rsd).cast("double").alias("people_estimate"))


def popularity_quantiles_approx(movies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Popularity values at fixed quantiles, with rank error at most n / accuracy."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    row = movies.filter(F.col("popularity").isNotNull()).agg(
        F.percentile_approx("popularity", qs, accuracy).alias("values")
    )
    pairs = F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))
    return row.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("double").alias("value")
    ).filter(F.col("value").isNotNull())


def frequent_names_approx(cast: DataFrame, limit: int = 20, support: float = 0.005) -> DataFrame:
    """The most credited performers, from a frequent-items summary.

    A one-pass frequent-items summary (``DataFrame.stat.freqItems``) returns
    every name above ``support`` of the rows, plus possibly a few false
    positives; at most 1 / support candidates exist, so only that bounded list
    reaches the driver.  The candidates' credits are then counted in a second
    pass restricted to them by a broadcast semi join, and names below
    ``support`` are dropped.
    """
    names = cast.select(person_name(F.col("name")).alias("name")).filter(F.col("name").isNotNull())
    spark = cast.sparkSession
    found = names.stat.freqItems(["name"], support).collect()[0][0]
    candidates = spark.createDataFrame([(n,) for n in found], "name string")
    total = names.agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(0))
    counted = names.join(F.broadcast(candidates), "name", "left_semi").groupBy("name").agg(
        F.count(F.lit(1)).alias("credits_estimate")
    ).withColumn("_k", F.lit(0))
    kept = counted.join(F.broadcast(total), "_k").filter(
        F.col("credits_estimate") >= F.lit(support) * F.col("n")
    )
    return kept.orderBy(F.col("credits_estimate").desc(), F.col("name")).limit(limit).select(
        "name", F.col("credits_estimate").cast("bigint")
    )
