"""Weekly popularity charts from the polls of each week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.prefix import ranked
from marquee.session import materialize


def week_start(at: Column) -> Column:
    """The Monday, in UTC, of the week that holds the timestamp."""
    day = F.floor(F.unix_seconds(at) / 86400)
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))  # day 0 is a Thursday


def weekly_chart(firsts: DataFrame) -> DataFrame:
    """Each week's films by the highest popularity they were listed with.

    ``firsts`` has one row per poll and film (first occurrences).  Every film
    with a popularity is ranked; ties go to the smaller id.  previous_rank is
    NULL unless the film was charted in the calendar week directly before;
    best_rank and weeks look back only, so later polls change no earlier week.
    """
    best = firsts.filter(F.col("popularity").isNotNull()).groupBy(week_start(F.col("polled_at")).alias("week_start"), "id").agg(
        F.max("popularity").alias("popularity")
    )
    placed = materialize(ranked(best, ["week_start"], [F.desc("popularity"), F.asc("id")]))
    weeks = Window.partitionBy("id").orderBy("week_start")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return placed.select(
        "week_start", "id", "popularity", F.col("rank").cast("int").alias("rank"),
        F.when(follows, F.lag("rank").over(weeks)).cast("int").alias("previous_rank"),
        F.min("rank").over(so_far).cast("int").alias("best_rank"),
        F.count(F.lit(1)).over(so_far).alias("weeks"),
    )
