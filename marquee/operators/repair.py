"""Loading polls whose credits fetches partly failed.

A failed fetch counts as "no credits", so a passing error loses a film's cast
and crew and can turn a plain repeat into a variant.  Here the film's nearest
good response stands in, and the load goes on from there as usual.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import dedup
from marquee.operators.snapshot import PollLoad


def nearest_responses(occurrences: DataFrame, good: DataFrame, polls: DataFrame) -> DataFrame:
    """For each (poll_id, id) listed, the good response that stands in for a failed one.

    ``good`` has poll_id, movie_id and occ of the good responses, ``polls``
    poll_id and polled_at.  The same poll comes first, then the nearest
    earlier poll, then the nearest later one; within a poll the lowest occ.
    Columns: poll_id, id, stand_in (poll_id, occ), NULL if the film has none.
    """
    first = good.groupBy("poll_id", F.col("movie_id").alias("id")).agg(F.min("occ").alias("first_occ"))
    listed = occurrences.select("poll_id", "id").distinct().withColumn("listed", F.lit(True))
    found = F.when(F.col("first_occ").isNotNull(), F.struct("poll_id", F.col("first_occ").alias("occ")))
    places = listed.join(first, ["poll_id", "id"], "full").join(polls, "poll_id").withColumn("found", found)
    # One narrow row for each poll that lists a film.
    order = Window.partitionBy("id").orderBy("polled_at", "poll_id")
    earlier = F.last("found", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = F.first("found", ignorenulls=True).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return places.withColumn("stand_in", F.coalesce(earlier, later)).filter("listed").select("poll_id", "id", "stand_in")


class RepairedLoad(PollLoad):
    """A load in which failed credits fetches use the film's nearest good response."""

    @cached_property
    def enriched(self) -> DataFrame:
        listed = self.elements.filter(F.col("id").isNotNull())
        polls = self.listing_pages.groupBy("poll_id").agg(F.min("polled_at").alias("polled_at"))
        good = self._keep(self.credits.filter("fetch_ok"), "credits")
        own = good.select("poll_id", F.col("movie_id").alias("id"), "occ", F.lit(True).alias("own_ok"))
        stand_ins = nearest_responses(listed, good.select("poll_id", "movie_id", "occ"), polls)
        source = F.when(F.col("own_ok"), F.struct("poll_id", "occ")).otherwise(F.col("stand_in"))
        sourced = listed.join(own, ["poll_id", "id", "occ"], "left").join(stand_ins, ["poll_id", "id"], "left").select(
            *listed.columns, source["poll_id"].alias("source_poll_id"), source["occ"].alias("source_occ")
        )
        used = good.select(
            F.col("poll_id").alias("source_poll_id"), F.col("movie_id").alias("id"), F.col("occ").alias("source_occ"),
            "fetch_ok", F.col("cast").alias("cast_members"), F.col("crew").alias("crew_members"), "cast_refused", "crew_refused",
        )
        joined = sourced.join(used, ["source_poll_id", "id", "source_occ"], "left")
        empty = {c: F.array().cast(used.schema[c].dataType) for c in ("cast_members", "crew_members")}
        return joined.select(
            *listed.columns, "source_poll_id", "source_occ",
            *[F.coalesce(c, empty[c]).alias(c) for c in empty],
            *[F.coalesce(c, F.lit(False)).alias(c) for c in ("fetch_ok", "cast_refused", "crew_refused")],
        )

    @cached_property
    def repaired(self) -> DataFrame:
        """Each listed occurrence with the response it uses and its outcome."""
        return self.labelled.select("poll_id", "id", "occ", "source_poll_id", "source_occ", "outcome")
