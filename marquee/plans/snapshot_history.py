"""The whole history of the stored snapshots, kept compactly.

A film's title, release date, cast and crew rarely change from one poll to the
next.  ``movies`` has one row for each unbroken run of polls with the same
version; ``cast_lists`` and ``crew_lists`` hold each distinct credit list once;
``figures`` has what differs in every poll, a narrow row per poll and film.
Together they give back the movies, cast and crew of any poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import credits as cr
from marquee.operators.prefix import ranked
from marquee.operators.snapshot import MOVIE_COLUMNS, PollLoad
from marquee.plans.publish import PUBLISH_KEEP, dataset_root
from marquee.session import materialize
from marquee.sources import tables
from marquee.sources.landed import Catalog

MEMBER_VALUES = {"cast": cr.stored_cast_values, "crew": cr.stored_crew_values}
VERSION = ["title", "release_date", "cast_list", "crew_list"]


def _stored_list(kind: str) -> Column:
    return F.transform(f"{kind}_members", MEMBER_VALUES[kind])


def _list_key(kind: str) -> Column:
    """Digest of the credits stored of a list; NULL where none are."""
    return F.when(F.col(f"{kind}_rows") > 0, F.sha2(F.to_json(_stored_list(kind)), 256)).alias(f"{kind}_list")


def with_first_polls(rows: DataFrame) -> DataFrame:
    """Add ``first_poll_id``, where the row's run of consecutive polls with one version begins.

    ``rows`` has one row per film and poll, with the poll's number ``seq``.
    """
    polls = Window.partitionBy("id").orderBy("seq")
    version = F.struct(*VERSION)
    goes_on = (F.lag("seq").over(polls) == F.col("seq") - 1) & F.lag(version).over(polls).eqNullSafe(version)
    begins = rows.withColumn("begins", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("poll_id")))
    so_far = polls.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return begins.withColumn("first_poll_id", F.last("begins", ignorenulls=True).over(so_far)).drop("begins")


def history_tables(load: PollLoad) -> dict[str, DataFrame]:
    """The four tables, from the load of every poll."""
    polls = load.listing_pages.groupBy("poll_id").agg(F.min("polled_at").alias("polled_at"))
    numbers = ranked(polls, [], [F.asc("polled_at"), F.asc("poll_id")], "seq").select("poll_id", "seq")
    keys = load.signed.select("poll_id", F.col("id").alias("listed_id"), "occ", _list_key("cast"), _list_key("crew"))
    rows = (
        load.stored.select("poll_id", *MOVIE_COLUMNS)
        .join(load.key_offsets, ["poll_id", "id"]).join(keys, ["poll_id", "listed_id", "occ"], "left").join(numbers, "poll_id")
    )
    rows = materialize(with_first_polls(rows))
    movies = rows.groupBy("id", "first_poll_id", *VERSION, "cast_rows", "crew_rows").agg(
        F.max_by("poll_id", "seq").alias("last_poll_id"), F.count(F.lit(1)).alias("polls")
    )
    figures = rows.select(
        "poll_id", "id", "first_poll_id", "popularity", "vote_average", "vote_count",
        F.col("cast_rows_offset").alias("cast_offset"), F.col("crew_rows_offset").alias("crew_offset"),
    )
    # In the order of polls, so that reading one poll skips the others.
    out = {"movies": movies, "figures": figures.repartitionByRange("poll_id", "id").sortWithinPartitions("poll_id", "id")}
    # Chosen by occurrence, not by list: copies of a very common list are then dropped before they are dealt.
    stored = load.stored.select("poll_id", F.col("listed_id").alias("id"), "occ")
    lists = load.signed.join(stored, ["poll_id", "id", "occ"], "left_semi")
    for kind in MEMBER_VALUES:
        contents = lists.filter(F.col(f"{kind}_rows") > 0).select(_list_key(kind), _stored_list(kind).alias("members"))
        out[f"{kind}_lists"] = contents.dropDuplicates([f"{kind}_list"])
    return out


def check_history(frames: dict[str, DataFrame]) -> None:
    """Raise if a poll's film is in no run, or a version's credits are in no list."""
    listed = frames["movies"].agg(F.coalesce(F.sum("polls"), F.lit(0))).first()[0]
    if listed != frames["figures"].count():
        raise ValueError("runs and figures differ in their number of rows")
    for kind in MEMBER_VALUES:
        lost = frames["movies"].filter(f"{kind}_rows > 0").join(frames[f"{kind}_lists"], f"{kind}_list", "left_anti")
        if lost.limit(1).count():
            raise ValueError(f"{kind} lists are missing")


def snapshot_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the history of every landed poll's snapshot and return its runs.

    Columns: id, first_poll_id, last_poll_id, polls, title, release_date,
    cast_rows, crew_rows.  A poll that did not store the film ends a run;
    popularity and votes never do.
    """
    cat = Catalog(spark, data_dir)
    root = root or dataset_root(spark, data_dir, "history")
    load = PollLoad(cat.listing_pages, cat.credit_responses, materialize=materialize, keep=PUBLISH_KEEP)
    written = tables.write_together(spark, history_tables(load), root, check_history)
    return written["movies"].select(
        "id", "first_poll_id", "last_poll_id", "polls", "title", "release_date",
        F.col("cast_rows").cast("bigint").alias("cast_rows"), F.col("crew_rows").cast("bigint").alias("crew_rows"),
    )


def read_poll(spark: SparkSession, root: str, poll_id: int) -> dict[str, DataFrame]:
    """Movies, cast and crew as the poll stored them, with the same keys."""
    figures = tables.read_together(spark, root, "figures").filter(F.col("poll_id") == poll_id)
    films = figures.join(tables.read_together(spark, root, "movies"), ["id", "first_poll_id"])
    out = {"movies": films.select(*MOVIE_COLUMNS)}
    for kind in MEMBER_VALUES:
        members = films.join(tables.read_together(spark, root, f"{kind}_lists"), f"{kind}_list").select(
            F.col("id").alias("movie_id"), f"{kind}_offset", F.posexplode("members").alias("place", "m")
        )
        out[kind] = members.select((F.col(f"{kind}_offset") + F.col("place") + 1).alias("id"), "movie_id", "m.*")
    return out
