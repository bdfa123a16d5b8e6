"""Landing health and history across polls.

Polls are ordered by (polled_at, poll_id).  Per-id histories use windows
partitioned by id whose partitions hold at most one row per poll (first
occurrences are one per (poll, id)), so even the title listed in every poll
contributes one row per poll, never its raw occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.json import parse_object
from marquee.operators import listing
from marquee.sources.landed import CREDIT_KEY, PAGE_KEY

LATE_AFTER_MICROS = 3600 * 1_000_000


def _poll_starts(pages: DataFrame) -> DataFrame:
    return pages.groupBy("poll_id").agg(F.min("polled_at").alias("polled_at"))


def fetch_health(listing_pages: DataFrame, credit_responses: DataFrame) -> DataFrame:
    """Per poll: pages by outcome, credit fetches and failures, and missing credits."""
    classified = listing.classify_pages(listing_pages)
    pages = classified.groupBy("poll_id").agg(
        F.min("polled_at").alias("polled_at"),
        F.count(F.lit(1)).alias("pages"),
        *[F.count_if(F.col("outcome") == o).alias(f"{o}_pages") for o in listing.OUTCOMES],
    )
    ok = F.col("status") == 200
    # Bodies are judged before copies are dropped, so none of them is shuffled.
    fetched = credit_responses.select(
        "poll_id", "movie_id", "occ",
        F.coalesce(ok & parse_object(F.col("body")).isNotNull(), F.lit(False)).alias("fetch_ok"),
    ).dropDuplicates(CREDIT_KEY)
    requests = fetched.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("credit_requests"),
        F.count_if(~F.col("fetch_ok")).alias("credit_failures"),
    )
    listed = listing.listing_elements(listing_pages).filter(F.col("id").isNotNull()).select(
        "poll_id", F.col("id").alias("movie_id"), "occ"
    )
    missing = listed.join(fetched.select(*CREDIT_KEY), CREDIT_KEY, "left_anti").groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("missing_credits")
    )
    out = pages.join(requests, "poll_id", "left").join(missing, "poll_id", "left")
    counts = ["pages", "ok_pages", "no_response_pages", "http_error_pages", "bad_json_pages",
              "no_results_pages", "credit_requests", "credit_failures", "missing_credits"]
    return out.select("poll_id", "polled_at", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def _replays(df: DataFrame, key: list[str], name: str) -> DataFrame:
    # A digest stands for the whole row, so bodies stay where they are read.
    whole_row = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns]))
    per_key = df.select(*key, F.sha2(whole_row, 256).alias("digest")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        (F.min("digest") != F.max("digest")).alias("differ"),
    )
    return per_key.groupBy("poll_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if("differ").alias("conflicting"),
    ).select(
        F.lit(name).alias("table_name"), "poll_id",
        F.col("rows").cast("bigint"), F.col("distinct_keys").cast("bigint"),
        (F.col("rows") - F.col("distinct_keys")).cast("bigint").alias("replayed"),
        F.col("conflicting").cast("bigint"),
    )


def landing_replays(listing_pages: DataFrame, credit_responses: DataFrame) -> DataFrame:
    """Landed rows, distinct keys, replays and conflicting copies per table and poll."""
    return _replays(listing_pages, PAGE_KEY, "listing_pages").unionByName(
        _replays(credit_responses, CREDIT_KEY, "credit_responses")
    )


def _late(df: DataFrame, key: list[str], name: str) -> DataFrame:
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    rows = df.dropDuplicates(key).select("poll_id", "landed_at", delay.alias("delay"))
    return (
        rows.groupBy("poll_id")
        .agg(
            F.count_if(F.col("delay") > LATE_AFTER_MICROS).alias("late_rows"),
            F.max("delay").alias("max_delay"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("late_rows") > 0)
        .select(
            F.lit(name).alias("table_name"), "poll_id",
            F.col("late_rows").cast("bigint"),
            F.floor(F.col("max_delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"),
            "last_landed_at",
        )
    )


def late_landings(listing_pages: DataFrame, credit_responses: DataFrame) -> DataFrame:
    """Polls with responses that landed more than an hour after they were fetched."""
    return _late(listing_pages, PAGE_KEY, "listing_pages").unionByName(
        _late(credit_responses, CREDIT_KEY, "credit_responses")
    )


def listing_rank_history(elements: DataFrame) -> DataFrame:
    """Per listed id across polls: polls, occurrences, best position, first and last seen."""
    listed = elements.filter(F.col("id").isNotNull())
    return listed.groupBy("id").agg(
        F.count_distinct("poll_id").cast("bigint").alias("polls"),
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
        F.min(F.struct("page", "pos")).alias("best"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    ).select(
        "id", "polls", "occurrences", F.col("best.page").alias("best_page"),
        F.col("best.pos").alias("best_pos"), "first_polled_at", "last_polled_at",
    )


def popularity_changes(elements: DataFrame) -> DataFrame:
    """Each listed id's popularity per poll and the change since its previous poll."""
    firsts = listing.first_occurrence(elements).filter(F.col("popularity").isNotNull())
    w = Window.partitionBy("id").orderBy("polled_at", "poll_id")
    return firsts.select(
        "poll_id", "id", "polled_at", "popularity",
        F.lag("poll_id").over(w).alias("prev_poll_id"),
        F.lag("popularity").over(w).alias("prev_popularity"),
    ).withColumn("delta", F.col("popularity") - F.col("prev_popularity"))


STATE_FIELDS = ["title", "release_date", "popularity", "vote_average", "vote_count"]


def latest_movie_state(firsts: DataFrame) -> DataFrame:
    """One current row per id of ``firsts`` (first occurrences): its newest poll's values, nulls included.

    The newest row wins through max over (polled_at, poll_id, values), an
    aggregate with map-side combine, so landing order never matters.
    """
    latest = firsts.groupBy("id").agg(
        F.max(F.struct("polled_at", "poll_id", *STATE_FIELDS)).alias("s"),
        F.count(F.lit(1)).cast("bigint").alias("polls_seen"),
    )
    return latest.select(
        "id", F.col("s.poll_id").alias("poll_id"), F.col("s.polled_at").alias("polled_at"),
        *[F.col(f"s.{c}").alias(c) for c in STATE_FIELDS], "polls_seen",
    )


def variant_rate_by_movie(labelled: DataFrame) -> DataFrame:
    """Per listed id across polls: how often it repeats and how often with changed credits."""
    per = labelled.groupBy("id").agg(
        F.count_distinct("poll_id").cast("bigint").alias("polls"),
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
        F.count_if(F.col("outcome") == "duplicate").cast("bigint").alias("duplicates"),
        F.count_if(F.col("outcome") == "variant").cast("bigint").alias("variants"),
    )
    repeats = F.col("duplicates") + F.col("variants")
    return per.withColumn(
        "variant_share", F.when(repeats > 0, F.col("variants") / repeats)
    )


def credit_changes_between_polls(signed: DataFrame) -> DataFrame:
    """Signature entries added and removed between consecutive good base fetches of an id."""
    bases = signed.filter((F.col("occ") == 0) & F.col("fetch_ok")).select(
        "poll_id", "id", "polled_at", "cast_sig", "crew_sig"
    )
    w = Window.partitionBy("id").orderBy("polled_at", "poll_id")
    paired = bases.select(
        "poll_id", "id",
        F.lag("poll_id").over(w).alias("prev_poll_id"),
        "cast_sig", "crew_sig",
        F.lag("cast_sig").over(w).alias("prev_cast"),
        F.lag("crew_sig").over(w).alias("prev_crew"),
    ).filter(F.col("prev_poll_id").isNotNull())
    return paired.select(
        "poll_id", "id", "prev_poll_id",
        F.size(F.array_except("cast_sig", "prev_cast")).cast("bigint").alias("cast_added"),
        F.size(F.array_except("prev_cast", "cast_sig")).cast("bigint").alias("cast_removed"),
        F.size(F.array_except("crew_sig", "prev_crew")).cast("bigint").alias("crew_added"),
        F.size(F.array_except("prev_crew", "crew_sig")).cast("bigint").alias("crew_removed"),
    )


def newest_polls(pages: DataFrame, n: int = 2) -> list[int]:
    """Ids of the ``n`` newest polls by (polled_at, poll_id), newest first.

    Only ``n`` scalars reach the driver.
    """
    polls = _poll_starts(pages)
    rows = polls.orderBy(F.col("polled_at").desc(), F.col("poll_id").desc()).limit(n).collect()
    return [r["poll_id"] for r in rows]


def snapshot_diff(snapshot_movies: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored ids added, removed or changed by the newest poll against the one before."""
    polls = newest_polls(pages, 2)
    if not polls:
        return snapshot_movies.limit(0).select("id", F.lit("added").alias("change"))
    new = snapshot_movies.filter(F.col("poll_id") == polls[0]).drop("poll_id")
    if len(polls) > 1:
        old = snapshot_movies.filter(F.col("poll_id") == polls[1]).drop("poll_id")
    else:
        old = new.limit(0)
    n = new.select("id", F.struct(*STATE_FIELDS).alias("n"))
    o = old.select("id", F.struct(*STATE_FIELDS).alias("o"))
    both = n.join(o, "id", "full")
    change = (
        F.when(F.col("o").isNull(), F.lit("added"))
        .when(F.col("n").isNull(), F.lit("removed"))
        .when(~F.col("n").eqNullSafe(F.col("o")), F.lit("changed"))
    )
    return both.select("id", change.alias("change")).filter(F.col("change").isNotNull())
