"""What a load stores for each poll: movies, cast and crew, plus what it refuses.

Every poll is loaded on its own: ids, repeats and id allocation never cross
polls.  A :class:`PollLoad` derives all intermediate frames once from the two
landed tables, so every query and the publishing jobs share one definition.

Surrogate keys of credit rows number each poll's rows 1, 2, 3 ... in the order
(base page, base pos, occ, idx).  They come from a running sum of list sizes
over the poll's stored movies (one row per movie, not per credit), plus the
member's index, so exploded credit rows are never sorted as a whole; the
running sum itself is split into bounded pieces (:mod:`marquee.operators.prefix`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import TITLE_WIDTH, cut
from marquee.operators import credits as cr
from marquee.operators import dedup, listing
from marquee.operators.prefix import sums_before

# A stored release date holds at most this many characters.
DATE_WIDTH = 50
# Listing pages per block of the key-offset running sums.
PAGE_BLOCK = 1024

MOVIE_COLUMNS = ["id", "title", "release_date", "popularity", "vote_average", "vote_count"]


def _stored_title(title: Column) -> Column:
    return F.when(title.isNull() | (title == ""), F.lit("")).otherwise(cut(title, TITLE_WIDTH))


def _with_default(col: str, default) -> Column:
    return F.when(F.array_contains("absent", col), F.lit(default)).otherwise(F.col(col))


@dataclass
class PollLoad:
    """All frames of loading every poll found in the two landed tables.

    ``materialize`` is applied to the frames later steps read several times;
    jobs pass :func:`marquee.session.materialize` so each frame named in
    ``keep`` is computed once.  Credit lists are in one of them only, the
    signed occurrences: everything after it is narrow, and the stored credits
    fetch their lists there when they are written.
    """

    listing_pages: DataFrame
    credit_responses: DataFrame
    chunk: int = dedup.DEFAULT_CHUNK
    materialize: Callable[[DataFrame], DataFrame] | None = None
    keep: tuple[str, ...] = ("elements", "signed", "labelled")

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.materialize(df) if self.materialize and name in self.keep else df

    @cached_property
    def pages(self) -> DataFrame:
        return listing.classify_pages(self.listing_pages)

    @cached_property
    def elements(self) -> DataFrame:
        return self._keep(listing.listing_elements(self.listing_pages), "elements")

    @cached_property
    def credits(self) -> DataFrame:
        return cr.with_list_checks(cr.parsed_credits(self.credit_responses))

    @cached_property
    def enriched(self) -> DataFrame:
        return dedup.enrich(self.elements, self.credits)

    @cached_property
    def labelled(self) -> DataFrame:
        """Listed occurrences with an id, their outcome, list sizes and the base's (page, pos)."""
        compared = dedup.label_outcomes(self.signed.drop("cast_members", "crew_members"), self.chunk)
        return self._keep(compared.drop("cast_sig", "crew_sig"), "labelled")

    @cached_property
    def signed(self) -> DataFrame:
        """Listed occurrences with their credit lists, signatures and the rows a load stores of each list."""
        rows = {
            f"{kind}_rows": F.when(F.col("fetch_ok") & ~F.col(f"{kind}_refused"), F.size(f"{kind}_members")).otherwise(0)
            for kind in ("cast", "crew")
        }
        return self._keep(dedup.with_signatures(self.enriched).withColumns(rows), "signed")

    @cached_property
    def id_less(self) -> DataFrame:
        """Elements without an id; the first of each poll is stored as id 0."""
        rows = self.elements.filter(F.col("id").isNull())
        first = rows.groupBy("poll_id").agg(F.min(F.struct("page", "pos")).alias("first"))
        return rows.join(first, "poll_id").withColumn(
            "is_first", (F.col("page") == F.col("first.page")) & (F.col("pos") == F.col("first.pos"))
        ).drop("first")

    @cached_property
    def new_ids(self) -> DataFrame:
        return dedup.allocate_ids(self.labelled, self.id_less)

    @cached_property
    def candidates(self) -> DataFrame:
        """Everything a load would store, with the reason it is refused (NULL when kept)."""
        keep = [
            "poll_id", "page", "pos", "occ", "title", "release_date", "popularity",
            "vote_average", "vote_count", "absent", "popularity_type",
            "vote_average_type", "vote_count_type", "release_date_length",
            "fetch_ok", "cast_rows", "crew_rows", "cast_refused", "crew_refused",
        ]
        listed = self.labelled.filter(F.col("outcome") != "duplicate")
        bases = listed.filter(F.col("outcome") == "base").select(
            *keep, F.col("id").alias("listed_id"), F.col("id").alias("stored_id"),
            F.lit("base").alias("kind"), "base_page", "base_pos",
        )
        variants = listed.filter(F.col("outcome") == "variant").join(
            self.new_ids, ["poll_id", "id", "occ"], "left"
        ).select(
            *keep, F.col("id").alias("listed_id"), F.col("new_id").alias("stored_id"),
            F.lit("variant").alias("kind"), "base_page", "base_pos",
        )
        no_credits = {
            "fetch_ok": F.lit(False),
            "cast_rows": F.lit(0),
            "crew_rows": F.lit(0),
            "cast_refused": F.lit(False),
            "crew_refused": F.lit(False),
        }
        idless = self.id_less.select(
            *[no_credits[c].alias(c) if c in no_credits else F.col(c) for c in keep],
            F.lit(None).cast("bigint").alias("listed_id"),
            F.when(F.col("is_first"), F.lit(0)).cast("bigint").alias("stored_id"),
            F.lit("base").alias("kind"),
            F.col("page").alias("base_page"), F.col("pos").alias("base_pos"),
        ).withColumn("occ", F.lit(0))
        allc = bases.unionByName(variants).unionByName(idless)
        numeric = ("absent", "null", "integer", "number")
        bad_number = (
            ~F.col("popularity_type").isin(*numeric)
            | ~F.col("vote_average_type").isin(*numeric)
            | ~F.col("vote_count_type").isin("absent", "null", "integer")
        )
        reason = (
            F.when(F.col("listed_id").isNull() & F.col("stored_id").isNull(), F.lit("repeat_missing_id"))
            .when(bad_number, F.lit("bad_number"))
            .when(F.coalesce(F.col("release_date_length"), F.lit(0)) > DATE_WIDTH, F.lit("long_date"))
        )
        return self._keep(allc.withColumn("reason", reason), "candidates")

    @cached_property
    def reject_bad_movies(self) -> DataFrame:
        return self.candidates.filter(F.col("reason").isNotNull()).select(
            "poll_id", "page", "pos", F.col("listed_id").alias("id"),
            F.when(F.col("listed_id").isNotNull(), F.col("occ")).alias("occ"), "reason",
        )

    @cached_property
    def stored(self) -> DataFrame:
        """Stored movies with the number of cast and crew rows of each."""
        kept = self.candidates.filter(F.col("reason").isNull())
        is_base = F.col("kind") == "base"
        movies = kept.select(
            "poll_id", "listed_id", "occ", "kind", "base_page", "base_pos",
            F.col("stored_id").alias("id"),
            _stored_title(F.col("title")).alias("title"),
            F.when(is_base, _with_default("release_date", "")).otherwise(F.col("release_date")).alias("release_date"),
            F.when(is_base, _with_default("popularity", 0.0)).otherwise(F.col("popularity")).alias("popularity"),
            F.when(is_base, _with_default("vote_average", 0.0)).otherwise(F.col("vote_average")).alias("vote_average"),
            F.when(is_base, _with_default("vote_count", 0)).otherwise(F.col("vote_count")).cast("int").alias("vote_count"),
            "cast_rows", "crew_rows", "cast_refused", "crew_refused", "fetch_ok",
        )
        return self._keep(movies, "stored")

    @cached_property
    def key_offsets(self) -> DataFrame:
        """(poll_id, listed_id, occ, id) of each stored movie and its credit rows' key offsets."""
        # Offsets are running sums in the order (base_page, base_pos, occ) of
        # each poll, computed over cells of one base's next `chunk` arrivals
        # and blocks of PAGE_BLOCK pages, so no poll is sorted in one task.
        offsets = sums_before(
            self.stored.select("poll_id", "listed_id", "id", "base_page", "base_pos", "occ", "cast_rows", "crew_rows"),
            ["cast_rows", "crew_rows"], ["poll_id"],
            block=F.floor(F.col("base_page") / PAGE_BLOCK),
            cell=[F.col("base_page"), F.col("base_pos"), F.floor(F.col("occ") / self.chunk)],
            row_order=["occ"], suffix="_offset",
        )
        return self._keep(offsets.drop("base_page", "base_pos"), "offsets")

    def _credit_rows(self, kind: str) -> DataFrame:
        """One row per stored member ``m`` of each list, with its movie and key."""
        movies = self.key_offsets.filter(F.col(f"{kind}_rows") > 0).select(
            "poll_id", F.col("listed_id"), "occ", F.col("id").alias("movie_id"), F.col(f"{kind}_rows_offset").alias("offset")
        )
        lists = self.signed.filter(F.col(f"{kind}_rows") > 0).select("poll_id", F.col("id").alias("listed_id"), "occ", f"{kind}_members")
        members = movies.join(lists, ["poll_id", "listed_id", "occ"]).select(
            "poll_id", "movie_id", "offset", F.posexplode(f"{kind}_members").alias("idx", "m")
        )
        return members.withColumn("id", (F.col("offset") + F.col("idx") + 1).cast("bigint"))

    @cached_property
    def snapshot_movies(self) -> DataFrame:
        return self.stored.select("poll_id", *MOVIE_COLUMNS)

    @cached_property
    def snapshot_cast(self) -> DataFrame:
        v = cr.stored_cast_values(F.col("m"))
        return self._credit_rows("cast").select(
            "poll_id", "id", "movie_id",
            v["cast_id"].alias("cast_id"), v["name"].alias("name"),
            v["character"].alias("character"), v["order"].alias("order"),
        )

    @cached_property
    def snapshot_crew(self) -> DataFrame:
        v = cr.stored_crew_values(F.col("m"))
        return self._credit_rows("crew").select(
            "poll_id", "id", "movie_id",
            v["department"].alias("department"), v["job"].alias("job"), v["name"].alias("name"),
        )

    @cached_property
    def load_counts(self) -> DataFrame:
        return self.stored.select(
            "poll_id", F.col("id").alias("movie_id"), "kind",
            F.col("cast_rows").cast("bigint").alias("cast_rows"),
            F.col("crew_rows").cast("bigint").alias("crew_rows"),
            F.col("fetch_ok") & F.col("cast_refused"),
            F.col("fetch_ok") & F.col("crew_refused"),
        ).toDF("poll_id", "movie_id", "kind", "cast_rows", "crew_rows", "cast_refused", "crew_refused")

    @cached_property
    def list_rejects(self) -> DataFrame:
        """Refused credit lists of occurrences that are stored."""
        stored = self.stored.filter(F.col("fetch_ok") & (F.col("cast_refused") | F.col("crew_refused")))
        cast = stored.filter("cast_refused").select(
            "poll_id", F.lit("cast_list").alias("kind"), F.col("listed_id").alias("movie_id"), "occ"
        )
        crew = stored.filter("crew_refused").select(
            "poll_id", F.lit("crew_list").alias("kind"), F.col("listed_id").alias("movie_id"), "occ"
        )
        return cast.unionByName(crew)

    @cached_property
    def load_rejects(self) -> DataFrame:
        null_int = F.lit(None).cast("int")
        pages = self.pages.filter(F.col("outcome") != "ok").select(
            "poll_id", F.lit("page").alias("kind"), "page", null_int.alias("pos"),
            F.lit(None).cast("bigint").alias("movie_id"), null_int.alias("occ"),
            F.col("outcome").alias("reason"),
        )
        movies = self.reject_bad_movies.select(
            "poll_id", F.lit("movie").alias("kind"), "page", "pos",
            F.col("id").alias("movie_id"), "occ", "reason",
        )
        lists = self.list_rejects.select(
            "poll_id", "kind", null_int.alias("page"), null_int.alias("pos"),
            "movie_id", "occ", F.lit("null_member").alias("reason"),
        )
        return pages.unionByName(movies).unionByName(lists)

    @cached_property
    def dedup_counts(self) -> DataFrame:
        counts = self.labelled.groupBy("poll_id").agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_if(F.col("outcome") == "base").alias("bases"),
            F.count_if(F.col("outcome") == "duplicate").alias("duplicates"),
            F.count_if(F.col("outcome") == "variant").alias("variants"),
        )
        probed = self.new_ids.groupBy("poll_id").agg(F.count_if("probed").alias("probed"))
        return counts.join(probed, "poll_id", "left").select(
            "poll_id", "occurrences", "bases", "duplicates", "variants",
            F.coalesce("probed", F.lit(0)).cast("bigint").alias("probed"),
        )


SUMMARY_COLUMNS = [
    "poll_id", "occurrences", "duplicates", "variants", "movies", "cast_rows", "crew_rows",
    "rejected_movies", "rejected_lists", "with_both", "cast_only", "crew_only", "neither",
]


def poll_summaries(polls: DataFrame, labelled: DataFrame, stored: DataFrame,
                   movie_rejects: DataFrame, list_rejects: DataFrame) -> DataFrame:
    """run_etl's figures for every poll in ``polls`` (a frame of poll_id).

    ``stored`` needs poll_id, cast_rows and crew_rows per stored movie; every
    credit row's movie exists in the same snapshot, so the coverage formulas
    reduce to per-movie classes.
    """
    occ = labelled.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicates"),
        F.count_if(F.col("outcome") == "variant").alias("variants"),
    )
    has_cast = F.col("cast_rows") > 0
    has_crew = F.col("crew_rows") > 0
    snap = stored.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("cast_rows").alias("cast_rows"),
        F.sum("crew_rows").alias("crew_rows"),
        F.count_if(has_cast & has_crew).alias("with_both"),
        F.count_if(has_cast & ~has_crew).alias("cast_only"),
        F.count_if(~has_cast & has_crew).alias("crew_only"),
        F.count_if(~has_cast & ~has_crew).alias("neither"),
    )
    rej_m = movie_rejects.groupBy("poll_id").agg(F.count(F.lit(1)).alias("rejected_movies"))
    rej_l = list_rejects.groupBy("poll_id").agg(F.count(F.lit(1)).alias("rejected_lists"))
    out = polls.select("poll_id").distinct()
    for part in (occ, snap, rej_m, rej_l):
        out = out.join(part, "poll_id", "left")
    return out.select(
        "poll_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COLUMNS[1:]]
    )
