"""Listing pages: validation, unnesting, occurrence ranks and first arrivals.

A poll fetches pages 1..N of the listing.  Only good pages feed a load.  Every
element of a good page's ``results`` is one *occurrence*; the same id can be
listed several times (pagination drift), and ``occ`` is its 0-based arrival
rank within the poll, by (page, pos).

Scale notes.  One promoted title fills about a tenth of all result positions,
so nothing here shuffles whole rows by ``(poll_id, id)``.  Ranks are built in
three steps: the rank inside a page comes from array functions on the page row
(no shuffle), the count per ``(poll_id, id, page)`` is a map-side combined
aggregate, and a window over those counts (at most one row per page that lists
the id) turns them into page offsets.  The only join that moves element rows is
keyed by ``(poll_id, id, page)``, which a page bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.json import (
    json_field,
    json_int,
    json_number,
    json_string,
    json_type,
    parse_object,
)
from marquee.sources.landed import PAGE_KEY

# The six listing keys a load reads, in the order `absent` reports them.
LISTING_KEYS = ("id", "title", "release_date", "popularity", "vote_average", "vote_count")

OUTCOMES = ("ok", "no_response", "http_error", "bad_json", "no_results")


def by_page(pages: DataFrame) -> DataFrame:
    """The pages dealt out by their key, so that landed copies of a page meet.

    There is at least one partition per core (or per input split, whichever is
    more), so the JSON parsing that follows runs on every core however small
    the landed file is.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    n = max(cores, pages.rdd.getNumPartitions())
    return pages.repartition(n, *PAGE_KEY)


def classify_pages(pages: DataFrame) -> DataFrame:
    """Classify every distinct landed page and keep the parsed results of good ones.

    Columns: poll_id, page, polled_at, fetched_at, landed_at, status, outcome,
    results (count), elements (array<variant>, NULL unless outcome is 'ok').

    Copies are exact, so any of them will do.  They are dropped after parsing:
    a later filter on the outcome then cannot parse the bodies once more.
    """
    doc = parse_object(F.col("body"))
    parsed = by_page(pages).select(
        "poll_id", "page", "polled_at", "fetched_at", "landed_at", "status",
        F.when(F.col("status") == 200, doc).alias("doc"),
    )
    results = json_field(F.col("doc"), "results")
    outcome = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("doc").isNull(), F.lit("bad_json"))
        .when(results.isNull(), F.lit("no_results"))
        .otherwise(F.lit("ok"))
    )
    elements = F.try_variant_get(F.col("doc"), "$.results", "array<variant>")
    return (
        parsed.withColumn("outcome", outcome)
        .withColumn(
            "elements",
            F.when(F.col("outcome") == "ok", F.coalesce(elements, F.array().cast("array<variant>"))),
        )
        .withColumn("results", F.coalesce(F.size("elements"), F.lit(0)).cast("int"))
        .drop("doc")
        .dropDuplicates(PAGE_KEY)
    )


def response_filter(pages: DataFrame) -> DataFrame:
    """Outcome and result count of every distinct landed listing page."""
    return classify_pages(pages).select("poll_id", "page", "status", "outcome", "results")


def _element_id(e):
    return json_int(json_field(e, "id"), "bigint")


def _genres(e):
    """The distinct integers of an element's genre_ids."""
    sent = F.try_variant_get(json_field(e, "genre_ids"), "$", "array<variant>")
    return F.array_distinct(F.array_compact(F.transform(F.coalesce(sent, F.array().cast("array<variant>")), lambda g: json_int(g, "bigint"))))


def listing_elements(pages: DataFrame, genres: bool = False) -> DataFrame:
    """One row per element of a good page, typed as sent, with occurrence ranks.

    Besides the flatten_listing columns this keeps, for the loader, polled_at
    and the JSON types of the three metrics (``*_type``) and whether the
    release date is a string longer than the stored width allows.  With
    ``genres`` there is also the array of its genre ids.
    """
    good = classify_pages(pages).filter(F.col("outcome") == "ok")
    with_ids = good.select(
        "poll_id", "page", "polled_at", "elements",
        F.transform("elements", _element_id).alias("page_ids"),
    )
    exploded = with_ids.select(
        "poll_id", "page", "polled_at", "page_ids",
        F.posexplode("elements").alias("pos", "e"),
    )
    # Each step is its own projection, so every field is looked up once and
    # typed once instead of being re-derived inside every expression using it.
    fields = exploded.select(
        "poll_id", "page", "pos", "polled_at",
        # Rank of this id among earlier elements of the same page.
        F.size(
            F.filter(
                F.slice("page_ids", 1, F.col("pos")),
                lambda x: x == F.element_at("page_ids", F.col("pos") + 1),
            )
        ).alias("rank_in_page"),
        *[json_field(F.col("e"), k).alias(f"{k}_v") for k in LISTING_KEYS],
        *([_genres(F.col("e")).alias("genres")] if genres else []),
    )
    v = {k: F.col(f"{k}_v") for k in LISTING_KEYS}
    typed = fields.select(
        "poll_id", "page", "pos", "polled_at", "rank_in_page",
        json_int(v["id"], "bigint").alias("id"),
        json_string(v["title"]).alias("title"),
        json_string(v["release_date"]).alias("release_date"),
        json_number(v["popularity"]).alias("popularity"),
        json_number(v["vote_average"]).alias("vote_average"),
        json_int(v["vote_count"], "int").alias("vote_count"),
        F.array_compact(F.array(*[F.when(v[k].isNull(), F.lit(k)) for k in LISTING_KEYS])).alias("absent"),
        json_type(v["popularity"]).alias("popularity_type"),
        json_type(v["vote_average"]).alias("vote_average_type"),
        json_type(v["vote_count"]).alias("vote_count_type"),
        *(["genres"] if genres else []),
    ).withColumn("release_date_length", F.length("release_date"))
    return _add_occurrence_ranks(typed)


def _add_occurrence_ranks(elements: DataFrame) -> DataFrame:
    per_page = elements.filter(F.col("id").isNotNull()).groupBy("poll_id", "id", "page").agg(
        F.count(F.lit(1)).alias("in_page")
    )
    earlier = Window.partitionBy("poll_id", "id").orderBy("page").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_page.select(
        "poll_id", "id", "page",
        F.coalesce(F.sum("in_page").over(earlier), F.lit(0)).alias("page_offset"),
    )
    ranked = elements.join(offsets, ["poll_id", "id", "page"], "left")
    return ranked.withColumn(
        "occ",
        F.when(F.col("id").isNotNull(), (F.col("page_offset") + F.col("rank_in_page")).cast("int")),
    ).drop("page_offset", "rank_in_page")


FLATTEN_COLUMNS = [
    "poll_id", "page", "pos", "occ", "id", "title", "release_date",
    "popularity", "vote_average", "vote_count", "absent",
]


def flatten_listing(pages: DataFrame) -> DataFrame:
    """One row per listed movie of the good pages, as sent, in arrival order."""
    return listing_elements(pages).select(*FLATTEN_COLUMNS)


def first_occurrence(elements: DataFrame) -> DataFrame:
    """The first arrival (occ 0) of every listed id in each poll, values unchanged.

    Ranks are already computed, so this is a filter, not a window: no row of
    the hot title ever meets its other occurrences in one task.
    """
    return elements.filter(F.col("occ") == 0)


def group_occurrences(elements: DataFrame) -> DataFrame:
    """Every (page, pos) where each id arrived in each poll, sorted.

    Positions are gathered per (poll_id, id, page) first, which a page bounds,
    then the page-sized pieces are merged per id in page order.
    """
    per_page = elements.filter(F.col("id").isNotNull()).groupBy("poll_id", "id", "page").agg(
        F.array_sort(F.collect_list("pos")).alias("positions")
    )
    pieces = per_page.select(
        "poll_id", "id", "page",
        F.transform("positions", lambda p: F.struct(F.col("page").alias("page"), p.alias("pos"))).alias("piece"),
    )
    grouped = pieces.groupBy("poll_id", "id").agg(
        F.array_sort(F.collect_list(F.struct("page", "piece"))).alias("pieces")
    )
    positions = F.flatten(F.transform("pieces", lambda s: s["piece"]))
    return grouped.select(
        "poll_id", "id",
        F.size(positions).cast("bigint").alias("occurrences"),
        positions[0]["page"].alias("first_page"),
        positions[0]["pos"].alias("first_pos"),
        positions.alias("positions"),
    )


def listing_field_profile(pages: DataFrame) -> DataFrame:
    """How often every top-level key of a listed element is present, null, or of each type."""
    good = classify_pages(pages).filter(F.col("outcome") == "ok")
    elements = good.select(F.explode("elements").alias("e"))
    return field_profile(elements, "e").withColumnRenamed("members", "elements")


def field_profile(members: DataFrame, column: str, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Key-by-type counts over JSON objects in ``column``, plus an 'absent' row per key.

    The absent count of a key is the number of objects minus the objects that
    hold it, computed from two small aggregates instead of pairing every key
    with every object.
    """
    groups = list(group_cols) or ["_all"]
    if not group_cols:
        members = members.withColumn("_all", F.lit(0))
    as_map = F.try_variant_get(F.col(column), "$", "map<string,variant>")
    keyed = members.select(*groups, F.explode(as_map).alias("field", "value"))
    typed = keyed.groupBy(*groups, "field", json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("members")
    )
    total = members.groupBy(*groups).agg(F.count(F.lit(1)).alias("total"))
    present = typed.groupBy(*groups, "field").agg(F.sum("members").alias("present"))
    absent = present.join(total, groups, "inner").select(
        *groups, "field", F.lit("absent").alias("json_type"),
        (F.col("total") - F.col("present")).alias("members"),
    )
    return typed.unionByName(absent).select(
        *group_cols, "field", "json_type", F.col("members").cast("bigint").alias("members")
    )
