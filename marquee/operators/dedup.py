"""Resolving repeated ids: credits per occurrence, signatures, outcomes, new ids.

Later occurrences of an id are compared with the first one (the *base*) only:
equal cast and crew signatures make a skipped duplicate, anything else a new
variant that gets its own movie id near ``id + 1,000,000``.

Scale notes.  Credits join occurrences on (poll_id, id, occ), a unique key, so
that join never skews.  Comparing with the base is the one step that must
bring a hot id's occurrences together with one row; occurrences are split into
chunks of ``chunk`` arrivals (``occ div chunk``) and the base row is copied
once per chunk its id fills, so no task ever holds more than ``chunk``
occurrences of one id, and ordinary ids (one chunk) are not copied at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.credits import cast_signature, crew_signature, raw_cast, raw_crew
from marquee.operators.prefix import running
from marquee.session import materialize

ID_OFFSET = 1_000_000
DEFAULT_CHUNK = 4096
# Consecutive integers per block of the id-allocation running scans.
VALUE_BLOCK = 1 << 16


def enrich(elements: DataFrame, credits: DataFrame) -> DataFrame:
    """Listed occurrences with an id, each with its own credits response.

    Keeps every element column plus fetch_ok and the typed member lists
    (empty when the fetch failed, the list was null or absent, or no response
    landed).
    """
    listed = elements.filter(F.col("id").isNotNull())
    flags = [c for c in ("cast_refused", "crew_refused") if c in credits.columns]
    resp = credits.select(
        F.col("poll_id"), F.col("movie_id").alias("id"), "occ",
        "fetch_ok", F.col("cast").alias("cast_members"), F.col("crew").alias("crew_members"), *flags,
    )
    joined = listed.join(resp, ["poll_id", "id", "occ"], "left")
    empty_cast = F.array().cast(resp.schema["cast_members"].dataType)
    empty_crew = F.array().cast(resp.schema["crew_members"].dataType)
    return joined.select(
        *[c for c in listed.columns],
        F.coalesce("fetch_ok", F.lit(False)).alias("fetch_ok"),
        F.when(F.col("fetch_ok"), F.col("cast_members")).otherwise(empty_cast).alias("cast_members"),
        F.when(F.col("fetch_ok"), F.col("crew_members")).otherwise(empty_crew).alias("crew_members"),
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in flags],
    )


def enrich_with_credits(enriched: DataFrame) -> DataFrame:
    """The contract view of :func:`enrich`: raw members, no loader defaults."""
    return enriched.select(
        "poll_id", "id", "occ", "page", "pos", "fetch_ok",
        raw_cast(F.col("cast_members")).alias("cast"),
        raw_crew(F.col("crew_members")).alias("crew"),
    )


def with_signatures(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("cast_sig", cast_signature(F.col("cast_members"))).withColumn(
        "crew_sig", crew_signature(F.col("crew_members"))
    )


def credit_signatures(enriched: DataFrame) -> DataFrame:
    return with_signatures(enriched).select("poll_id", "id", "occ", "cast_sig", "crew_sig")


def label_outcomes(signed: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``outcome``: 'base' for occ 0, else 'duplicate' or 'variant' against the base.

    ``signed`` needs poll_id, id, occ, page, pos, cast_sig and crew_sig.  The
    comparison is exact: arrays of structs compare field by field, NULL equal
    to NULL.  The base's (page, pos) is added as base_page and base_pos.
    """
    last = signed.groupBy("poll_id", "id").agg(F.max("occ").alias("last_occ"))
    bases = signed.filter(F.col("occ") == 0).select(
        "poll_id", "id", F.col("cast_sig").alias("base_cast"), F.col("crew_sig").alias("base_crew"),
        F.col("page").alias("base_page"), F.col("pos").alias("base_pos"),
    )
    base_chunks = bases.join(last, ["poll_id", "id"]).select(
        "poll_id", "id", "base_cast", "base_crew", "base_page", "base_pos",
        F.explode(F.sequence(F.lit(0), F.floor(F.col("last_occ") / chunk).cast("int"))).alias("chunk"),
    )
    repeats = signed.withColumn("chunk", F.floor(F.col("occ") / chunk).cast("int"))
    joined = repeats.join(base_chunks, ["poll_id", "id", "chunk"], "left")
    same = F.col("cast_sig").eqNullSafe(F.col("base_cast")) & F.col("crew_sig").eqNullSafe(F.col("base_crew"))
    outcome = (
        F.when(F.col("occ") == 0, F.lit("base"))
        .when(F.col("base_cast").isNotNull() & same, F.lit("duplicate"))
        .otherwise(F.lit("variant"))
    )
    return joined.withColumn("outcome", outcome).drop("chunk", "base_cast", "base_crew")


def dedup_by_credits(labelled: DataFrame) -> DataFrame:
    return labelled.select("poll_id", "id", "occ", "page", "pos", "outcome")


def allocate_ids(labelled: DataFrame, id_less: DataFrame, offset: int = ID_OFFSET,
                 chunk: int = DEFAULT_CHUNK, value_block: int = VALUE_BLOCK) -> DataFrame:
    """New ids for the variants of each poll, colliding with no listed id and no other variant.

    ``labelled`` has poll_id, id, occ, outcome for every listed occurrence with
    an id; ``id_less`` has poll_id of every element without one (0 is then
    reserved too).  Variants, in ascending (id, occ), take the smallest integer
    at or above ``id + offset`` that is neither reserved nor already given.

    Variants of one id follow each other, so they take consecutive unreserved
    integers and need one row per *batch*, the variants among ``chunk``
    successive arrivals of an id.  With unreserved integers numbered in order,
        free  = home - reserved ids below it            (the home's number)
        first = earlier + max over batches so far of (free - earlier)
    is the number that a batch's first variant takes, ``earlier`` being the
    variants before the batch.  Counting reserved ids once more turns numbers
    back into integers.  Reserved ids below the smallest home shift every number
    equally and are dropped first.

    The running counts go over blocks of ``value_block`` consecutive integers
    (see :func:`marquee.operators.prefix.running`), so no poll, and no id
    repeated without end, is sorted in one task.
    """
    batch = ["poll_id", "id", "part"]
    variants = materialize(labelled.filter(F.col("outcome") == "variant").select(
        "poll_id", "id", "occ", F.floor(F.col("occ") / chunk).alias("part")
    ))
    batches = variants.groupBy(*batch).agg(F.count(F.lit(1)).alias("n")).withColumn("value", F.col("id") + F.lit(offset))
    lowest = batches.groupBy("poll_id").agg(F.min("value").alias("lowest_home"))
    reserved = (
        labelled.select("poll_id", F.col("id").alias("value"))
        .unionByName(id_less.select("poll_id", F.lit(0).cast("bigint").alias("value")))
        .distinct().join(lowest, "poll_id").filter(F.col("value") >= F.col("lowest_home"))
        .select("poll_id", "value", F.lit(1).alias("reserved"), F.lit(0).alias("n"))
    )

    def by(value: str, *row_order: str) -> dict:
        """Running-scan layout for the order (value, *row_order)."""
        return {
            "group": ["poll_id"], "block": F.floor(F.col(value) / value_block),
            "cell": [F.floor(F.col(value) / max(1, value_block >> 8))], "row_order": [value, *row_order],
        }

    # At an equal value a home comes first, so only smaller reserved ids count.
    homes = batches.withColumn("reserved", F.lit(0)).unionByName(reserved, allowMissingColumns=True)
    counted = materialize(running(homes, ["reserved", "n"], **by("value", "reserved", "part")))
    number = F.col("value") - F.col("reserved_before")
    gaps = counted.filter("reserved = 0").select(*batch, "value", "n", "n_before", (number - F.col("n_before")).alias("gap"))
    placed = running(gaps, ["gap"], how="max", inclusive=True, suffix="_max", **by("value", "part"))
    placed = materialize(placed.select(*batch, "n", (F.col("n_before") + F.col("gap_max")).alias("first")))

    # A reserved id comes before the unreserved integer of its number; neighbours share one.
    skips = counted.filter("reserved = 1").groupBy("poll_id", number.alias("at")).agg(F.count(F.lit(1)).alias("skipped"))
    # At an equal number: a batch that ended, then reserved ids, then a batch that begins.
    none = F.lit(0).cast("bigint")
    steps = (
        placed.select("poll_id", (F.col("first") + F.col("n")).alias("at"), F.lit(0).alias("kind"), none.alias("skipped"),
                      none.alias("begun"), F.lit(-1).alias("inside"))
        .unionByName(skips.select("poll_id", "at", F.lit(1).alias("kind"), "skipped", none.alias("begun"), F.lit(0).alias("inside")))
        .unionByName(placed.select(*batch, F.col("first").alias("at"), F.lit(2).alias("kind"), none.alias("skipped"),
                                   F.lit(1).cast("bigint").alias("begun"), F.lit(1).alias("inside")), allowMissingColumns=True)
    )
    steps = materialize(running(steps, ["skipped", "begun", "inside"], inclusive=True, suffix="_upto", **by("at", "kind")))
    begins = steps.filter("kind = 2").select(*batch, "at", "begun_upto", "skipped_upto")
    within = steps.filter("kind = 1 and inside_upto = 1").select("poll_id", "begun_upto", "at", "skipped_upto").join(
        begins.select(*batch, "begun_upto"), ["poll_id", "begun_upto"]
    )
    marks = begins.unionByName(within).select(*batch, "at", "skipped_upto")

    in_batch = Window.partitionBy(*batch)
    taken = variants.withColumn("rank", F.row_number().over(in_batch.orderBy("occ"))).join(
        begins.select(*batch, F.col("at").alias("first")), batch
    ).select(*batch, "occ", (F.col("first") + F.col("rank") - 1).alias("at"))
    so_far = in_batch.orderBy("at", F.col("occ").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new_id = F.col("at") + F.max("skipped_upto").over(so_far)
    return (
        taken.unionByName(marks, allowMissingColumns=True).withColumn("new_id", new_id).filter(F.col("occ").isNotNull())
        .select("poll_id", "id", "occ", "new_id", (F.col("new_id") > F.col("id") + F.lit(offset)).alias("probed"))
    )
