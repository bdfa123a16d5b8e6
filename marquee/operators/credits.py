"""Credits responses: validation, cast and crew lists, signatures and rejects.

A response is good (``fetch_ok``) when its status is 200 and its body is a JSON
object; anything else means "no credits", exactly like an empty document.
Members are kept as typed structs that also record which text keys were
absent, because the loader's defaults apply to absent keys only while an
explicit null makes the whole list unusable.

Bodies are parsed once per response and reduced to compact member arrays
before any shuffle, so joins and de-duplication move a fraction of the landed
bytes.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.json import json_field, json_type, parse_object
from marquee.functions.text import (
    CHARACTER_WIDTH,
    DEPARTMENT_WIDTH,
    JOB_WIDTH,
    NAME_WIDTH,
    cut,
)
from marquee.session import spread
from marquee.sources.landed import CREDIT_KEY

CAST_TEXT = ("name", "character")
CREW_TEXT = ("department", "job", "name")

CAST_RAW_TYPE = "array<struct<cast_id:int,name:string,character:string,order:int>>"
CREW_RAW_TYPE = "array<struct<department:string,job:string,name:string>>"
CAST_SIG_TYPE = "array<struct<cast_id:int,name:string>>"
CREW_SIG_TYPE = "array<struct<department:string,job:string,name:string>>"


def _text(m: Column, key: str) -> Column:
    """The text under ``key``; NULL when it is absent, null or of another JSON type.

    Only text converts to binary, which tells types apart without a type probe
    for each of the very many members.
    """
    return F.try_variant_get(m, f"$.{key}", "binary").cast("string")


def _int(m: Column, key: str) -> Column:
    """The number under ``key``; text such as "5" is no number."""
    return F.when(_text(m, key).isNull(), F.try_variant_get(m, f"$.{key}", "int"))


def _absent(m: Column, key: str) -> Column:
    return json_field(m, key).isNull()


def _cast_member(m: Column) -> Column:
    return F.struct(
        _int(m, "cast_id").alias("cast_id"),
        _text(m, "name").alias("name"),
        _text(m, "character").alias("character"),
        _int(m, "order").alias("order"),
        _absent(m, "name").alias("name_absent"),
        _absent(m, "character").alias("character_absent"),
        _absent(m, "order").alias("order_absent"),
    )


def _crew_member(m: Column) -> Column:
    return F.struct(
        _text(m, "department").alias("department"),
        _text(m, "job").alias("job"),
        _text(m, "name").alias("name"),
        _absent(m, "department").alias("department_absent"),
        _absent(m, "job").alias("job_absent"),
        _absent(m, "name").alias("name_absent"),
    )


def _list_state(v: Column) -> Column:
    t = json_type(v)
    return F.when(t == "absent", F.lit("absent")).when(t == "array", F.lit("list")).otherwise(F.lit("null"))


# The members of a list as one typed value.  Only text converts to binary.
_CAST_TYPED = "array<struct<cast_id:int,name:binary,character:binary,order:int>>"
_CAST_NUMBERS_AS_TEXT = "array<struct<cast_id:binary,order:binary>>"
_CREW_TYPED = "array<struct<department:binary,job:binary,name:binary>>"


def _complete(typed: str, fields: tuple[str, ...]) -> Column:
    """Whether every member of a typed list has a value in each of ``fields``."""
    return F.forall(typed, lambda m: reduce(and_, [m[f].isNotNull() for f in fields]))


def _typed_cast() -> Column:
    return F.transform("cast_typed", lambda m: F.struct(
        m["cast_id"].alias("cast_id"), m["name"].cast("string").alias("name"), m["character"].cast("string").alias("character"),
        m["order"].alias("order"), *[F.lit(False).alias(f"{f}_absent") for f in ("name", "character", "order")],
    ))


def _typed_crew() -> Column:
    return F.transform("crew_typed", lambda m: F.struct(
        *[m[f].cast("string").alias(f) for f in CREW_TEXT], *[F.lit(False).alias(f"{f}_absent") for f in CREW_TEXT],
    ))


def _members(doc: Column, key: str, member) -> Column:
    arr = F.try_variant_get(doc, f"$.{key}", "array<variant>")
    return F.transform(F.coalesce(arr, F.array().cast("array<variant>")), member)


def parsed_credits(responses: DataFrame) -> DataFrame:
    """One row per distinct (poll_id, movie_id, occ) with typed member lists.

    Columns: poll_id, movie_id, occ, fetched_at, landed_at, status, fetch_ok,
    cast_state, crew_state, cast, crew (member structs, empty unless the key
    holds a list of a good response).

    A list whose members are complete is typed as a whole.  Only the others are
    read member by member, to tell absent keys from nulls and text from numbers.
    """
    doc = F.when(F.col("status") == 200, parse_object(F.col("body")))
    parsed = spread(responses).select(
        *CREDIT_KEY, "fetched_at", "landed_at", "status", doc.alias("doc")
    ).select(
        "*", F.try_variant_get("doc", "$.cast", _CAST_TYPED).alias("cast_typed"),
        F.try_variant_get("doc", "$.cast", _CAST_NUMBERS_AS_TEXT).alias("cast_numbers"),
        F.try_variant_get("doc", "$.crew", _CREW_TYPED).alias("crew_typed"),
    )
    plain_numbers = ~F.exists("cast_numbers", lambda m: m["cast_id"].isNotNull() | m["order"].isNotNull())
    fetch_ok = F.col("doc").isNotNull()
    out = parsed.select(
        *CREDIT_KEY, "fetched_at", "landed_at", "status",
        fetch_ok.alias("fetch_ok"),
        F.when(fetch_ok, _list_state(json_field(F.col("doc"), "cast"))).alias("cast_state"),
        F.when(fetch_ok, _list_state(json_field(F.col("doc"), "crew"))).alias("crew_state"),
        F.when(_complete("cast_typed", (*CAST_TEXT, "order")) & plain_numbers, _typed_cast())
        .otherwise(_members(F.col("doc"), "cast", _cast_member)).alias("cast"),
        F.when(_complete("crew_typed", CREW_TEXT), _typed_crew())
        .otherwise(_members(F.col("doc"), "crew", _crew_member)).alias("crew"),
    )
    return out.repartition(*CREDIT_KEY).dropDuplicates(CREDIT_KEY)


def parse_credits(responses: DataFrame) -> DataFrame:
    """State and size of every distinct credits response."""
    return parsed_credits(responses).select(
        *CREDIT_KEY, "status", "fetch_ok", "cast_state", "crew_state",
        F.size("cast").cast("int").alias("cast_members"),
        F.size("crew").cast("int").alias("crew_members"),
    )


def raw_cast(cast: Column) -> Column:
    """Members as sent: absent and null both NULL, no defaults or cuts."""
    return F.transform(
        cast,
        lambda m: F.struct(
            m["cast_id"].alias("cast_id"), m["name"].alias("name"),
            m["character"].alias("character"), m["order"].alias("order"),
        ),
    ).cast(CAST_RAW_TYPE)


def raw_crew(crew: Column) -> Column:
    return F.transform(
        crew,
        lambda m: F.struct(m["department"].alias("department"), m["job"].alias("job"), m["name"].alias("name")),
    ).cast(CREW_RAW_TYPE)


def cast_signature(cast: Column) -> Column:
    """Distinct (cast_id, name) pairs, sorted field by field with NULL first."""
    pairs = F.transform(cast, lambda m: F.struct(m["cast_id"].alias("cast_id"), m["name"].alias("name")))
    return F.array_sort(F.array_distinct(pairs)).cast(CAST_SIG_TYPE)


def crew_signature(crew: Column) -> Column:
    """Distinct (department, job, name) triples, sorted field by field with NULL first."""
    triples = F.transform(
        crew,
        lambda m: F.struct(m["department"].alias("department"), m["job"].alias("job"), m["name"].alias("name")),
    )
    return F.array_sort(F.array_distinct(triples)).cast(CREW_SIG_TYPE)


def _bad_cast_member(m: Column) -> Column:
    # An explicit null (or a non-text value) in a text field: the loader cannot cut it.
    return (m["name"].isNull() & ~m["name_absent"]) | (m["character"].isNull() & ~m["character_absent"])


def _bad_crew_member(m: Column) -> Column:
    return (
        (m["department"].isNull() & ~m["department_absent"])
        | (m["job"].isNull() & ~m["job_absent"])
        | (m["name"].isNull() & ~m["name_absent"])
    )


def bad_cast_members(cast: Column) -> Column:
    return F.size(F.filter(cast, _bad_cast_member))


def bad_crew_members(crew: Column) -> Column:
    return F.size(F.filter(crew, _bad_crew_member))


def with_list_checks(credits: DataFrame) -> DataFrame:
    """Add ``cast_bad``/``crew_bad`` (offending members) and the refused flags."""
    return (
        credits.withColumn("cast_bad", bad_cast_members(F.col("cast")))
        .withColumn("crew_bad", bad_crew_members(F.col("crew")))
        .withColumn("cast_refused", F.col("cast_bad") > 0)
        .withColumn("crew_refused", F.col("crew_bad") > 0)
    )


def reject_bad_credit_lists(credits: DataFrame) -> DataFrame:
    """Cast or crew lists that a load drops whole because a member has a null text field."""
    checked = with_list_checks(credits.filter("fetch_ok"))
    cast = checked.filter("cast_refused").select(
        *CREDIT_KEY, F.lit("cast").alias("list"),
        F.size("cast").cast("int").alias("members"), F.col("cast_bad").cast("int").alias("bad_members"),
    )
    crew = checked.filter("crew_refused").select(
        *CREDIT_KEY, F.lit("crew").alias("list"),
        F.size("crew").cast("int").alias("members"), F.col("crew_bad").cast("int").alias("bad_members"),
    )
    return cast.unionByName(crew)


def stored_cast_values(m: Column) -> Column:
    """A member as the loader stores it: '' for absent text, cuts to the stored widths."""
    def text(field: str, width: int) -> Column:
        return F.when(m[f"{field}_absent"], F.lit("")).otherwise(cut(m[field], width))

    return F.struct(
        m["cast_id"].alias("cast_id"),
        text("name", NAME_WIDTH).alias("name"),
        text("character", CHARACTER_WIDTH).alias("character"),
        F.when(m["order_absent"], F.lit(0)).otherwise(m["order"]).alias("order"),
    )


def stored_crew_values(m: Column) -> Column:
    def text(field: str, width: int) -> Column:
        return F.when(m[f"{field}_absent"], F.lit("")).otherwise(cut(m[field], width))

    return F.struct(
        text("department", DEPARTMENT_WIDTH).alias("department"),
        text("job", JOB_WIDTH).alias("job"),
        text("name", NAME_WIDTH).alias("name"),
    )


def explode_cast(credits: DataFrame) -> DataFrame:
    """One row per cast member of each good response whose cast is a list."""
    rows = credits.filter(F.col("fetch_ok") & (F.col("cast_state") == "list")).select(
        *CREDIT_KEY, F.posexplode("cast").alias("idx", "m")
    )
    return rows.select(*CREDIT_KEY, F.col("idx").cast("int").alias("idx"), stored_cast_values(F.col("m")).alias("v")).select(
        *CREDIT_KEY, "idx", "v.cast_id", "v.name", "v.character", "v.order"
    )


def explode_crew(credits: DataFrame) -> DataFrame:
    """One row per crew member of each good response whose crew is a list."""
    rows = credits.filter(F.col("fetch_ok") & (F.col("crew_state") == "list")).select(
        *CREDIT_KEY, F.posexplode("crew").alias("idx", "m")
    )
    return rows.select(*CREDIT_KEY, F.col("idx").cast("int").alias("idx"), stored_crew_values(F.col("m")).alias("v")).select(
        *CREDIT_KEY, "idx", "v.department", "v.job", "v.name"
    )


def credit_field_profile(responses: DataFrame) -> DataFrame:
    """Presence, nulls and JSON types per key of cast and crew members as sent."""
    from marquee.operators.listing import field_profile

    doc = F.when(F.col("status") == 200, parse_object(F.col("body")))
    good = responses.dropDuplicates(CREDIT_KEY).select(doc.alias("doc")).filter(F.col("doc").isNotNull())
    members = good.select(
        F.explode(
            F.array(
                F.struct(F.lit("cast").alias("list"), F.try_variant_get("doc", "$.cast", "array<variant>").alias("items")),
                F.struct(F.lit("crew").alias("list"), F.try_variant_get("doc", "$.crew", "array<variant>").alias("items")),
            )
        ).alias("l")
    ).select(F.col("l.list").alias("list"), F.explode("l.items").alias("m"))
    return field_profile(members, "m", ("list",))
