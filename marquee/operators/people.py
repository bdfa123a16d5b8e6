"""People by the source's person ids, which the stored catalogue lacks.

Credits responses carry a person id with every member, stored credits only a
name.  Responses give the directory of people; where all members with some
normal form of a name carry one id, stored credits of that name get it too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.json import json_field, json_int, json_string, parse_object
from marquee.functions.text import person_name
from marquee.operators.fuzzy import normal_title
from marquee.session import spread


def identified_members(responses: DataFrame, jobs: bool = False) -> DataFrame:
    """Distinct (person_id, name, movie_id, list) of members whose id is an integer, names as sent.

    ``list`` is 'cast' or 'crew'; a name that is not text is NULL.  With
    ``jobs`` there is also the ``job`` of crew members, NULL for cast.  Each
    response drops its own repeats before anything is shuffled.
    """

    def people(key: str):
        members = F.coalesce(F.try_variant_get("doc", f"$.{key}", "array<variant>"), F.array().cast("array<variant>"))
        return F.transform(members, lambda m: F.struct(
            json_int(json_field(m, "id")).alias("person_id"), json_string(json_field(m, "name")).alias("name"),
            F.lit(key).alias("list"),
            *([(json_string(json_field(m, "job")) if key == "crew" else F.lit(None).cast("string")).alias("job")] if jobs else []),
        ))

    docs = spread(responses.filter("status = 200")).select("movie_id", parse_object(F.col("body")).alias("doc"))
    members = docs.select("movie_id", F.explode(F.array_distinct(F.concat(people("cast"), people("crew")))).alias("m"))
    return members.select("m.person_id", "m.name", "movie_id", "m.list", *(["m.job"] if jobs else [])).filter("person_id is not null").distinct()


def person_directory(members: DataFrame) -> DataFrame:
    """One row per person of ``members``: commonest name, spellings and films.

    Names are trimmed of spaces, blank ones left out.  The commonest name is
    the one in the most films, the smallest on ties.
    """
    named = members.select("person_id", person_name(F.col("name")).alias("name"), "movie_id").filter("name is not null").distinct()
    per_name = named.groupBy("person_id", "name").agg(F.count("movie_id").alias("films"))
    names = per_name.groupBy("person_id").agg(
        F.min(F.struct((-F.col("films")).alias("rarity"), "name"))["name"].alias("name"), F.count(F.lit(1)).alias("spellings")
    )
    per_film = members.filter("movie_id is not null").groupBy("person_id", "movie_id").agg(
        F.max(F.col("list") == "cast").alias("in_cast"), F.max(F.col("list") == "crew").alias("in_crew")
    )
    films = per_film.groupBy("person_id").agg(
        F.count_if("in_cast").alias("cast_movies"), F.count_if("in_crew").alias("crew_movies"), F.count(F.lit(1)).alias("movies")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("spellings", "cast_movies", "crew_movies", "movies")]
    people = members.select("person_id").distinct()
    return people.join(names, "person_id", "left").join(films, "person_id", "left").select("person_id", "name", *counts)


def assign_person_ids(members: DataFrame, cast: DataFrame, crew: DataFrame) -> DataFrame:
    """The person id of every stored name, where the source leaves no doubt.

    Names match by normal form: composed Unicode, lower case, single spaces.
    ``candidates`` counts the ids that members of the same form carry; only a
    single one is assigned.  ``credits`` counts the stored rows of the name.
    """
    # Normal forms are worked out once for each distinct name, not for each credit.
    sent = members.filter("name is not null").select("person_id", "name").distinct()
    forms = sent.select("name").distinct().withColumn("form", normal_title(F.col("name")))
    known = sent.join(forms, "name").select("form", "person_id").distinct().groupBy("form").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("person_id").alias("person_id")
    )
    stored = cast.select("name").unionByName(crew.select("name")).filter("name is not null").groupBy("name").agg(
        F.count(F.lit(1)).cast("bigint").alias("credits")
    )
    return stored.withColumn("form", normal_title(F.col("name"))).filter("form <> ''").join(known, "form", "left").select(
        "name", F.when(F.col("candidates") == 1, F.col("person_id")).alias("person_id"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "credits",
    )


def with_person_ids(credits: DataFrame, assigned: DataFrame) -> DataFrame:
    """``credits`` with person_id added, NULL where the name has none; no row is lost."""
    return credits.join(assigned.select("name", "person_id"), "name", "left").select(*credits.columns, "person_id")
