"""Finding titles and movies that are the same under different spellings.

Unicode composition needs ``unicodedata``, which Spark's built-in functions do
not offer, so the title normal form is an Arrow-batched pandas UDF (a small
per-value helper); all grouping and pairing stays in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import person_name, release_day
from marquee.session import materialize, spread


def normal_title_text(title: str | None) -> str | None:
    """NFC, simple lower-case mapping, white space trimmed and collapsed to single spaces."""
    if title is None:
        return None
    composed = unicodedata.normalize("NFC", title)
    # Simple case mapping keeps one code point per code point; where the full
    # lower-case mapping expands (for example U+0130), its first code point is
    # the simple mapping.
    lowered = "".join(ch.lower()[:1] or ch for ch in composed)
    return " ".join(lowered.split())


def _normal_titles(titles: pd.Series) -> pd.Series:
    return titles.map(normal_title_text, na_action="ignore")


def normal_title(title: F.Column) -> F.Column:
    """Column form of :func:`normal_title_text`, evaluated in Arrow batches."""
    return F.pandas_udf(_normal_titles, "string")(title)


def title_variant_groups(movies: DataFrame) -> DataFrame:
    """Normal forms shared by at least two distinct raw titles."""
    forms = movies.filter(F.col("title").isNotNull()).select(
        "id", "title", normal_title(F.col("title")).alias("normal_title")
    ).filter(F.col("normal_title") != "")
    groups = forms.groupBy("normal_title").agg(
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.count_distinct("title").cast("bigint").alias("spellings"),
        F.min("id").alias("first_id"),
    )
    return groups.filter(F.col("spellings") >= 2)


def _title_key(title) -> F.Column:
    # Letters and digits only, so punctuation and spacing do not split a block;
    # a title without any is its own key.
    key = F.regexp_replace(title, r"[^\p{L}\p{N}]", "")
    return F.when(key != "", key).otherwise(title)


def _piece(text: F.Column, length: F.Column, part: F.Column, parts: int, at: F.Column | None = None) -> F.Column:
    """Piece ``part`` of a text of ``length`` cut into ``parts``, read from ``text`` at offset ``at``."""
    begin = F.floor(part * length / parts).cast("int")
    size = F.floor((part + 1) * length / parts).cast("int") - begin
    return F.struct(
        length.alias("length"), part.alias("part"), F.substr(text, (begin if at is None else begin + at) + 1, size).alias("piece")
    )


def _own_pieces(text: F.Column, edits: int) -> F.Column:
    parts = F.sequence(F.lit(0), F.lit(edits))
    return F.transform(parts, lambda part: _piece(text, F.char_length(text), part, edits + 1))


def _possible_pieces(text: F.Column, edits: int) -> F.Column:
    """Pieces that a title within ``edits`` edits of ``text`` may have: one of its own is always among them.

    That many edits leave one of ``edits + 1`` pieces whole and move it by at most ``edits`` places.
    """
    size = F.char_length(text)
    shifts = F.sequence(F.lit(-edits), F.lit(edits))
    lengths = F.sequence(F.greatest(size - edits, F.lit(1)), size + edits)
    return F.array_distinct(F.flatten(F.transform(lengths, lambda length: F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(edits)),
        lambda part: F.transform(shifts, lambda at: _piece(text, length, part, edits + 1, at)),
    )))))


def close_titles(movies: DataFrame, max_distance: int = 2, max_year_gap: int = 1) -> DataFrame:
    """Pairs of movies whose titles and release dates are close; see :func:`fuzzy_duplicate_movies`."""
    base = spread(movies).select(
        "id", "title", "release_date",
        normal_title(F.col("title")).alias("norm"),
        release_day(F.col("release_date")).alias("day"),
    ).filter(F.col("norm").isNotNull() & (F.col("norm") != ""))
    base = base.withColumn("key", _title_key(F.col("norm"))).withColumn("year", F.year("day"))

    a = base.select(*[F.col(c).alias(f"{c}_a") for c in base.columns])
    b = base.select(*[F.col(c).alias(f"{c}_b") for c in base.columns])
    # Blocks are (title key, release year): each movie meets the same key in
    # its own and the two neighbouring years, never a whole title's history.
    near_years = a.filter(F.col("year_a").isNotNull()).withColumn(
        "year_join", F.explode(F.sequence(F.col("year_a") - max_year_gap, F.col("year_a") + max_year_gap))
    )
    # Compressed and not yet exploded, these tables look small enough to send
    # whole to every task; their exploded rows are not, so each join is a merge join.
    same_key = near_years.hint("merge").join(
        b, (F.col("key_a") == F.col("key_b")) & (F.col("year_join") == F.col("year_b")) & (F.col("id_a") < F.col("id_b"))
    ).drop("year_join").withColumn("reason", F.lit("same_title_key"))
    a_pieces = a.withColumn("piece_a", F.explode(_own_pieces(F.col("norm_a"), max_distance)))
    b_pieces = b.withColumn("piece_b", F.explode(_possible_pieces(F.col("norm_b"), max_distance)))
    same_day = a_pieces.hint("merge").join(
        b_pieces,
        (F.col("day_a") == F.col("day_b")) & (F.col("piece_a") == F.col("piece_b")) & (F.col("id_a") < F.col("id_b")),
    ).filter(
        (F.col("key_a") != F.col("key_b")) & (F.levenshtein("norm_a", "norm_b") <= max_distance)
    ).drop("piece_a", "piece_b").distinct().withColumn("reason", F.lit("same_day_close_title"))
    return same_key.unionByName(same_day).select(
        "id_a", "id_b", "title_a", "title_b", "release_date_a", "release_date_b",
        F.levenshtein("norm_a", "norm_b").alias("title_distance"), "reason",
    )


def fuzzy_duplicate_movies(movies: DataFrame, cast: DataFrame, crew: DataFrame,
                           max_distance: int = 2, max_year_gap: int = 1) -> DataFrame:
    """Pairs of stored movies that are probably one film.

    Two blocking passes keep the pairing local: dated movies whose titles have
    the same letters-and-digits key and release years at most
    ``max_year_gap`` apart, and movies released on the same day whose normalised titles are
    within ``max_distance`` edits; of a day's movies only those that share a
    piece of their titles are compared, which misses none.  Each pair reports the evidence and how many
    credited people the two share, which separates a re-listing from two
    films that merely share a name.

    Columns: id_a < id_b, title_a, title_b, release_date_a, release_date_b,
    title_distance, shared_people, reason.
    """
    pairs = materialize(close_titles(movies, max_distance, max_year_gap))
    people = cast.select("movie_id", "name").unionByName(crew.select("movie_id", "name")).select(
        "movie_id", person_name(F.col("name")).alias("name")
    ).filter(F.col("name").isNotNull()).distinct()
    ids = pairs.select(F.col("id_a").alias("movie_id")).unionByName(
        pairs.select(F.col("id_b").alias("movie_id"))
    ).distinct()
    involved = people.hint("merge").join(ids, "movie_id", "left_semi")
    pa = involved.select(F.col("movie_id").alias("id_a"), "name")
    pb = involved.select(F.col("movie_id").alias("id_b"), "name")
    shared = (
        pairs.select("id_a", "id_b").hint("merge").join(pa, "id_a").hint("merge").join(pb, ["id_b", "name"])
        .groupBy("id_a", "id_b").agg(F.count(F.lit(1)).alias("shared_people"))
    )
    return pairs.hint("merge").join(shared, ["id_a", "id_b"], "left").select(
        "id_a", "id_b", "title_a", "title_b", "release_date_a", "release_date_b", "title_distance",
        F.coalesce("shared_people", F.lit(0)).cast("bigint").alias("shared_people"), "reason",
    )
