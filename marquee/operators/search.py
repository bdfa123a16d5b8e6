"""A word index over stored films: their titles and the names of their people."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{N}]+"
PLACES = ("title", "cast", "crew")


def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def words(text: Column) -> Column:
    """Distinct words of a text in Unicode NFC and lower case, accents kept."""
    # These two letters have no simple lower-case mapping of their own in Spark's lower().
    lowered = F.lower(F.translate(F.pandas_udf(_composed, "string")(text), "İΣ", "iσ"))
    return F.array_distinct(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)))


def word_index(movies: DataFrame, cast: DataFrame, crew: DataFrame) -> DataFrame:
    """One row per word and stored film that has it: (word, movie_id, in_title, in_cast, in_crew, films).

    ``films`` is the number of stored films with the word anywhere.  Credits of
    films that are not stored are left out; text without words gives no row.
    """
    stored = movies.select(F.col("id").alias("movie_id"))
    names = cast.select("movie_id", "name", F.lit("cast").alias("place")).unionByName(
        crew.select("movie_id", "name", F.lit("crew").alias("place"))
    ).join(stored, "movie_id", "left_semi")
    texts = movies.select(F.col("id").alias("movie_id"), F.col("title").alias("name"), F.lit("title").alias("place")).unionByName(names)
    found = texts.filter(F.col("name").isNotNull()).select("movie_id", "place", F.explode(words(F.col("name"))).alias("word"))
    entries = found.groupBy("word", "movie_id").agg(*[F.bool_or(F.col("place") == p).alias(f"in_{p}") for p in PLACES])
    # Counted apart and joined back, so that a word of very many films is never one task's window.
    films = entries.groupBy("word").agg(F.count(F.lit(1)).alias("films"))
    return entries.join(films, "word")
