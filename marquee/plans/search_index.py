"""Write the word index of the stored catalogue, and find films by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.search import word_index, words
from marquee.plans.publish import dataset_root
from marquee.schemas import columns
from marquee.sources import tables
from marquee.sources.landed import Catalog

INDEX_SCHEMA = columns("word string, movie_id bigint, in_title boolean, in_cast boolean, in_crew boolean, films bigint")


def build_search_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the index in the order of its words and return it.

    A word's films lie side by side, in one file or in a few that follow each
    other, so a search skips every other part of the index by its statistics.
    """
    cat = Catalog(spark, data_dir)
    root = root or dataset_root(spark, data_dir, "search")
    index = word_index(cat.movies, cat.cast, cat.crew).select(*INDEX_SCHEMA.fieldNames())
    tables.write_version(index.repartitionByRange("word", "movie_id").sortWithinPartitions("word", "movie_id"), root)
    return tables.read_latest(spark, root, INDEX_SCHEMA)


def find_films(spark: SparkSession, root: str, text: str) -> DataFrame:
    """Ids of the films that have every word of ``text`` in their title or people; none for text without words."""
    wanted = spark.createDataFrame([(text,)], "text string").select(words(F.col("text"))).first()[0]
    entries = tables.read_latest(spark, root, INDEX_SCHEMA).filter(F.col("word").isin(wanted))
    return entries.groupBy("movie_id").agg(F.count(F.lit(1)).alias("words")).filter(F.col("words") == len(wanted)).select("movie_id")
