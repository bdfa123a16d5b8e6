"""Readers for the landing area and the stored catalogue.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Landing is
at-least-once, so the raw readers here return rows as landed; the operators
remove exact copies by their keys before counting anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LISTING_PAGES = "listing_pages"
CREDIT_RESPONSES = "credit_responses"
CATALOG_MOVIES = "catalog_movies"
CATALOG_CAST = "catalog_cast"
CATALOG_CREW = "catalog_crew"

# Keys that identify one landed response; rows equal in them are copies.
PAGE_KEY = ["poll_id", "page"]
CREDIT_KEY = ["poll_id", "movie_id", "occ"]


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let a JSON object name a key twice, the last value counting, as most JSON readers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Catalog:
    """Lazy handles on the five tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        accept_repeated_keys(self.spark)
        return read_table(self.spark, self.data_dir, name)

    @property
    def listing_pages(self) -> DataFrame:
        return self.table(LISTING_PAGES)

    @property
    def credit_responses(self) -> DataFrame:
        return self.table(CREDIT_RESPONSES)

    @property
    def movies(self) -> DataFrame:
        return self.table(CATALOG_MOVIES)

    @property
    def cast(self) -> DataFrame:
        return self.table(CATALOG_CAST)

    @property
    def crew(self) -> DataFrame:
        return self.table(CATALOG_CREW)
