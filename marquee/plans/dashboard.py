"""The dashboard's linked tables: movies, genres, people, credits, polls and each movie's figures per poll."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import history, listing, people
from marquee.plans.publish import dataset_root
from marquee.session import materialize
from marquee.sources import tables
from marquee.sources.landed import Catalog

# Column of a table -> the table and key that it refers to.
LINKS = {
    ("movies", "poll_id"): ("polls", "poll_id"),
    ("movie_genres", "movie_id"): ("movies", "id"),
    ("listings", "id"): ("movies", "id"),
    ("listings", "poll_id"): ("polls", "poll_id"),
    ("credits", "movie_id"): ("movies", "id"),
    ("credits", "person_id"): ("people", "person_id"),
}
LISTING_COLUMNS = ["poll_id", "id", "page", "pos", "title", "release_date", "popularity", "vote_average", "vote_count"]


def dashboard_tables(pages: DataFrame, responses: DataFrame) -> dict[str, DataFrame]:
    """The six tables, from everything landed."""
    firsts = materialize(listing.first_occurrence(listing.listing_elements(pages, genres=True)).select(*LISTING_COLUMNS, "polled_at", "genres"))
    movies = materialize(history.latest_movie_state(firsts))
    current = firsts.join(movies.select("id", "poll_id"), ["id", "poll_id"], "left_semi")
    listed = movies.select(F.col("id").alias("movie_id"))
    members = materialize(people.identified_members(responses, jobs=True).join(listed, "movie_id", "left_semi"))
    named = people.person_directory(members.drop("job")).select("person_id", "name")
    return {
        "polls": pages.groupBy("poll_id").agg(F.min("polled_at").alias("polled_at")),
        "movies": movies,
        "movie_genres": current.select(F.col("id").alias("movie_id"), F.explode("genres").alias("genre_id")),
        "listings": firsts.select(*LISTING_COLUMNS),
        "people": members.select("person_id").distinct().join(named, "person_id", "left"),
        "credits": members.select("movie_id", "person_id", "list", "job").distinct(),
    }


def check_links(frames: dict[str, DataFrame]) -> None:
    """Raise if a table refers to a movie, person or poll that is not in its own table."""
    dangling = [
        frames[child].select(F.col(column).alias("key")).join(frames[parent].select(F.col(key).alias("key")), "key", "left_anti")
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(f"{child}.{column}").alias("link"), "rows")
        for (child, column), (parent, key) in LINKS.items()
    ]
    broken = {r["link"]: r["rows"] for r in reduce(DataFrame.unionByName, dangling).collect() if r["rows"]}
    if broken:
        raise ValueError(f"links that lead nowhere: {broken}")


def build_dashboard_model(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the dashboard's tables together and return each one's number of rows."""
    cat = Catalog(spark, data_dir)
    root = root or dataset_root(spark, data_dir, "dashboard")
    written = tables.write_together(spark, dashboard_tables(cat.listing_pages, cat.credit_responses), root, check_links)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)
