"""Integrity and data-quality reports over the stored catalogue, and cleaning.

All counts are exact and every report is a single plan: distinct-id sets are
partial/final hash aggregates, membership tests are semi and anti joins, and
the coverage report is one aggregate over per-movie flags.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import blank_to_null, is_blank, release_day

CAST_CREDIT_KEY = ["movie_id", "cast_id", "name", "character", "order"]
CREW_CREDIT_KEY = ["movie_id", "department", "job", "name"]


def _one_row(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def count_movies(movies: DataFrame) -> DataFrame:
    return _one_row(movies, "total_movies")


def _credited_ids(credits: DataFrame) -> DataFrame:
    return credits.select("movie_id").filter(F.col("movie_id").isNotNull()).distinct()


def count_movies_with_cast(cast: DataFrame) -> DataFrame:
    return _one_row(_credited_ids(cast), "movies_with_cast")


def count_movies_with_crew(crew: DataFrame) -> DataFrame:
    return _one_row(_credited_ids(crew), "movies_with_crew")


def movies_with_both(movies: DataFrame, cast: DataFrame, crew: DataFrame) -> DataFrame:
    both = (
        movies.select("id")
        .join(cast.select(F.col("movie_id").alias("id")), "id", "left_semi")
        .join(crew.select(F.col("movie_id").alias("id")), "id", "left_semi")
    )
    return _one_row(both, "with_both")


def coverage_report(movies: DataFrame, cast: DataFrame, crew: DataFrame) -> DataFrame:
    """(total_movies, with_both, cast_only, crew_only, neither) with the loader's formulas."""
    c_ids = _credited_ids(cast).withColumn("in_cast", F.lit(True))
    r_ids = _credited_ids(crew).withColumn("in_crew", F.lit(True))
    totals = c_ids.join(r_ids, "movie_id", "full").agg(
        F.count_if(F.col("in_cast").isNotNull()).alias("c"),
        F.count_if(F.col("in_crew").isNotNull()).alias("r"),
    )
    both = movies_with_both(movies, cast, crew)
    t = count_movies(movies)
    # Three one-row aggregates side by side.
    joined = (
        t.withColumn("_k", F.lit(0))
        .join(both.withColumn("_k", F.lit(0)), "_k")
        .join(totals.withColumn("_k", F.lit(0)), "_k")
    )
    return joined.select(
        F.col("total_movies").cast("bigint").alias("total_movies"),
        F.col("with_both").cast("bigint").alias("with_both"),
        (F.col("c") - F.col("with_both")).cast("bigint").alias("cast_only"),
        (F.col("r") - F.col("with_both")).cast("bigint").alias("crew_only"),
        (F.col("total_movies") - F.col("c") - F.col("r") + F.col("with_both")).cast("bigint").alias("neither"),
    )


def distinct_credited_ids(cast: DataFrame, crew: DataFrame) -> DataFrame:
    def per(df: DataFrame, name: str) -> DataFrame:
        return df.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("credits")
        ).select(F.lit(name).alias("table_name"), "movie_id", F.col("credits").cast("bigint"))

    return per(cast, "cast").unionByName(per(crew, "crew"))


def orphan_credits(movies: DataFrame, cast: DataFrame, crew: DataFrame) -> DataFrame:
    ids = movies.select(F.col("id").alias("movie_id"))

    def per(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", "movie_id").join(ids, "movie_id", "left_anti").select(
            F.lit(name).alias("table_name"), "id", "movie_id"
        )

    return per(cast, "cast").unionByName(per(crew, "crew"))


def _repeated_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows equal to a lower-id row in ``key`` (NULLs equal): all but the first of each group.

    Grouping keys treat NULLs as equal, so a per-group count and minimum id
    (map-side combined) find them without ordering any group.
    """
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))


def data_validation(movies: DataFrame, cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Thirteen named checks with their violation counts (0 when clean)."""
    movie_checks = movies.agg(
        F.count_if(is_blank(F.col("title"))).alias("blank_title"),
        F.count_if(is_blank(F.col("release_date"))).alias("missing_release_date"),
        F.count_if(~is_blank(F.col("release_date")) & release_day(F.col("release_date")).isNull()).alias(
            "invalid_release_date"
        ),
        F.count_if(
            F.col("popularity").isNull() | F.col("vote_average").isNull() | F.col("vote_count").isNull()
        ).alias("null_metric"),
        F.count_if((F.col("popularity") < 0) | (F.col("vote_count") < 0)).alias("negative_metric"),
        F.count_if((F.col("vote_average") < 0) | (F.col("vote_average") > 10)).alias("rating_out_of_range"),
    )
    repeated_pairs = (
        movies.filter(F.col("title").isNotNull() & F.col("release_date").isNotNull())
        .groupBy("title", "release_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("repeated_title_date"))
    )
    blank_cast = cast.agg(F.count_if(is_blank(F.col("name"))).alias("blank_cast_name"))
    blank_crew = crew.agg(F.count_if(is_blank(F.col("name"))).alias("blank_crew_name"))
    rep_cast = _repeated_rows(cast, CAST_CREDIT_KEY).withColumnRenamed("violations", "repeated_cast_credit")
    rep_crew = _repeated_rows(crew, CREW_CREDIT_KEY).withColumnRenamed("violations", "repeated_crew_credit")
    orphans = orphan_credits(movies, cast, crew).agg(
        F.count_if(F.col("table_name") == "cast").alias("orphan_cast"),
        F.count_if(F.col("table_name") == "crew").alias("orphan_crew"),
    )
    parts = [movie_checks, repeated_pairs, blank_cast, blank_crew, rep_cast, rep_crew, orphans]
    wide = reduce(
        lambda a, b: a.join(b, "_k"), [p.withColumn("_k", F.lit(0)) for p in parts]
    ).drop("_k")
    names = [
        "blank_title", "missing_release_date", "invalid_release_date", "null_metric",
        "negative_metric", "rating_out_of_range", "repeated_title_date", "blank_cast_name",
        "blank_crew_name", "repeated_cast_credit", "repeated_crew_credit", "orphan_cast", "orphan_crew",
    ]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations")) for n in names])
    )
    return wide.select(stacked.alias("c")).select("c.check_name", "c.violations")


def clean_movies(movies: DataFrame) -> DataFrame:
    return movies.select(
        "id",
        blank_to_null(F.col("title")).alias("title"),
        blank_to_null(F.col("release_date")).alias("release_date"),
        release_day(F.col("release_date")).alias("release_day"),
        "popularity", "vote_average", "vote_count",
    )


def _collapse(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep the lowest-id row of each group of rows equal in ``key`` (NULLs equal).

    A min over (id, row) per group is a hash aggregate with map-side combine,
    so a heavily repeated credit never lands whole in one task.
    """
    rest = [c for c in df.columns if c != "id"]
    best = df.groupBy(*key).agg(F.min(F.struct("id", *rest)).alias("r"))
    return best.select("r.*").select(*df.columns)


def clean_cast(cast: DataFrame) -> DataFrame:
    cleaned = cast.select(
        "id", "movie_id", "cast_id",
        blank_to_null(F.col("name")).alias("name"),
        blank_to_null(F.col("character")).alias("character"),
        "order",
    )
    return _collapse(cleaned, CAST_CREDIT_KEY)


def clean_crew(crew: DataFrame) -> DataFrame:
    cleaned = crew.select(
        "id", "movie_id",
        blank_to_null(F.col("department")).alias("department"),
        blank_to_null(F.col("job")).alias("job"),
        blank_to_null(F.col("name")).alias("name"),
    )
    return _collapse(cleaned, CREW_CREDIT_KEY)



# DuckDB SQL stating the expected results, over views named after the tables.

COUNT_MOVIES_SQL = "SELECT COUNT(*) AS total_movies FROM catalog_movies"

COUNT_MOVIES_WITH_CAST_SQL = (
    "SELECT COUNT(DISTINCT movie_id) AS movies_with_cast FROM catalog_cast WHERE movie_id IS NOT NULL"
)

COUNT_MOVIES_WITH_CREW_SQL = (
    "SELECT COUNT(DISTINCT movie_id) AS movies_with_crew FROM catalog_crew WHERE movie_id IS NOT NULL"
)

MOVIES_WITH_BOTH_SQL = """
SELECT COUNT(*) AS with_both FROM catalog_movies m
WHERE m.id IN (SELECT movie_id FROM catalog_cast) AND m.id IN (SELECT movie_id FROM catalog_crew)
"""

COVERAGE_REPORT_SQL = """
WITH t AS (SELECT COUNT(*) AS t FROM catalog_movies),
     c AS (SELECT COUNT(DISTINCT movie_id) AS c FROM catalog_cast WHERE movie_id IS NOT NULL),
     r AS (SELECT COUNT(DISTINCT movie_id) AS r FROM catalog_crew WHERE movie_id IS NOT NULL),
     b AS (SELECT COUNT(*) AS b FROM catalog_movies m
           WHERE m.id IN (SELECT movie_id FROM catalog_cast) AND m.id IN (SELECT movie_id FROM catalog_crew))
SELECT t AS total_movies, b AS with_both, c - b AS cast_only, r - b AS crew_only, t - c - r + b AS neither
FROM t, c, r, b
"""

DISTINCT_CREDITED_IDS_SQL = """
SELECT 'cast' AS table_name, movie_id, COUNT(*) AS credits FROM catalog_cast WHERE movie_id IS NOT NULL GROUP BY movie_id
UNION ALL
SELECT 'crew' AS table_name, movie_id, COUNT(*) AS credits FROM catalog_crew WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

ORPHAN_CREDITS_SQL = """
SELECT 'cast' AS table_name, id, movie_id FROM catalog_cast
WHERE movie_id IS NULL OR movie_id NOT IN (SELECT id FROM catalog_movies)
UNION ALL
SELECT 'crew' AS table_name, id, movie_id FROM catalog_crew
WHERE movie_id IS NULL OR movie_id NOT IN (SELECT id FROM catalog_movies)
"""

DATA_VALIDATION_SQL = """
WITH m AS (
  SELECT *, trim(release_date, ' ') AS rd,
         CASE WHEN regexp_full_match(trim(release_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND substr(trim(release_date, ' '), 1, 4) <> '0000'
              THEN try_strptime(trim(release_date, ' '), '%Y-%m-%d') END AS day
  FROM catalog_movies),
pairs AS (SELECT title, release_date, COUNT(*) AS n FROM catalog_movies
          WHERE title IS NOT NULL AND release_date IS NOT NULL GROUP BY 1, 2),
cast_groups AS (SELECT COUNT(*) AS n FROM catalog_cast GROUP BY movie_id, cast_id, name, "character", "order"),
crew_groups AS (SELECT COUNT(*) AS n FROM catalog_crew GROUP BY movie_id, department, job, name)
SELECT * FROM (VALUES
 ('blank_title', (SELECT COUNT(*) FROM m WHERE coalesce(trim(title, ' '), '') = '')),
 ('missing_release_date', (SELECT COUNT(*) FROM m WHERE coalesce(rd, '') = '')),
 ('invalid_release_date', (SELECT COUNT(*) FROM m WHERE coalesce(rd, '') <> '' AND day IS NULL)),
 ('null_metric', (SELECT COUNT(*) FROM m WHERE popularity IS NULL OR vote_average IS NULL OR vote_count IS NULL)),
 ('negative_metric', (SELECT COUNT(*) FROM m WHERE popularity < 0 OR vote_count < 0)),
 ('rating_out_of_range', (SELECT COUNT(*) FROM m WHERE vote_average < 0 OR vote_average > 10)),
 ('repeated_title_date', (SELECT coalesce(SUM(n), 0) FROM pairs WHERE n > 1)),
 ('blank_cast_name', (SELECT COUNT(*) FROM catalog_cast WHERE coalesce(trim(name, ' '), '') = '')),
 ('blank_crew_name', (SELECT COUNT(*) FROM catalog_crew WHERE coalesce(trim(name, ' '), '') = '')),
 ('repeated_cast_credit', (SELECT coalesce(SUM(n - 1), 0) FROM cast_groups)),
 ('repeated_crew_credit', (SELECT coalesce(SUM(n - 1), 0) FROM crew_groups)),
 ('orphan_cast', (SELECT COUNT(*) FROM catalog_cast WHERE movie_id IS NULL OR movie_id NOT IN (SELECT id FROM catalog_movies))),
 ('orphan_crew', (SELECT COUNT(*) FROM catalog_crew WHERE movie_id IS NULL OR movie_id NOT IN (SELECT id FROM catalog_movies)))
) AS v(check_name, violations)
"""

CLEAN_MOVIES_SQL = """
SELECT id, nullif(trim(title, ' '), '') AS title, nullif(trim(release_date, ' '), '') AS release_date,
       CASE WHEN regexp_full_match(trim(release_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND substr(trim(release_date, ' '), 1, 4) <> '0000'
            THEN CAST(try_strptime(trim(release_date, ' '), '%Y-%m-%d') AS DATE) END AS release_day,
       popularity, vote_average, vote_count
FROM catalog_movies
"""

CLEAN_CAST_SQL = """
WITH c AS (SELECT id, movie_id, cast_id, nullif(trim(name, ' '), '') AS name,
                  nullif(trim("character", ' '), '') AS "character", "order" FROM catalog_cast),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id, cast_id, name, "character", "order" ORDER BY id) AS rn FROM c)
SELECT id, movie_id, cast_id, name, "character", "order" FROM r WHERE rn = 1
"""

CLEAN_CREW_SQL = """
WITH c AS (SELECT id, movie_id, nullif(trim(department, ' '), '') AS department,
                  nullif(trim(job, ' '), '') AS job, nullif(trim(name, ' '), '') AS name FROM catalog_crew),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id, department, job, name ORDER BY id) AS rn FROM c)
SELECT id, movie_id, department, job, name FROM r WHERE rn = 1
"""
