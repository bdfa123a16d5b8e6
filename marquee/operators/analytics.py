"""Read endpoints, rankings and analyses over the stored catalogue.

People are identified by their trimmed, non-blank name (the catalogue has no
person key); case and Unicode form are kept, so differently cased spellings
are different people.  Credits are reduced to distinct (movie, person) pairs
with a map-side combined aggregate before any join, so a prolific person or a
repeated credit never inflates a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import person_name, release_day
from marquee.operators.overlap import most_overlapping
from marquee.operators.pairs import block_pairs

DIRECTOR_JOB = "Director"


def _ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with rank 1..n.

    ``orderBy().limit()`` plans a TakeOrderedAndProject (a per-partition top-n
    and a merge of n rows per partition), so numbering the n survivors in one
    task is bounded by n.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_movies(movies: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` movies by release date as text (NULL first), ties by id."""
    order = [F.col("release_date").asc_nulls_first(), F.col("id").asc()]
    return _ranked_top(movies, order, n).select(
        "rank", "id", "title", "release_date", "popularity", "vote_average", "vote_count"
    )


def top_cast(cast: DataFrame, n: int = 100) -> DataFrame:
    return _ranked_top(cast, [F.col("id").asc()], n).select(
        "rank", "id", "movie_id", "cast_id", "name", "character", "order"
    )


def top_crew(crew: DataFrame, n: int = 100) -> DataFrame:
    return _ranked_top(crew, [F.col("id").asc()], n).select(
        "rank", "id", "movie_id", "department", "job", "name"
    )


def _with_credit_sizes(top: DataFrame, cast: DataFrame, crew: DataFrame) -> DataFrame:
    """Attach cast and crew row counts to a bounded set of movies.

    Only credits of the chosen movies are counted: the top list (at most n
    rows) is broadcast into semi joins, so the credit tables are filtered
    where they are scanned instead of being aggregated in full.
    """
    ids = F.broadcast(top.select(F.col("id").alias("movie_id")))

    def sizes(df: DataFrame, name: str) -> DataFrame:
        return df.select("movie_id").join(ids, "movie_id", "left_semi").groupBy("movie_id").agg(
            F.count(F.lit(1)).alias(name)
        ).withColumnRenamed("movie_id", "id")

    out = top.join(sizes(cast, "cast_size"), "id", "left").join(sizes(crew, "crew_size"), "id", "left")
    return out.withColumn("cast_size", F.coalesce("cast_size", F.lit(0)).cast("bigint")).withColumn(
        "crew_size", F.coalesce("crew_size", F.lit(0)).cast("bigint")
    )


RANK_COLUMNS = ["rank", "id", "title", "popularity", "vote_average", "vote_count", "cast_size", "crew_size"]


def rank_by_popularity(movies: DataFrame, cast: DataFrame, crew: DataFrame,
                       n: int = 100, min_votes: int = 0) -> DataFrame:
    candidates = movies.filter(
        F.col("popularity").isNotNull() & (F.coalesce("vote_count", F.lit(0)) >= min_votes)
    )
    top = _ranked_top(candidates, [F.col("popularity").desc(), F.col("id").asc()], n)
    return _with_credit_sizes(top, cast, crew).select(*RANK_COLUMNS)


def rank_by_rating(movies: DataFrame, cast: DataFrame, crew: DataFrame,
                   n: int = 100, min_votes: int = 100) -> DataFrame:
    candidates = movies.filter(
        F.col("vote_average").between(0, 10) & (F.col("vote_count") >= min_votes)
    )
    order = [F.col("vote_average").desc(), F.col("vote_count").desc(), F.col("id").asc()]
    top = _ranked_top(candidates, order, n)
    return _with_credit_sizes(top, cast, crew).select(*RANK_COLUMNS)


def credited_people(credits: DataFrame) -> DataFrame:
    """Distinct (movie_id, name) pairs with a non-blank trimmed name."""
    return (
        credits.select("movie_id", person_name(F.col("name")).alias("name"))
        .filter(F.col("name").isNotNull() & F.col("movie_id").isNotNull())
        .distinct()
    )


def cast_analysis(movies: DataFrame, cast: DataFrame) -> DataFrame:
    """Per performer: films, lead roles and mean popularity, each film counted once."""
    per_film = (
        cast.select("movie_id", person_name(F.col("name")).alias("name"), (F.col("order") == 0).alias("lead"))
        .filter(F.col("name").isNotNull())
        .groupBy("movie_id", "name")
        .agg(F.max(F.coalesce("lead", F.lit(False))).alias("lead"))
    )
    films = movies.select(F.col("id").alias("movie_id"), "popularity")
    joined = per_film.join(films, "movie_id", "inner")
    return joined.groupBy("name").agg(
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.count_if("lead").cast("bigint").alias("lead_roles"),
        F.avg("popularity").alias("mean_popularity"),
    )


def crew_analysis(crew: DataFrame) -> DataFrame:
    """Per (department, job) as stored: credit rows, distinct people and films."""
    return crew.groupBy("department", "job").agg(
        F.count(F.lit(1)).cast("bigint").alias("credits"),
        F.count_distinct(person_name(F.col("name"))).cast("bigint").alias("people"),
        F.count_distinct("movie_id").cast("bigint").alias("movies"),
    )


def dated_movies(movies: DataFrame) -> DataFrame:
    return movies.withColumn("release_day", release_day(F.col("release_date"))).filter(
        F.col("release_day").isNotNull()
    )


def _popularity_by(movies: DataFrame, key, name: str) -> DataFrame:
    return dated_movies(movies).groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.avg("popularity").alias("mean_popularity"),
        F.max("popularity").alias("max_popularity"),
    )


def popularity_by_decade(movies: DataFrame) -> DataFrame:
    decade = (F.floor(F.year("release_day") / 10) * 10).cast("int")
    return _popularity_by(movies, decade, "decade")


def popularity_by_month(movies: DataFrame) -> DataFrame:
    return _popularity_by(movies, F.month("release_day").cast("int"), "month")


def directed_films(movies: DataFrame, crew: DataFrame) -> DataFrame:
    """Distinct (director name, dated movie) pairs with the release day."""
    directors = credited_people(crew.filter(F.col("job") == DIRECTOR_JOB))
    films = dated_movies(movies).select(F.col("id").alias("movie_id"), "release_day")
    return directors.join(films, "movie_id", "inner")


def director_release_patterns(movies: DataFrame, crew: DataFrame) -> DataFrame:
    """Per director: dated films, first and last release, mean gap, commonest month.

    The mean gap between consecutive releases telescopes to
    (last - first) / (films - 1), so no per-director ordering is needed, and
    the commonest month comes from a (name, month) count: two aggregates
    instead of a window over each director's films.
    """
    films = directed_films(movies, crew)
    per_month = films.groupBy("name", F.month("release_day").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    commonest = per_month.groupBy("name").agg(
        # Most films first, then the lowest month.
        F.max(F.struct(F.col("n"), (-F.col("month")).alias("neg_month"))).alias("best")
    ).select("name", (-F.col("best.neg_month")).cast("int").alias("commonest_month"))
    stats = films.groupBy("name").agg(
        F.count(F.lit(1)).cast("bigint").alias("films"),
        F.min("release_day").alias("first_release"),
        F.max("release_day").alias("last_release"),
    )
    gap = F.when(
        F.col("films") > 1,
        F.datediff("last_release", "first_release").cast("double") / (F.col("films") - 1),
    )
    return stats.join(commonest, "name").select(
        "name", "films", "first_release", "last_release", gap.alias("mean_gap_days"), "commonest_month"
    )


def person_filmography(movies: DataFrame, cast: DataFrame, crew: DataFrame) -> DataFrame:
    acted = credited_people(cast).withColumn("acted", F.lit(True))
    worked = credited_people(crew).withColumn("worked", F.lit(True))
    both = acted.join(worked, ["movie_id", "name"], "full")
    years = dated_movies(movies).select(F.col("id").alias("movie_id"), F.year("release_day").alias("year"))
    joined = both.join(years, "movie_id", "left")
    return joined.groupBy("name").agg(
        F.count_if(F.col("acted").isNotNull()).cast("bigint").alias("cast_movies"),
        F.count_if(F.col("worked").isNotNull()).cast("bigint").alias("crew_movies"),
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )


def costar_pairs(cast: DataFrame, min_shared: int = 2) -> DataFrame:
    """Pairs of performers sharing at least ``min_shared`` films.

    A pair can only qualify when both names appear in ``min_shared`` films, so
    performers below that are dropped before pairing the performers of each
    film; a film with a huge cast is paired in blocks (:func:`block_pairs`).
    The pair counts are then a map-side combined aggregate.
    """
    people = credited_people(cast)
    if min_shared > 1:
        degree = people.groupBy("name").agg(F.count(F.lit(1)).alias("films"))
        people = people.join(degree.filter(F.col("films") >= min_shared).select("name"), "name", "left_semi")
    a = people.select("movie_id", F.col("name").alias("name_a"))
    b = people.select("movie_id", F.col("name").alias("name_b"))
    pairs = block_pairs(a, b, "movie_id", "name_a", "name_b").filter(F.col("name_a") < F.col("name_b"))
    return (
        pairs.groupBy("name_a", "name_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("shared_movies"))
        .filter(F.col("shared_movies") >= min_shared)
    )


def director_actor_pairs(cast: DataFrame, crew: DataFrame, min_shared: int = 2) -> DataFrame:
    directors = credited_people(crew.filter(F.col("job") == DIRECTOR_JOB)).withColumnRenamed("name", "director")
    performers = credited_people(cast).withColumnRenamed("name", "performer")
    if min_shared > 1:
        d_deg = directors.groupBy("director").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_shared)
        p_deg = performers.groupBy("performer").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_shared)
        directors = directors.join(d_deg.select("director"), "director", "left_semi")
        performers = performers.join(p_deg.select("performer"), "performer", "left_semi")
    return (
        block_pairs(directors, performers, "movie_id", "director", "performer")
        .groupBy("director", "performer")
        .agg(F.count(F.lit(1)).cast("bigint").alias("shared_movies"))
        .filter(F.col("shared_movies") >= min_shared)
    )


def movie_dashboard_feed(movies: DataFrame, cast: DataFrame, crew: DataFrame) -> DataFrame:
    cast_stats = cast.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("cast_size"),
        F.min(F.when(F.col("order") == 0, F.struct("id", "name"))).alias("lead_row"),
    )
    crew_stats = crew.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("crew_size"),
        F.array_sort(
            F.collect_set(F.when(F.col("job") == DIRECTOR_JOB, person_name(F.col("name"))))
        ).alias("directors"),
    )
    out = (
        movies.join(cast_stats.withColumnRenamed("movie_id", "id"), "id", "left")
        .join(crew_stats.withColumnRenamed("movie_id", "id"), "id", "left")
    )
    return out.select(
        "id", "title", release_day(F.col("release_date")).alias("release_day"),
        "popularity", "vote_average", "vote_count",
        F.coalesce("cast_size", F.lit(0)).cast("bigint").alias("cast_size"),
        F.coalesce("crew_size", F.lit(0)).cast("bigint").alias("crew_size"),
        F.coalesce("directors", F.array().cast("array<string>")).alias("directors"),
        person_name(F.col("lead_row.name")).alias("lead"),
    )


def cast_overlap_topk(cast: DataFrame, k: int = 5) -> DataFrame:
    """For each film, the ``k`` films whose casts overlap it most by Jaccard similarity.

    Only pairs that can be among a film's best are built; see :mod:`marquee.operators.overlap`.
    """
    return most_overlapping(credited_people(cast), k).select(
        "movie_id", F.col("rank").cast("int"), "other_id", F.col("shared").cast("bigint"), F.col("jaccard").cast("double")
    )


# DuckDB SQL stating the expected results, over views named after the tables.

_DAY = """CASE WHEN regexp_full_match(trim(release_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND substr(trim(release_date, ' '), 1, 4) <> '0000'
           THEN CAST(try_strptime(trim(release_date, ' '), '%Y-%m-%d') AS DATE) END"""

TOP_MOVIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY release_date ASC NULLS FIRST, id) AS INTEGER) AS rank,
       id, title, release_date, popularity, vote_average, vote_count
FROM catalog_movies ORDER BY release_date ASC NULLS FIRST, id LIMIT 100
"""

TOP_CAST_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS INTEGER) AS rank, id, movie_id, cast_id, name, "character", "order"
FROM catalog_cast ORDER BY id LIMIT 100
"""

TOP_CREW_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS INTEGER) AS rank, id, movie_id, department, job, name
FROM catalog_crew ORDER BY id LIMIT 100
"""

_SIZES = """
cs AS (SELECT movie_id, COUNT(*) AS n FROM catalog_cast GROUP BY movie_id),
rs AS (SELECT movie_id, COUNT(*) AS n FROM catalog_crew GROUP BY movie_id)"""

RANK_BY_POPULARITY_SQL = f"""
WITH top AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY popularity DESC, id) AS INTEGER) AS rank
  FROM catalog_movies WHERE popularity IS NOT NULL AND coalesce(vote_count, 0) >= 0
  ORDER BY popularity DESC, id LIMIT 100), {_SIZES}
SELECT rank, id, title, popularity, vote_average, vote_count,
       coalesce(cs.n, 0) AS cast_size, coalesce(rs.n, 0) AS crew_size
FROM top LEFT JOIN cs ON cs.movie_id = top.id LEFT JOIN rs ON rs.movie_id = top.id
"""

RANK_BY_RATING_SQL = f"""
WITH top AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY vote_average DESC, vote_count DESC, id) AS INTEGER) AS rank
  FROM catalog_movies WHERE vote_average BETWEEN 0 AND 10 AND vote_count >= 100
  ORDER BY vote_average DESC, vote_count DESC, id LIMIT 100), {_SIZES}
SELECT rank, id, title, popularity, vote_average, vote_count,
       coalesce(cs.n, 0) AS cast_size, coalesce(rs.n, 0) AS crew_size
FROM top LEFT JOIN cs ON cs.movie_id = top.id LEFT JOIN rs ON rs.movie_id = top.id
"""

CAST_ANALYSIS_SQL = """
WITH c AS (SELECT movie_id, trim(name, ' ') AS name, bool_or(coalesce("order" = 0, false)) AS lead
           FROM catalog_cast WHERE trim(name, ' ') <> '' GROUP BY 1, 2)
SELECT c.name, COUNT(*) AS movies, COUNT(*) FILTER (WHERE lead) AS lead_roles, AVG(m.popularity) AS mean_popularity
FROM c JOIN catalog_movies m ON m.id = c.movie_id GROUP BY c.name
"""

CREW_ANALYSIS_SQL = """
SELECT department, job, COUNT(*) AS credits,
       COUNT(DISTINCT CASE WHEN trim(name, ' ') <> '' THEN trim(name, ' ') END) AS people,
       COUNT(DISTINCT movie_id) AS movies
FROM catalog_crew GROUP BY department, job
"""

POPULARITY_BY_DECADE_SQL = f"""
WITH d AS (SELECT popularity, {_DAY} AS day FROM catalog_movies)
SELECT CAST(floor(year(day) / 10) * 10 AS INTEGER) AS decade, COUNT(*) AS movies,
       AVG(popularity) AS mean_popularity, MAX(popularity) AS max_popularity
FROM d WHERE day IS NOT NULL GROUP BY 1
"""

POPULARITY_BY_MONTH_SQL = f"""
WITH d AS (SELECT popularity, {_DAY} AS day FROM catalog_movies)
SELECT CAST(month(day) AS INTEGER) AS month, COUNT(*) AS movies,
       AVG(popularity) AS mean_popularity, MAX(popularity) AS max_popularity
FROM d WHERE day IS NOT NULL GROUP BY 1
"""

DIRECTOR_RELEASE_PATTERNS_SQL = f"""
WITH d AS (SELECT DISTINCT trim(name, ' ') AS name, movie_id FROM catalog_crew
           WHERE job = 'Director' AND trim(name, ' ') <> ''),
f AS (SELECT d.name, m.id, {_DAY} AS day FROM d JOIN catalog_movies m ON m.id = d.movie_id),
g AS (SELECT * FROM f WHERE day IS NOT NULL),
gaps AS (SELECT name, day - LAG(day) OVER (PARTITION BY name ORDER BY day, id) AS gap FROM g),
months AS (SELECT name, month(day) AS month, COUNT(*) AS n FROM g GROUP BY 1, 2),
best AS (SELECT name, CAST(arg_max(month, n * 100 - month) AS INTEGER) AS commonest_month FROM months GROUP BY 1)
SELECT g.name, COUNT(*) AS films, MIN(day) AS first_release, MAX(day) AS last_release,
       (SELECT AVG(gap) FROM gaps WHERE gaps.name = g.name) AS mean_gap_days, best.commonest_month
FROM g JOIN best ON best.name = g.name GROUP BY g.name, best.commonest_month
"""

PERSON_FILMOGRAPHY_SQL = f"""
WITH a AS (SELECT DISTINCT trim(name, ' ') AS name, movie_id FROM catalog_cast WHERE trim(name, ' ') <> ''),
w AS (SELECT DISTINCT trim(name, ' ') AS name, movie_id FROM catalog_crew WHERE trim(name, ' ') <> ''),
u AS (SELECT name, movie_id FROM a UNION SELECT name, movie_id FROM w),
y AS (SELECT id, year({_DAY}) AS yr FROM catalog_movies)
SELECT u.name,
       (SELECT COUNT(*) FROM a WHERE a.name = u.name) AS cast_movies,
       (SELECT COUNT(*) FROM w WHERE w.name = u.name) AS crew_movies,
       COUNT(*) AS movies, CAST(MIN(y.yr) AS INTEGER) AS first_year, CAST(MAX(y.yr) AS INTEGER) AS last_year
FROM u LEFT JOIN y ON y.id = u.movie_id GROUP BY u.name
"""

COSTAR_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT movie_id, trim(name, ' ') AS name FROM catalog_cast WHERE trim(name, ' ') <> '')
SELECT a.name AS name_a, b.name AS name_b, COUNT(*) AS shared_movies
FROM p a JOIN p b ON a.movie_id = b.movie_id AND a.name < b.name
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

DIRECTOR_ACTOR_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT movie_id, trim(name, ' ') AS name FROM catalog_crew
           WHERE job = 'Director' AND trim(name, ' ') <> ''),
p AS (SELECT DISTINCT movie_id, trim(name, ' ') AS name FROM catalog_cast WHERE trim(name, ' ') <> '')
SELECT d.name AS director, p.name AS performer, COUNT(*) AS shared_movies
FROM d JOIN p ON d.movie_id = p.movie_id GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

MOVIE_DASHBOARD_FEED_SQL = f"""
WITH cs AS (SELECT movie_id, COUNT(*) AS n, arg_min(name, id) FILTER (WHERE "order" = 0) AS lead
            FROM catalog_cast GROUP BY movie_id),
rs AS (SELECT movie_id, COUNT(*) AS n,
              list_sort(list_distinct(list(trim(name, ' ')) FILTER (WHERE job = 'Director' AND trim(name, ' ') <> ''))) AS directors
       FROM catalog_crew GROUP BY movie_id)
SELECT m.id, m.title, {_DAY} AS release_day, m.popularity, m.vote_average, m.vote_count,
       coalesce(cs.n, 0) AS cast_size, coalesce(rs.n, 0) AS crew_size,
       coalesce(rs.directors, []) AS directors, nullif(trim(cs.lead, ' '), '') AS lead
FROM catalog_movies m LEFT JOIN cs ON cs.movie_id = m.id LEFT JOIN rs ON rs.movie_id = m.id
"""

CAST_OVERLAP_TOPK_SQL = """
WITH p AS (SELECT DISTINCT movie_id, trim(name, ' ') AS name FROM catalog_cast WHERE trim(name, ' ') <> ''),
n AS (SELECT movie_id, COUNT(*) AS n FROM p GROUP BY 1),
s AS (SELECT a.movie_id, b.movie_id AS other_id, COUNT(*) AS shared
      FROM p a JOIN p b ON a.name = b.name AND a.movie_id <> b.movie_id GROUP BY 1, 2),
j AS (SELECT s.*, s.shared / (na.n + nb.n - s.shared) AS jaccard
      FROM s JOIN n na ON na.movie_id = s.movie_id JOIN n nb ON nb.movie_id = s.other_id),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY jaccard DESC, other_id) AS INTEGER) AS rank FROM j)
SELECT movie_id, rank, other_id, shared, jaccard FROM r WHERE rank <= 5
"""
