"""Catalogue queries against DuckDB SQL that states their results."""

import duckdb
import pytest

from helpers import as_counter, assert_same, rows_of
from marquee.operators import analytics as a
from marquee.operators import quality as q
from marquee.plans import jobs

TABLES = ["catalog_movies", "catalog_cast", "catalog_crew"]

CASES = {
    "count_movies": q.COUNT_MOVIES_SQL,
    "count_movies_with_cast": q.COUNT_MOVIES_WITH_CAST_SQL,
    "count_movies_with_crew": q.COUNT_MOVIES_WITH_CREW_SQL,
    "movies_with_both": q.MOVIES_WITH_BOTH_SQL,
    "coverage_report": q.COVERAGE_REPORT_SQL,
    "distinct_credited_ids": q.DISTINCT_CREDITED_IDS_SQL,
    "orphan_credits": q.ORPHAN_CREDITS_SQL,
    "data_validation": q.DATA_VALIDATION_SQL,
    "clean_movies": q.CLEAN_MOVIES_SQL,
    "clean_cast": q.CLEAN_CAST_SQL,
    "clean_crew": q.CLEAN_CREW_SQL,
    "top_movies": a.TOP_MOVIES_SQL,
    "top_cast": a.TOP_CAST_SQL,
    "top_crew": a.TOP_CREW_SQL,
    "rank_by_popularity": a.RANK_BY_POPULARITY_SQL,
    "rank_by_rating": a.RANK_BY_RATING_SQL,
    "cast_analysis": a.CAST_ANALYSIS_SQL,
    "crew_analysis": a.CREW_ANALYSIS_SQL,
    "popularity_by_decade": a.POPULARITY_BY_DECADE_SQL,
    "popularity_by_month": a.POPULARITY_BY_MONTH_SQL,
    "director_release_patterns": a.DIRECTOR_RELEASE_PATTERNS_SQL,
    "person_filmography": a.PERSON_FILMOGRAPHY_SQL,
    "costar_pairs": a.COSTAR_PAIRS_SQL,
    "director_actor_pairs": a.DIRECTOR_ACTOR_PAIRS_SQL,
    "movie_dashboard_feed": a.MOVIE_DASHBOARD_FEED_SQL,
    "cast_overlap_topk": a.CAST_OVERLAP_TOPK_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    actual = rows_of(getattr(jobs, name)(spark, folder))
    expected = as_counter(duck(folder, CASES[name]))
    assert_same(actual, expected, name)
