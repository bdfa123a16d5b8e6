"""Weekly charts, the word index and the archive of responses against plain-Python versions."""

import hashlib
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import as_counter, assert_same, rows_of
from marquee.operators.chart import weekly_chart
from marquee.operators.search import word_index
from marquee.plans import archive, jobs, search_index
from marquee.sources.landed import Catalog

SAMPLES = ["sf0.001", "odd"]


def _chart(firsts):
    best = defaultdict(dict)
    for poll_at, film, popularity in firsts:
        if popularity is not None:
            week = (poll_at - timedelta(days=poll_at.weekday())).date()
            best[week][film] = max(popularity, best[week].get(film, popularity))
    ranks, rows = defaultdict(dict), []
    for week in sorted(best):
        for rank, (film, popularity) in enumerate(sorted(best[week].items(), key=lambda x: (-x[1], x[0])), 1):
            before = ranks[film].get(week - timedelta(days=7))
            ranks[film][week] = rank
            rows.append((week, film, popularity, rank, before, min(ranks[film].values()), len(ranks[film])))
    return as_counter(rows)


@pytest.mark.parametrize("sample", SAMPLES)
def test_weekly_chart(spark, data_root, sample):
    from marquee.operators import listing

    folder = f"{data_root}/{sample}"
    firsts = listing.first_occurrence(listing.listing_elements(Catalog(spark, folder).listing_pages))
    expected = _chart(firsts.select("polled_at", "id", "popularity").collect())
    assert_same(rows_of(jobs.weekly_chart(spark, folder)), expected, sample)


def test_chart_with_a_gap_ties_and_week_ends(spark):
    monday = datetime(2025, 7, 7)
    rows = [(monday - timedelta(seconds=1), 1, 5.0), (monday, 1, 5.0), (monday, 2, 5.0), (monday + timedelta(days=6, hours=23), 2, 7.0),
            (monday + timedelta(days=14), 2, 1.0), (monday, 3, None)]
    chart = weekly_chart(spark.createDataFrame(rows, "polled_at timestamp, id long, popularity double"))
    assert rows_of(chart) == _chart(rows)
    assert weekly_chart(spark.createDataFrame([], "polled_at timestamp, id long, popularity double")).count() == 0


def _words(text):
    lowered = "".join(c.lower()[0] for c in unicodedata.normalize("NFC", text or ""))
    spaced = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in lowered)
    return set(re.findall("[^ ]+", spaced))


def _index(movies, cast, crew):
    found = defaultdict(lambda: [False] * 3)
    stored = {i for i, _ in movies}
    for place, rows in enumerate((movies, cast, crew)):
        for film, text in rows:
            for word in _words(text) if film in stored else ():
                found[word, film][place] = True
    films = Counter(word for word, _ in found)
    return as_counter((word, film, *places, films[word]) for (word, film), places in found.items())


@pytest.mark.parametrize("sample", SAMPLES)
def test_search_index(spark, data_root, sample, tmp_path):
    folder = f"{data_root}/{sample}"
    cat = Catalog(spark, folder)
    expected = _index(cat.movies.select("id", "title").collect(), *[t.select("movie_id", "name").collect() for t in (cat.cast, cat.crew)])
    index = search_index.build_search_index(spark, folder, str(tmp_path / "index"))
    assert_same(rows_of(index.select("word", "movie_id", "in_title", "in_cast", "in_crew", "films")), expected, sample)


def test_films_are_found_by_every_spelling(spark, tmp_path):
    movies = [(1, "Die STRASSE İΣ"), (2, "Café-Noir"), (3, None), (4, "...")]
    people = [(1, "Ann Noir"), (3, "ann"), (9, "Ann")]  # film 9 is not stored
    frames = [spark.createDataFrame(rows, schema) for rows, schema in
              ((movies, "id long, title string"), (people, "movie_id long, name string"), ([], "movie_id long, name string"))]
    index = word_index(*frames)
    assert rows_of(index.select("word", "movie_id", "in_title", "in_cast", "in_crew", "films")) == _index(movies, people, [])
    root = str(tmp_path / "index")
    index.write.parquet(f"{root}/v=00000001")

    def found(text):
        return {r.movie_id for r in search_index.find_films(spark, root, text).collect()}

    assert (found("ANN"), found("café"), found("noir, ann"), found("cafe"), found("?")) == ({1, 3}, {2}, {1}, set(), set())


@pytest.mark.parametrize("sample", SAMPLES)
def test_archive_keeps_each_body_once(spark, data_root, sample, tmp_path):
    folder, root = f"{data_root}/{sample}", str(tmp_path / "archive")
    cat = Catalog(spark, folder)
    landed = {"listing_pages": cat.listing_pages, "credit_responses": cat.credit_responses}
    expected, once = defaultdict(lambda: [0, 0]), {}
    for place, (name, df) in enumerate(landed.items()):
        once[name] = {tuple(r[c] for c in archive.KEYS[name]): tuple(r) for r in df.collect()}
        for row in once[name].values():
            if row[-1] is not None:
                expected[row[-1].encode()][place] += 1
    # Half of the polls are archived first; later runs add only the rest.
    archive.archive({name: df.filter(F.col("poll_id") % 2 == 0) for name, df in landed.items()}, root)
    for _ in range(2):
        result = rows_of(archive.archive_responses(spark, folder, root))
        assert_same(result, as_counter((hashlib.sha256(b).hexdigest(), len(b), *n) for b, n in expected.items()), sample)
    for name, df in landed.items():
        assert_same(rows_of(archive.restore(spark, root, name, df.schema)), as_counter(once[name].values()), name)


def test_first_archive_does_not_move_responses_to_look_for_known_ones(spark, data_root, tmp_path):
    pages = Catalog(spark, f"{data_root}/sf0.001").listing_pages
    known = archive._read(spark, str(tmp_path), "listing_pages", archive._light(pages.schema))
    lacking = archive._lacking(pages, known, archive.KEYS["listing_pages"])
    assert "Join" not in lacking._jdf.queryExecution().optimizedPlan().toString()
    assert lacking.count() == pages.count()
