"""Probable duplicates against a comparison of all pairs.  Titles are random letters, made up for the test."""

import random
from itertools import combinations

from marquee.operators.fuzzy import close_titles, fuzzy_duplicate_movies


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_pairs_equal_a_comparison_of_all(spark):
    rng = random.Random(7)
    titles = ["!!", "!?", "a", "ab", "abc", "!!"]
    for size in (3, 5, 8, 13):
        base = [rng.choice("abcd") for _ in range(size)]
        for _ in range(25):
            title = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(title) + 1)
                title[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
            titles.append("".join(title) or "z")
    days = ["2020-05-01", "2020-05-02", "", None]
    movies = [(i, t, days[0] if i < 6 else rng.choice(days)) for i, t in enumerate(titles)]
    people = spark.createDataFrame([(0, "Ann"), (5, " ann"), (5, "Bo")], "movie_id long, name string")
    found = fuzzy_duplicate_movies(spark.createDataFrame(movies, "id long, title string, release_date string"), people, people)
    rows = {(r.id_a, r.id_b): r for r in found.collect()}
    expected = {
        (a[0], b[0]) for a, b in combinations(movies, 2)
        if a[2] and b[2] and (a[1] == b[1] or (a[2] == b[2] and _edits(a[1], b[1]) <= 2))
    }
    assert set(rows) == expected and found.count() == len(expected)
    assert rows[0, 5].reason == "same_title_key" and rows[0, 5].title_distance == 0


def test_no_table_of_title_pieces_is_broadcast(spark, tmp_path):
    # A stored table is small on disk; its titles' pieces are many times larger.
    folder = str(tmp_path / "movies")
    spark.createDataFrame([(1, "Ab", "2020-05-01"), (2, "Abc", "2020-05-01")], "id long, title string, release_date string").write.parquet(folder)
    pairs = close_titles(spark.read.parquet(folder))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [(r.id_a, r.id_b) for r in pairs.collect()] == [(1, 2)]
