"""Graph, approximate and text queries against exact plain-Python answers."""

import json
import unicodedata
from collections import Counter, defaultdict, deque

import pyarrow.parquet as pq
import pytest

from helpers import as_counter, assert_same, rows_of
from marquee.operators.fuzzy import normal_title_text
from marquee.plans import jobs, publish


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def films_of(folder):
    films = defaultdict(set)
    for r in table(folder, "catalog_cast"):
        n = (r["name"] or "").strip(" ")
        if n and r["movie_id"] is not None:
            films[r["movie_id"]].add(n)
    return films


def neighbours(films):
    nb = defaultdict(set)
    people = set()
    for names in films.values():
        people |= names
        for a in names:
            nb[a] |= names - {a}
    return people, nb


def test_costar_components(spark, folder):
    people, nb = neighbours(films_of(folder))
    comp = {}
    for p in sorted(people):
        if p in comp:
            continue
        seen, queue = {p}, deque([p])
        while queue:
            for q in nb[queue.popleft()]:
                if q not in seen:
                    seen.add(q)
                    queue.append(q)
        label = min(seen)
        for q in seen:
            comp[q] = (label, len(seen))
    expected = [(p, c, n) for p, (c, n) in comp.items()]
    assert_same(rows_of(jobs.costar_components(spark, folder)), as_counter(expected), "costar_components")


def test_degrees_of_separation(spark, folder):
    films = films_of(folder)
    people, nb = neighbours(films)
    count = Counter(n for names in films.values() for n in names)
    source = min(count, key=lambda n: (-count[n], n))
    dist, queue = {source: 0}, deque([source])
    while queue:
        p = queue.popleft()
        for q in nb[p]:
            if q not in dist:
                dist[q] = dist[p] + 1
                queue.append(q)
    assert_same(rows_of(jobs.degrees_of_separation(spark, folder)), as_counter(dist.items()), "degrees")


def test_actor_centrality(spark, folder):
    people, nb = neighbours(films_of(folder))
    people = sorted(people)
    n = len(people)
    rank = {p: 1 / n for p in people}
    for _ in range(300):
        dangling = sum(rank[p] for p in people if not nb[p])
        rank = {p: 0.15 / n + 0.85 * (sum(rank[q] / len(nb[q]) for q in nb[p]) + dangling / n) for p in people}
    got = {r["name"]: r["rank"] for r in jobs.actor_centrality(spark, folder).collect()}
    assert set(got) == set(people)
    assert abs(sum(got.values()) - 1) < 1e-6
    worst = max(abs(got[p] - rank[p]) / rank[p] for p in people)
    assert worst < 1e-4


def test_distinct_people_approx(spark, folder):
    names = {(r["name"] or "").strip(" ") for t in ("catalog_cast", "catalog_crew") for r in table(folder, t)} - {""}
    est = jobs.distinct_people_approx(spark, folder).collect()[0][0]
    assert abs(est - len(names)) <= 0.02 * len(names)


def test_popularity_quantiles_approx(spark, folder):
    values = sorted(r["popularity"] for r in table(folder, "catalog_movies") if r["popularity"] is not None)
    n = len(values)
    rows = jobs.popularity_quantiles_approx(spark, folder).collect()
    assert sorted(r["q"] for r in rows) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        # Within 1% of n, or within one rank of q * n where 1% of n is less than a rank.
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= max(0.01 * n, 1)


def test_frequent_names_approx(spark, folder):
    names = [(r["name"] or "").strip(" ") for r in table(folder, "catalog_cast")]
    names = [x for x in names if x]
    n, exact = len(names), Counter(names)
    got = {r["name"]: r["credits_estimate"] for r in jobs.frequent_names_approx(spark, folder).collect()}
    assert len(got) <= 20
    for name, c in exact.items():
        if c > 0.01 * n:
            assert name in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * n
        assert exact[name] >= 0.005 * n


def test_title_variant_groups(spark, folder):
    groups = defaultdict(list)
    for r in table(folder, "catalog_movies"):
        if r["title"] is None:
            continue
        form = normal_title_text(r["title"])
        if form:
            groups[form].append(r)
    expected = [(f, len(rs), len({r["title"] for r in rs}), min(r["id"] for r in rs))
                for f, rs in groups.items() if len({r["title"] for r in rs}) >= 2]
    assert_same(rows_of(jobs.title_variant_groups(spark, folder)), as_counter(expected), "title_variant_groups")


def test_normal_title_text():
    # Made-up titles: decomposed accent, odd spacing, a dotted capital I.
    assert normal_title_text("  Café  Noir ") == unicodedata.normalize("NFC", "café noir")
    assert normal_title_text("İstanbul") == "istanbul"


def test_export_json_records_round_trip(spark, folder, tmp_path):
    out = str(tmp_path / "export")
    records = publish.export_json_records(spark, folder, out_dir=out)
    rows = {r["id"]: json.loads(r["record"]) for r in records.collect()}
    source = {r["id"]: r for r in table(folder, "catalog_movies")}
    assert rows.keys() == source.keys()
    for i, rec in rows.items():
        assert set(rec) == {"id", "title", "release_date", "popularity", "vote_average", "vote_count"}
        assert rec == source[i]
    written = [json.loads(line) for line in spark.read.text(out).toPandas()["value"]]
    assert len(written) == len(source)


def test_top_endpoint_serves_json_array(spark, folder):
    payload = json.loads(publish.serve_endpoint(jobs.top_cast(spark, folder)))
    assert len(payload) == min(100, len(table(folder, "catalog_cast")))
    assert all(set(r) == {"id", "movie_id", "cast_id", "name", "character", "order"} for r in payload)
    assert [r["id"] for r in payload] == sorted(r["id"] for r in payload)
