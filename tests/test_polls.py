"""Poll figures, rejects and histories against plain-Python answers."""

from collections import defaultdict

import pytest

from brute_load import BruteLoad
from helpers import as_counter, assert_same, rows_of
from marquee.plans import jobs, publish


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, BruteLoad(folder)


def test_rebuild_all_snapshots_figures(spark, sample, tmp_path):
    folder, brute = sample
    actual = rows_of(publish.rebuild_all_snapshots(spark, folder, root=str(tmp_path / "snap")))
    assert_same(actual, as_counter(brute.summaries()), "rebuild_all_snapshots")


def test_run_etl_publishes_newest_poll(spark, sample, tmp_path):
    folder, brute = sample
    root = str(tmp_path / "snap")
    summary = publish.run_etl(spark, folder, root=root).collect()
    newest = brute.newest_poll()
    expected = [r for r in brute.summaries() if r[0] == newest]
    assert_same(as_counter(summary), as_counter(expected), "run_etl")
    movies = publish.current_snapshot(spark, root, "movies").drop("run_id")
    want = [m for m in brute.snapshot_movies() if m[0] == newest]
    got = rows_of(movies.select("poll_id", "id", "title", "release_date", "popularity", "vote_average", "vote_count"))
    assert_same(got, as_counter(want), "published movies")


def test_rerun_gives_same_rows(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    root = str(tmp_path / "snap")
    first = rows_of(publish.run_etl(spark, folder, root=root))
    second = rows_of(publish.run_etl(spark, folder, root=root))
    assert first == second
    cols = ["poll_id", "id", "movie_id", "cast_id", "name", "character", "order"]
    runs = publish.read_runs(spark, root).select("run_id").collect()
    assert len(runs) == 2
    tables = [
        rows_of(publish.read_snapshot_table(spark, root, "cast").filter(f"run_id = '{r.run_id}'").select(*cols))
        for r in runs
    ]
    assert tables[0] == tables[1]


def test_load_rejects(spark, sample):
    folder, brute = sample
    pages = [(k[0], "page", k[1], None, None, None, p["outcome"]) for k, p in brute.pages.items() if p["outcome"] != "ok"]
    movies = [(r[0], "movie", r[1], r[2], r[3], r[4], r[5]) for r in brute.reject_bad_movies()]
    lists = [(p, kind, None, None, mid, occ, "null_member") for p, kind, mid, occ in brute.list_rejects]
    assert_same(rows_of(jobs.load_rejects(spark, folder)), as_counter(pages + movies + lists), "load_rejects")


def test_first_occurrence_and_groups(spark, sample):
    folder, brute = sample
    firsts = [(e["poll_id"], e["id"], e["page"], e["pos"], e["title"], e["release_date"], e["popularity"],
               e["vote_average"], e["vote_count"], e["absent"]) for e in brute.listed if e["occ"] == 0]
    assert_same(rows_of(jobs.first_occurrence(spark, folder)), as_counter(firsts), "first_occurrence")
    groups = defaultdict(list)
    for e in brute.listed:
        groups[(e["poll_id"], e["id"])].append((e["page"], e["pos"]))
    expected = []
    for (poll, i), pos in groups.items():
        pos.sort()
        expected.append((poll, i, len(pos), pos[0][0], pos[0][1], pos))
    assert_same(rows_of(jobs.group_occurrences(spark, folder)), as_counter(expected), "group_occurrences")


def test_enrich_and_signatures(spark, sample):
    folder, brute = sample
    enriched = [
        (e["poll_id"], e["id"], e["occ"], e["page"], e["pos"], e["fetch_ok"],
         [(m["cast_id"], m["name"], m["character"], m["order"]) for m in e["cast_members"]],
         [(m["department"], m["job"], m["name"]) for m in e["crew_members"]])
        for e in brute.listed
    ]
    assert_same(rows_of(jobs.enrich_with_credits(spark, folder)), as_counter(enriched), "enrich_with_credits")
    sigs = [(e["poll_id"], e["id"], e["occ"], e["cast_sig"], e["crew_sig"]) for e in brute.listed]
    assert_same(rows_of(jobs.credit_signatures(spark, folder)), as_counter(sigs), "credit_signatures")


def test_fetch_health(spark, sample):
    folder, brute = sample
    out = {}
    for (poll, _), p in brute.pages.items():
        row = out.setdefault(poll, dict(pages=0, ok=0, no_response=0, http_error=0, bad_json=0, no_results=0))
        row["pages"] += 1
        row[p["outcome"]] += 1
    expected = []
    for poll, r in out.items():
        reqs = [c for k, c in brute.credits.items() if k[0] == poll]
        missing = sum(1 for e in brute.listed if e["poll_id"] == poll and (poll, e["id"], e["occ"]) not in brute.credits)
        expected.append((poll, brute.polled_at[poll], r["pages"], r["ok"], r["no_response"], r["http_error"],
                         r["bad_json"], r["no_results"], len(reqs), sum(not c["fetch_ok"] for c in reqs), missing))
    assert_same(rows_of(jobs.fetch_health(spark, folder)), as_counter(expected), "fetch_health")


def _latest_state(brute):
    best, seen = {}, defaultdict(set)
    for e in brute.listed:
        if e["occ"] != 0:
            continue
        key = (brute.polled_at[e["poll_id"]], e["poll_id"])
        seen[e["id"]].add(e["poll_id"])
        if e["id"] not in best or key > best[e["id"]][0]:
            best[e["id"]] = (key, e)
    return [(i, e["poll_id"], k[0], e["title"], e["release_date"], e["popularity"], e["vote_average"],
             e["vote_count"], len(seen[i])) for i, (k, e) in best.items()]


def test_latest_movie_state_upsert(spark, sample, tmp_path):
    folder, brute = sample
    table = str(tmp_path / "state")
    first = rows_of(publish.latest_movie_state(spark, folder, table=table))
    assert_same(first, as_counter(_latest_state(brute)), "latest_movie_state")
    again = rows_of(publish.latest_movie_state(spark, folder, table=table))
    assert again == first


def test_popularity_changes(spark, sample):
    folder, brute = sample
    rows = [e for e in brute.listed if e["occ"] == 0 and e["popularity"] is not None]
    rows.sort(key=lambda e: (e["id"], brute.polled_at[e["poll_id"]], e["poll_id"]))
    expected, prev = [], {}
    for e in rows:
        p = prev.get(e["id"])
        expected.append((e["poll_id"], e["id"], brute.polled_at[e["poll_id"]], e["popularity"],
                         p["poll_id"] if p else None, p["popularity"] if p else None,
                         e["popularity"] - p["popularity"] if p else None))
        prev[e["id"]] = e
    assert_same(rows_of(jobs.popularity_changes(spark, folder)), as_counter(expected), "popularity_changes")


def test_variant_rate_by_movie(spark, sample):
    folder, brute = sample
    per = defaultdict(lambda: [set(), 0, 0, 0])
    for e in brute.listed:
        r = per[e["id"]]
        r[0].add(e["poll_id"])
        r[1] += 1
        r[2] += e["outcome"] == "duplicate"
        r[3] += e["outcome"] == "variant"
    expected = [(i, len(r[0]), r[1], r[2], r[3], r[3] / (r[2] + r[3]) if r[2] + r[3] else None)
                for i, r in per.items()]
    assert_same(rows_of(jobs.variant_rate_by_movie(spark, folder)), as_counter(expected), "variant_rate_by_movie")
