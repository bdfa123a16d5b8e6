"""The compact history of snapshots against the snapshots themselves."""

import json
from collections import defaultdict

import pytest

from helpers import as_counter, assert_same, rows_of
from marquee.operators.snapshot import MOVIE_COLUMNS
from marquee.plans import jobs, snapshot_history
from marquee.session import materialize


def _runs(polls, movies, credits):
    """Runs of equal versions, one film and poll at a time."""
    films = defaultdict(dict)
    for poll, film, title, day in movies:
        films[film][poll] = (title, day, *[tuple(kind[poll, film]) for kind in credits])
    rows = []
    for film, versions in films.items():
        before = None
        for poll in polls:
            version = versions.get(poll)
            if version is not None and version == before:
                rows[-1][2:4] = poll, rows[-1][3] + 1
            elif version is not None:
                rows.append([film, poll, poll, 1, *version[:2], *map(len, version[2:])])
            before = version
    return as_counter(tuple(r) for r in rows)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_history_gives_back_every_snapshot(spark, data_root, sample, tmp_path):
    folder, root = f"{data_root}/{sample}", str(tmp_path / "history")
    load = jobs.poll_load(spark, folder)
    stored = {"movies": materialize(load.snapshot_movies), "cast": materialize(load.snapshot_cast), "crew": materialize(load.snapshot_crew)}
    credits = []
    for kind in ("cast", "crew"):
        lists = defaultdict(list)
        for row in sorted(stored[kind].collect(), key=lambda r: (r.poll_id, r.id)):
            lists[row.poll_id, row.movie_id].append(tuple(row)[3:])
        credits.append(lists)
    starts = {(r.polled_at, r.poll_id) for r in load.listing_pages.select("polled_at", "poll_id").collect()}
    polls = [poll for _, poll in sorted(starts)]
    expected = _runs(polls, stored["movies"].select("poll_id", "id", "title", "release_date").collect(), credits)
    assert_same(rows_of(snapshot_history.snapshot_history(spark, folder, root)), expected, sample)

    for poll in (polls[0], polls[len(polls) // 2], polls[-1]):
        back = snapshot_history.read_poll(spark, root, poll)
        for name, df in back.items():
            assert_same(rows_of(df), rows_of(stored[name].filter(f"poll_id = {poll}").drop("poll_id").select(*df.columns)), f"{name} of {poll}")
    assert back["movies"].columns == MOVIE_COLUMNS


def test_a_missing_poll_or_another_version_ends_a_run(spark):
    # Made-up versions of one film: the same in polls 1 and 2, absent from 3, changed in 5, back in 6.
    rows = [(1, 7, 11, "A"), (2, 7, 12, "A"), (4, 7, 14, "A"), (5, 7, 15, None), (6, 7, 16, "A"), (6, 8, 16, None)]
    frame = spark.createDataFrame([(*r, "", None, "x") for r in rows], "seq int, id long, poll_id long, title string, release_date string, cast_list string, crew_list string")
    found = snapshot_history.with_first_polls(frame).select("id", "poll_id", "first_poll_id")
    assert rows_of(found) == as_counter([(7, 11, 11), (7, 12, 11), (7, 14, 14), (7, 15, 15), (7, 16, 16), (8, 16, 16)])
