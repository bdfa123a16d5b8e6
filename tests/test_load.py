"""The load (listing, credits, id resolution, snapshots) against a plain-Python loader."""

import pytest

from brute_load import BruteLoad
from helpers import as_counter, assert_same, rows_of
from marquee.plans import jobs

SAMPLES = ["sf0.001", "odd", "sf0.01"]

CHECKS = [
    "response_filter", "flatten_listing", "parse_credits", "dedup_by_credits", "allocate_ids",
    "reject_bad_movies", "snapshot_movies", "snapshot_cast", "snapshot_crew", "load_counts",
    "dedup_counts", "reject_bad_credit_lists",
]


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, BruteLoad(folder)


@pytest.mark.parametrize("name", CHECKS)
def test_matches_plain_loader(spark, sample, name):
    folder, brute = sample
    actual = rows_of(getattr(jobs, name)(spark, folder))
    expected = as_counter(getattr(brute, name)())
    assert_same(actual, expected, name)
