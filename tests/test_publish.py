"""Publishing and inserting again changes nothing."""

import uuid

import pytest
from pyspark.sql import functions as F

from marquee.operators import history
from marquee.operators.snapshot import PollLoad
from marquee.plans import publish
from marquee.session import checkpoint_dir, materialize
from marquee.sources.landed import Catalog


def test_replayed_and_failed_batches_publish_once(spark, data_root, monkeypatch):
    cat = Catalog(spark, f"{data_root}/sf0.001")
    poll = history.newest_polls(cat.listing_pages, 1)[0]
    pages = cat.listing_pages.filter(F.col("poll_id") == poll)
    load = PollLoad(pages, cat.credit_responses.filter(F.col("poll_id") == poll), materialize=materialize, keep=publish.PUBLISH_KEEP)
    polls = pages.groupBy("poll_id").agg(F.min("polled_at").alias("polled_at"))
    root = f"{checkpoint_dir(spark)}/replay-{uuid.uuid4().hex[:8]}"

    with monkeypatch.context() as patch:  # the first attempt breaks off after its tables are written
        def fail(*args):
            raise OSError("made up for the test")

        patch.setattr(publish, "poll_summaries", fail)
        with pytest.raises(OSError):
            publish.publish(load, root, "batch1", polls)
    assert publish.current_snapshot(spark, root).count() == 0
    first = publish.publish(load, root, "batch1", polls).collect()
    assert publish.publish(load, root, "batch1", polls).collect() == first
    assert publish.read_runs(spark, root).count() == 1
    movies = publish.current_snapshot(spark, root)
    assert movies.count() == movies.select("id").distinct().count() == first[0]["movies"]


def test_folders_of_equal_name_stay_apart(spark):
    assert publish.dataset_root(spark, "/a/data", "x") != publish.dataset_root(spark, "/b/data", "x")
    assert publish.dataset_root(spark, "/a/data/", "x") == publish.dataset_root(spark, "/a/data", "x")
