"""Popularity forecasts against plain least-squares fits, and against later polls."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import listing
from marquee.operators.forecast import forecast_popularity
from marquee.session import materialize
from marquee.sources.landed import Catalog

START = datetime(2025, 7, 1)
SCHEMA = "poll_id long, polled_at timestamp, id long, popularity double"


def _fitted(days, values, half_life, trend):
    """Value and slope at the newest of some listings, each weighted by its age."""
    ages = np.array(days) - days[-1]
    root = np.sqrt(2.0 ** (ages / half_life))
    columns = np.stack([np.ones(len(ages)), ages], 1)[:, : 1 + (trend and len(days) > 1)]
    found = np.linalg.lstsq(columns * root[:, None], np.array(values) * root, rcond=None)[0]
    return found[0], found[1] if len(found) > 1 else 0.0


def _said(days, values, when, half_life, trend):
    value, slope = _fitted(days, values, half_life, trend)
    return value + slope * half_life * (1 - np.exp(-(when - days[-1]) / half_life))


def _expected(days, values, when, half_lives):
    def error(half_life, trend):
        return sum((values[k] - _said(days[:k], values[:k], days[k], half_life, trend)) ** 2 for k in range(1, len(days)))

    miss, trend, half_life = min((error(h, t), t, h) for h in half_lives for t in (False, True))
    said = [max(_said(days, values, w, half_life, trend), 0) for w in when]
    return half_life, trend, said, 1.645 * np.sqrt(miss / max(len(days) - 1, 1))


def test_forecasts_match_plain_fits(spark):
    rng = np.random.default_rng(8)
    days = np.cumsum(rng.uniform(0.1, 3, 30))
    films = {1: 50 + 4 * days + rng.normal(0, 2, 30), 2: 80 + rng.normal(0, 9, 30), 3: np.where(days < days[20], 20.0, 90.0) + rng.normal(0, 1, 30),
             4: 60 - 2 * days + rng.normal(0, 1, 30)}
    rows = [(i, START + timedelta(days=d), film, float(v[i])) for film, v in films.items() for i, d in enumerate(days)]
    rows += [(3, START + timedelta(days=days[3]), 5, 7.0), (4, START + timedelta(days=days[4]), 6, None)]
    out = forecast_popularity(spark.createDataFrame(rows, SCHEMA), 3, (2.0, 20.0)).orderBy("id", "step").collect()
    assert [(r["id"], r["step"]) for r in out] == [(film, step) for film in (1, 2, 3, 4, 5) for step in (1, 2, 3)]
    gap = (days[-1] - days[0]) / 29
    when = [days[-1] + step * gap for step in (1, 2, 3)]
    for film, values in films.items():
        half_life, trend, said, margin = _expected(days, values, when, (2.0, 20.0))
        found = [r for r in out if r["id"] == film]
        assert {(r["half_life_days"], r["has_trend"]) for r in found} == {(half_life, trend)}
        assert [r["popularity"] for r in found] == pytest.approx(said, rel=1e-5)
        assert [r["high"] - r["popularity"] for r in found] == pytest.approx([margin] * 3, rel=1e-4)
        assert [(r["forecast_at"] - START) / timedelta(days=1) for r in found] == pytest.approx(when, abs=1e-6)
    assert out[0]["has_trend"] and out[2]["popularity"] > out[0]["popularity"]
    once = out[-1]
    assert (once["popularity"], once["low"], once["high"], once["listings"]) == (7.0, None, None, 1)


def test_nothing_listed_and_one_poll(spark):
    assert forecast_popularity(spark.createDataFrame([], SCHEMA)).count() == 0
    out = forecast_popularity(spark.createDataFrame([(1, START, 1, 5.0), (1, START, 2, None)], SCHEMA), 2).collect()
    assert [(r["id"], r["popularity"]) for r in out] == [(1, 5.0)] * 2


def test_later_polls_are_met_better_than_by_the_last_value(spark, data_root):
    elements = listing.listing_elements(Catalog(spark, f"{data_root}/sf0.1").listing_pages)
    firsts = materialize(listing.first_occurrence(elements).select("poll_id", "polled_at", "id", "popularity"))
    cut = sorted(r[0] for r in firsts.select("polled_at").distinct().collect())[-10]
    known, later = firsts.filter(F.col("polled_at") < cut), firsts.filter((F.col("polled_at") >= cut) & F.col("popularity").isNotNull())
    last = known.filter(F.col("popularity").isNotNull()).groupBy("id").agg(F.max_by("popularity", "polled_at").alias("last"))
    said = forecast_popularity(known, 1).select("id", F.col("popularity").alias("said"), "low", "high")
    figures = later.join(said, "id").join(last, "id").agg(
        F.avg(F.abs(F.col("said") - F.col("popularity"))).alias("said"), F.avg(F.abs(F.col("last") - F.col("popularity"))).alias("last"),
        F.avg(F.col("popularity").between(F.col("low"), F.col("high")).cast("int")).alias("within"), F.count(F.lit(1)).alias("n"),
    ).first()
    print(figures)
    assert figures["n"] > 500 and figures["said"] < 0.9 * figures["last"] and figures["within"] > 0.7
