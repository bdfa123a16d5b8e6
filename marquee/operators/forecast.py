"""Popularity forecasts from each film's own history.

A film's level, or its level and slope, is a least-squares fit in which a
listing counts half as much for every half-life that has passed since.  The
fits for all candidate half-lives are carried along the history as a few sums,
so that each can also be asked what it would have said before every listing.
The candidate with the smallest such errors makes the film's forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF_LIVES = (3.0, 14.0, 60.0)  # days
STEPS = 5
# Nine in ten normally distributed errors are within this many standard errors.
NINE_IN_TEN = 1.645
MICROS_A_DAY = 86_400_000_000


def _line(fit: Column) -> tuple[Column, Column]:
    """Value at the newest listing and slope a day; flat while all listings are of one moment."""
    spread = fit["w"] * fit["tt"] - fit["t"] * fit["t"]
    slope = F.when(spread > 1e-9 * fit["w"] * fit["w"], (fit["w"] * fit["ty"] - fit["t"] * fit["y"]) / spread).otherwise(0.0)
    return (fit["y"] - slope * fit["t"]) / fit["w"], slope


def _ahead(value: Column, slope: Column, days: Column, half_life: Column | float) -> Column:
    """The line continued by some days; it flattens out, rising by one half-life's worth at most."""
    return value + slope * half_life * (1 - F.exp(-days / half_life))


def _fit(history: Column, half_life: float) -> Column:
    """Weighted sums over a film's listings, times counted from the newest one, and both candidates' squared errors."""
    first, zero = history[0], F.lit(0.0)

    def state(at, w, t, tt, y, ty, level_error, line_error) -> Column:
        return F.struct(at.alias("at"), w.alias("w"), t.alias("t"), tt.alias("tt"), y.alias("y"), ty.alias("ty"),
                        level_error.alias("level_error"), line_error.alias("line_error"))

    def add(fit: Column, listing: Column) -> Column:
        days, y = listing["at"] - fit["at"], listing["popularity"]
        fade = F.pow(F.lit(2.0), -days / half_life)
        off_level, off_line = y - fit["y"] / fit["w"], y - _ahead(*_line(fit), days, half_life)
        return state(
            listing["at"], fade * fit["w"] + 1, fade * (fit["t"] - days * fit["w"]),
            fade * (fit["tt"] - 2 * days * fit["t"] + days * days * fit["w"]), fade * fit["y"] + y, fade * (fit["ty"] - days * fit["y"]),
            fit["level_error"] + off_level * off_level, fit["line_error"] + off_line * off_line,
        )

    start = state(first["at"], F.lit(1.0), zero, zero, first["popularity"], zero, zero, zero)
    return F.aggregate(F.slice(history, 2, F.size(history)), start, add)


def forecast_popularity(firsts: DataFrame, steps: int = STEPS, half_lives: tuple[float, ...] = HALF_LIVES) -> DataFrame:
    """Each film's popularity at the next ``steps`` polls.

    ``firsts`` has one row per poll and film: poll_id, polled_at, id and
    popularity.  Polls are expected at the average distance of those so far.
    Films never listed with a popularity have no forecast.  Returns (id, step,
    forecast_at, popularity, low, high, half_life_days, has_trend, listings);
    nine in ten values should lie within low and high, which are NULL for a
    film listed once.  No value is below 0.  Ties go to the shorter half-life,
    and to no trend.

    A film's history is one small entry per poll, gathered in one row.
    """
    span = firsts.agg(F.min("polled_at").alias("begin"), F.max("polled_at").alias("end"), F.count_distinct("poll_id").alias("polls"))
    gap = (F.unix_micros("end") - F.unix_micros("begin")) / F.greatest(F.col("polls") - 1, F.lit(1))
    coming = span.filter("polls > 0").select(F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "end", gap.alias("gap")).select(
        "step", F.timestamp_micros((F.unix_micros("end") + F.col("step") * F.col("gap")).cast("bigint")).alias("forecast_at")
    ).agg(F.sort_array(F.collect_list(F.struct("step", "forecast_at"))).alias("coming"))

    at = (F.unix_micros("polled_at") / MICROS_A_DAY).alias("at")
    histories = firsts.filter(F.col("popularity").isNotNull()).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct(at, "poll_id", "popularity"))).alias("history")
    )
    fits = histories.select(
        "id", F.size("history").cast("bigint").alias("listings"), *[_fit(F.col("history"), h).alias(f"fit{i}") for i, h in enumerate(half_lives)]
    )
    candidates = []
    for i, half_life in enumerate(half_lives):
        fit = F.col(f"fit{i}")
        value, slope = _line(fit)
        for has_trend, error, now, rise in ((False, "level_error", fit["y"] / fit["w"], F.lit(0.0)), (True, "line_error", value, slope)):
            candidates.append(F.struct(
                fit[error].alias("error"), F.lit(has_trend).alias("has_trend"), F.lit(half_life).alias("half_life"),
                now.alias("now"), rise.alias("rise"), fit["at"].alias("at"),
            ))
    best = fits.select("id", "listings", F.array_min(F.array(*candidates)).alias("best"))
    each = best.select("id", "listings", "best", coming.scalar().alias("coming")).select("id", "listings", "best", F.inline("coming"))
    days = F.unix_micros("forecast_at") / MICROS_A_DAY - F.col("best.at")
    popularity = F.greatest(_ahead(F.col("best.now"), F.col("best.rise"), days, F.col("best.half_life")), F.lit(0.0))
    margin = F.when(F.col("listings") > 1, NINE_IN_TEN * F.sqrt(F.col("best.error") / (F.col("listings") - 1)))
    return each.withColumn("popularity", popularity).withColumn("margin", margin).select(
        "id", "step", "forecast_at", "popularity", F.when(F.col("margin").isNotNull(), F.greatest(F.col("popularity") - F.col("margin"), F.lit(0.0))).alias("low"),
        (F.col("popularity") + F.col("margin")).alias("high"), F.col("best.half_life").alias("half_life_days"), F.col("best.has_trend").alias("has_trend"), "listings",
    )
