"""The co-star graph: connected components, PageRank and co-star distance.

Performers are distinct trimmed non-blank cast names; two performers are
neighbours when they share a film.  Components and distances walk the
bipartite performer-film graph (performer -> film -> performer), so the
quadratic list of co-star pairs of each film is never built.  PageRank needs
each performer's number of distinct neighbours, so it works on the deduplicated
pair list.

Iterations are DataFrame joins and aggregates; every few rounds the state is
checkpointed into the session's shared checkpoint folder to cut the lineage,
so a long run neither re-plans an ever-growing tree nor loses its progress to
a lost executor.  Only one scalar per round (a change count) reaches the
driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.analytics import credited_people
from marquee.operators.components import connected_components
from marquee.operators.pairs import block_pairs
from marquee.session import materialize

DAMPING = 0.85


def _membership(cast: DataFrame) -> DataFrame:
    return materialize(credited_people(cast))


def costar_components(cast: DataFrame) -> DataFrame:
    """Each performer's component (its smallest name) and the component's size.

    Linking every performer of a film to the film's smallest name joins the
    same people as all their pairs would.
    """
    members = _membership(cast)
    first = members.groupBy("movie_id").agg(F.min("name").alias("first_name"))
    linked = connected_components(members.join(first, "movie_id"), "name", "first_name")
    labels = members.select("name").distinct().join(linked.withColumnRenamed("node", "name"), "name", "left").select(
        "name", F.coalesce("component", "name").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labels.join(sizes, "component").select("name", "component", "size")


def costar_edges(cast: DataFrame) -> DataFrame:
    """Distinct ordered (src, dst) neighbour pairs, both directions."""
    members = credited_people(cast)
    a = members.select("movie_id", F.col("name").alias("src"))
    b = members.select("movie_id", F.col("name").alias("dst"))
    pairs = block_pairs(a, b, "movie_id", "src", "dst")
    return pairs.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def actor_centrality(cast: DataFrame, tol: float = 1e-7,
                     checkpoint_every: int = 5) -> DataFrame:
    """PageRank (damping 0.85) on the co-star graph; ranks sum to 1.

    A performer without neighbours spreads its rank evenly over everyone, as
    the standard treatment of dangling nodes.  Iterates until no rank changes
    by more than ``tol`` of itself in a round; the remaining error is then at
    most about six times that.
    """
    spark = cast.sparkSession
    edges = costar_edges(cast)
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    out_edges = materialize(edges.join(degree, "src"))
    nodes = credited_people(cast).select("name").distinct()
    nodes = materialize(
        nodes.join(degree.withColumnRenamed("src", "name"), "name", "left").fillna(0, ["deg"])
    )
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("deg") == 0).alias("isolated")).collect()[0]
    n = stats["n"]
    if n == 0:
        return spark.createDataFrame([], "name string, rank double")
    base = (1.0 - DAMPING) / n
    ranks = nodes.select("name", "deg", F.lit(1.0 / n).alias("rank"))
    dangling = stats["isolated"] / n
    previous = None
    for i in count():
        contrib = out_edges.join(ranks.select(F.col("name").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") / F.col("deg")).alias("inflow")
        )
        new = ranks.join(contrib.withColumnRenamed("dst", "name"), "name", "left").select(
            "name", "deg",
            (F.lit(base) + F.lit(DAMPING) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
            F.col("rank").alias("old"),
        )
        new = materialize(new) if (i + 1) % checkpoint_every == 0 else new.cache()
        change = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("deg") == 0, F.col("rank"))).alias("dangling"),
        ).collect()[0]
        if previous is not None:
            previous.unpersist()
        previous = new
        ranks = new.drop("old")
        dangling = change["dangling"] or 0.0
        if change["change"] is None or change["change"] < tol:
            break
    return ranks.select("name", "rank")


def _default_source(members: DataFrame) -> str | None:
    best = (
        members.groupBy("name").agg(F.count(F.lit(1)).alias("films"))
        .orderBy(F.col("films").desc(), F.col("name").asc())
        .limit(1)
        .collect()
    )
    return best[0]["name"] if best else None


def degrees_of_separation(cast: DataFrame, source: str | None = None) -> DataFrame:
    """Fewest co-star edges from ``source`` to every reachable performer.

    By default the source is the performer with the most films (smallest name
    on ties).  Breadth-first search one film hop at a time: the frontier's
    films, then those films' performers not yet reached.
    """
    spark = cast.sparkSession
    members = _membership(cast)
    if source is None:
        source = _default_source(members)
    reached = spark.createDataFrame([(source, 0)], "name string, distance int")
    if source is None:
        return reached.limit(0)
    reached = reached.join(members.select("name").distinct(), "name", "left_semi")
    frontier = reached
    films_seen = spark.createDataFrame([], "movie_id bigint")
    for step in count(1):
        films = members.join(frontier.select("name"), "name", "left_semi").select("movie_id").distinct()
        films = films.join(films_seen, "movie_id", "left_anti")
        nxt = (
            members.join(films, "movie_id", "left_semi").select("name").distinct()
            .join(reached.select("name"), "name", "left_anti")
            .withColumn("distance", F.lit(step))
        )
        nxt = materialize(nxt)
        films_seen = materialize(films_seen.unionByName(films))
        if nxt.limit(1).count() == 0:
            break
        reached = materialize(reached.unionByName(nxt))
        frontier = nxt
    return reached
