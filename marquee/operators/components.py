"""Connected components by alternating large-star and small-star steps.

Each step hangs a node's neighbours on the smallest node it can see, so paths
shrink by large factors and the number of rounds grows with the logarithm of
the longest path, not with the path.  Every step is an aggregate and a join on
the edge list; only one row of figures per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import discard, materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    return both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = edges.join(least, "node")
    moved = joined.select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionByName(least.select("node", F.col("least").alias("root"))).filter("node > root").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has an edge to another one.

    ``component`` is the smallest node reachable.  Direction, repeated edges
    and edges from a node to itself do not matter; edges with a null end are
    ignored.
    """
    current = materialize(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull()).filter("node > root").distinct()
    )
    figures = None
    while True:
        previous, before = current, figures
        current = materialize(_small_star(_large_star(current)))
        figures = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).collect()[0]
        discard(previous)
        if figures == before:
            return current.select("node", F.col("root").alias("component"))
