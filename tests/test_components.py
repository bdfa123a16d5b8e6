import random

from marquee.operators.components import connected_components


def _expected(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def _components(spark, edges, kind="long"):
    rows = connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}"))
    found = {r["node"]: r["component"] for r in rows.collect()}
    return {**found, **{c: c for c in found.values()}}


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert set(_components(spark, edges).values()) == {0}


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += edges[:40] + [(7, 7), (None, 3), (9, None)]
    assert _components(spark, edges) == _expected(edges)


def test_text_nodes_and_no_edges(spark):
    assert _components(spark, [("b", "a"), ("c", "b"), ("z", "y")], "string") == {
        "a": "a", "b": "a", "c": "a", "y": "y", "z": "y",
    }
    assert _components(spark, []) == {}
