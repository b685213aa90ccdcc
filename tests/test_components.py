"""Connected components against a plain union-find, on small invented graphs."""

import random

from velotrips.operators.components import connected_components


def _plain(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            ra, rb = root(a), root(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def _labels(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_random_graphs_stars_and_odd_edges(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(1000, x) for x in range(1001, 1100)] + [(5, 5), (None, 4), (7, None), edges[0]]
    assert _labels(spark, edges) == _plain(edges)
    assert _labels(spark, []) == {}


def test_long_chain(spark):
    order = list(range(400))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert _labels(spark, edges) == {x: 0 for x in order}
