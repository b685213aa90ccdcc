"""Connected components of an edge list, in a number of rounds that grows with its logarithm.

Each round alternates two rewrites. The large step links every neighbour above a node to the
node's least neighbour, the small step does the same for the neighbours below it. Both keep the
components as they are and shorten paths by about half, so a chain of a thousand links takes some
ten rounds. When an edge list no longer changes, every node hangs on the least node of its
component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrips.session import shared_dir


def _linked_to_least(directed: DataFrame, keep) -> DataFrame:
    """Link each node's neighbours ``v`` to the least of the node ``u`` and all its neighbours."""
    least = directed.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = directed.join(least, "u")
    return joined.where(keep).select(F.col("v").alias("a"), F.col("m").alias("b"))


def _fingerprint(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed.cast("decimal(38,0)")), F.bit_xor(mixed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (first two columns, of one ordered type) with the least node
    of its component: columns ``node`` and ``component``.

    Loops and edges with a null end are ignored, so a node that has no other edge gets no row.
    """
    shared_dir(edges.sparkSession)
    ends = edges.select(*edges.columns[:2]).toDF("x", "y")
    edges = ends.where(F.col("x") != F.col("y")).select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
    edges = edges.distinct().checkpoint()
    before = _fingerprint(edges)
    while before[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = _linked_to_least(both, F.col("v") > F.col("u")).distinct()
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        small = _linked_to_least(down, F.col("v") != F.col("m")).union(
            down.groupBy("u").agg(F.min("v").alias("v"))
        )
        edges = small.toDF("a", "b").distinct().checkpoint()
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
