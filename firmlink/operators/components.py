"""Connected components of a large graph held as an edge DataFrame.

The alternating large-star / small-star algorithm of Kiveris et al. (2014)
rewrites the edge set until every component is a star around its smallest
node, in O(log^2 n) rounds. Each round is two aggregations and two joins, so a
node of huge degree is one partially aggregated group, never a list in one
task. Every round's edges are written as Parquet under the session's checkpoint
folder, which cuts the lineage and lets a lost executor recompute from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.session import materialize


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, self loops dropped, each once."""
    return (
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest node of u's closed neighbourhood."""
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smallest = e.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = e.join(smallest, "hi")
    spokes = joined.select("lo", "m").where(F.col("lo") != F.col("m"))
    hubs = joined.select(F.col("hi").alias("lo"), "m")
    return _canonical(spokes.unionByName(hubs), "lo", "m")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node named in ``edges``; component is the smallest node id.

    Node ids are longs. Self loops are allowed and make a node appear as its
    own component when it has no other edge.
    """
    given = materialize(edges.select(F.col(src).cast("long").alias("a"), F.col(dst).cast("long").alias("b")), "edges")
    nodes = given.select(F.col("a").alias("node")).unionByName(given.select(F.col("b").alias("node"))).distinct()
    e = materialize(_canonical(given, "a", "b"), "components")
    while True:
        nxt = materialize(_small_star(_large_star(e)), "components")
        same = nxt.count() == e.count() and nxt.join(e, ["hi", "lo"], "left_anti").limit(1).count() == 0
        e = nxt
        if same:
            break
    return nodes.join(e.select(F.col("hi").alias("node"), F.col("lo").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
