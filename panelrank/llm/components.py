"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelrank.session import materialize


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label each node that has an edge to another node with its component's smallest node.

    ``edges`` holds undirected edges in the columns ``left`` and ``right`` (any orderable
    type); nulls and self-loops are ignored.  Returns ``node, component``, one row per node,
    and no rows when there are no edges.

    Alternating large-star and small-star rounds hang every node under the smallest
    node known to it, in a number of rounds logarithmic in the longest path.  Each
    round reads and writes a table of edges, so a lost executor costs one round, and
    minima are combined before each shuffle, so a node with many edges is no bottleneck.
    """
    a, b = F.col(left), F.col(right)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    edges = materialize(edges.distinct(), "edges")
    state = _fingerprint(edges)
    while state[0]:
        edges = materialize(_small_star(_large_star(edges)), "edges")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("lo").alias("node")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.select(F.xxhash64("hi", "lo").alias("h")).agg(
        F.count("*"), F.bit_xor("h"), F.sum(F.col("h").cast("decimal(38,0)"))
    )
    return tuple(row.first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    linked = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).join(smallest, "u")
    return linked.select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = edges.join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return (
        linked.where("hi <> lo")
        .unionByName(smallest.select("hi", F.col("m").alias("lo")))
        .distinct()
    )
