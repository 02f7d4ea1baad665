"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcheck.llm.storage import keep, settled


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or its smaller) neighbours to the smallest node it knows.

    The smallest neighbour is found with a pre-aggregated minimum, written, and
    joined back; Spark can split such a join where a node has very many
    neighbours.
    """
    around = _both_ways(edges) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = keep(around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
    linked = around.join(smallest, "a")
    if larger:
        pairs = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        pairs = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b")))
    return pairs.where("a <> b").distinct()


@settled
def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of `edges(a, b)`; root is its component's smallest node.

    Alternates large-star and small-star steps until the edges no longer change.
    Each step's edges are written to the shared folder. Self-links, repeated
    links and links with a null end are ignored; without links the result is empty.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    edges = keep(edges.select("a", "b").where("a <> b").distinct())
    before = edges.select(state).first()[0]
    while before[0]:
        edges = keep(_star(_star(edges, larger=True), larger=False))
        after = edges.select(state).first()[0]
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
