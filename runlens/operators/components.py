"""Connected components of links, for any jobs that group what belongs together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (columns a, b; any ordered type) its component's smallest node.

    Links are rewired in turns to each node's smallest neighbour, first for
    its larger neighbours and then for its smaller ones, until every node
    hangs on the smallest of its component.  The number of turns grows with
    the logarithm of the component size.  Each turn is written to the shared
    checkpoint folder, so a lost executor costs one turn at most.  Links with
    a NULL end and links of a node to itself add nothing.

    Returns (node, component) for every node that has a link to another one.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a is not null and b is not null and a != b").distinct().checkpoint()
    before = None
    while True:
        edges = _to_smallest(_to_smallest(edges, larger=True), larger=False).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node next to it."""
    ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = ends.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    joined = ends.join(least, F.col("a") == F.col("n"))
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    moved = joined.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select(F.col("n").alias("a"), F.col("m").alias("b")))
