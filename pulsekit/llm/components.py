"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pulsekit.llm.common import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """Node and smallest reachable node for every node that has a link.

    ``links`` has two long columns ``a`` and ``b``.  Alternates two steps until
    nothing changes: each node ties its larger neighbours to its smallest
    neighbour, then ties its smaller ones to the smallest.  The number of
    rounds grows with the logarithm of the graph; every round is aggregates
    and joins, and no node's neighbours are gathered in one row.
    No links give an empty result; a link of a node to itself counts for nothing.
    """
    scratch = Scratch(links.sparkSession)
    edges, state = _save(scratch, links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(root, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        new, now = _save(scratch, small.unionByName(root.withColumnRenamed("m", "b")))
        scratch.drop(edges)
        edges = new
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _save(scratch: Scratch, edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct edges as a table, with their number and a checksum."""
    seen = Observation()
    edges = edges.distinct().observe(seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("sum"))
    table = scratch.save(edges, "edges")
    return table, (seen.get["n"], seen.get["sum"])
