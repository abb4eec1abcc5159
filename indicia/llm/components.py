"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicia.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (columns a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node first hands its
    larger, then its smaller neighbours to the smallest node it knows. The
    steps are partial minima and joins, so a node with very many links is
    summed up before the shuffle and its join can be split. Rounds grow with
    the logarithm of the longest path. Each round is written and read again.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    before = None
    while True:
        edges = written(edges, "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if now == before:
            return edges.select("node", F.col("to").alias("component")).union(edges.select("to", "to").distinct())
        before = now
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        edges = both.where(F.col("to") > F.col("node")).join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        handed = edges.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).where(F.col("node") != F.col("to"))
        edges = handed.union(least).distinct()
