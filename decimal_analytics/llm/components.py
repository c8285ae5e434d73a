"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decimal_analytics.llm.common import materialize


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours with the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _below_least(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours with the least of them; a is the larger end."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b"))


def components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (a, b: long) the least node of its component: node, component.

    Alternates two star operations until nothing changes, which takes a number
    of rounds that grows with the logarithm of the component sizes.  Every round
    is written to the shared folder.  Self-links and repeated edges do no harm;
    a node that has only a self-link is left out.
    """
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = materialize(edges.filter(F.col("a") != F.col("b")).select(*ends).distinct(), "edges")
    mark = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = state
        current = materialize(_below_least(_towards_least(current).distinct()).distinct(), "edges")
