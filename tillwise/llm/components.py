"""Connected components of an edge table, without collecting edges or labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``a, b``; the label is the component's smallest node.

    Every round hangs all neighbours of a node under the smallest of them,
    first the larger neighbours and then the smaller ones, until only stars
    remain. The number of rounds grows with the logarithm of the table.
    """

    def star(pairs: DataFrame, up: bool) -> DataFrame:
        """Link the neighbours on one side of each node to its smallest neighbour (or itself)."""
        sides = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if up else pairs
        least = sides.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        moved = sides.join(least, "a").filter("b > a" if up else "b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        own = moved if up else moved.unionAll(least.select("a", F.col("m").alias("b")))
        return own.filter("a != b").distinct()

    state = None
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    while True:
        pairs = cut_lineage(star(star(pairs, True), False))
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("label")).unionAll(pairs.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
