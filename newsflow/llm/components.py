"""Connected components of an edge table, without gathering edges or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (columns ``a``, ``b``, long) the smallest node it reaches, as ``node, component``.

    Alternating stars: every node's larger neighbours, then its smaller ones, are tied to
    the smallest neighbour, until nothing changes. Each step is an aggregate and a join, so
    a node with very many edges is no bottleneck. Nodes without any edge are not returned.
    """
    pairs = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.filter("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.a", "e.b").filter("a <> b").distinct())
        pairs = stored(small, "edges")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(pairs.select("b", "b").distinct()))
