"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has two BIGINT columns ``a`` and ``b``, in any order and with repeats. Alternates two steps until
    nothing changes, in which every node passes the smallest node it knows to its larger neighbours (large
    star), then to its smaller ones (small star); the graph shrinks to one star per component in a number of
    steps that grows with the logarithm of its size. Each step is written to the shared folder. The smallest
    neighbour comes from a partial aggregate, so a node with very many links is no hot spot.
    """
    stars = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a != b").distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        stars = written(small.select("x.a", "x.b").filter("a != b").distinct(), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
        before = now
