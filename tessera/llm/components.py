"""Connected components of a link table that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import discard, staged


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long): root is the component's smallest node.

    Alternates two steps that hang neighbours under ever smaller nodes until nothing moves.
    Every link table along the way has at most as many rows as the first, and the number of
    turns grows with the logarithm of a component's size, not with its diameter.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = staged(links.where("a != b").select(larger, smaller).distinct(), "links")
    state = None
    while True:
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 30)))).first()
        if seen == state:
            break
        state = seen
        # every larger neighbour of a node moves to the smallest node around it
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        up = staged(both.where("b > a").join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        discard(now)
        # every smaller neighbour, and the node itself, moves to the smallest of them
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        moved = up.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = staged(moved.unionByName(least.withColumnRenamed("m", "b")).distinct(), "links")
        discard(up)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
