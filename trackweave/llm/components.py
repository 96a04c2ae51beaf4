"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is its smallest node.

    Every step hangs neighbours under the smallest node that they share, first the larger ones,
    then the others, until nothing changes; the number of steps grows with the logarithm of the
    longest path.  A node with very many neighbours is one skewed key of a join, which Spark
    splits.  Each step is checkpointed, so a lost executor costs one step at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.union(least.where("least < a")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        links = (down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least).where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.toDF("node", "component").union(links.select("b", "b").distinct())
        state = now
