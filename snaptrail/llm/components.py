"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrail.llm.rows import use_shared_checkpoints


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for the nodes of edges ``a``, ``b``.

    Every round hangs each node's larger neighbours on its smallest one, and
    then its smaller neighbours on their smallest, until only stars are left.
    The number of rounds grows with the logarithm of the longest path; the
    edges never become more.  Grouping combines a hub's edges before the
    shuffle; the joins have one row per node on one side, so the adaptive skew
    join can split a large hub's edges over tasks.
    Loops and repeated edges are harmless; each round is written to the shared
    checkpoint folder.
    """
    use_shared_checkpoints(edges.sparkSession)
    current = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    current, state = current.checkpoint(), None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = small.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
