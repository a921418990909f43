"""Connected components of a large graph, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.lineage import stored


def components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest reachable node) for every node of `edges` (a, b: long).

    Every round hangs the neighbours of each node under the smallest node it
    knows, first the larger neighbours, then the rest; the edges turn into
    stars in about log(diameter) rounds. Both steps are a minimum per node
    (combined before the shuffle) and a join, so a node with very many
    neighbours is never gathered. Loops and repeated edges do no harm.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    current, before = stored(pairs), None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        # hung has larger node first; a node's own minimum takes over its other parents
        lowest = hung.groupBy("a").agg(F.min("b").alias("_least"))
        joined = hung.join(lowest, "a")
        current = stored(
            joined.select(F.col("b").alias("a"), F.col("_least").alias("b"))
            .unionByName(lowest.select("a", F.col("_least").alias("b")))
            .where("a <> b")
            .distinct()
        )
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
