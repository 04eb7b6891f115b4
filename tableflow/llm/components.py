"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableflow.llm.storage import materialize


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each row (``u``, ``v``) with ``m``, the least of ``u`` and all ``v`` of
    that ``u``.  A node with very many edges is summed up in part before the
    shuffle, and the join can split it."""
    least = edges.groupBy("u").agg(F.min("v").alias("v0")).withColumn("h", F.xxhash64("u"))
    # The second key follows from the first. With it, the join shuffles both
    # sides anew, and only then can Spark split a frequent node over tasks.
    both = edges.withColumn("h", F.xxhash64("u")).join(least, ["u", "h"])
    return both.select("u", "v", F.least("u", "v0").alias("m"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(``node``, ``component``) for each node that has an edge to another:
    ``component`` is the least node that can be reached.

    Works by alternating two steps until nothing changes: every node links its
    larger neighbours to its least one, then its smaller neighbours likewise.
    The number of edges never grows, long chains halve in each round, and every
    round starts from files in the shared folder.  Null ends, loops and repeated edges
    have no effect; without edges the result is empty.
    """
    a, b = F.col(src), F.col(dst)
    now = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    now, before = materialize(now, "component-edges"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select("v", "v").distinct()
            )
        before = state
        both = now.union(now.select("v", "u"))
        large = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least_neighbour(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m"))
        now = materialize(small.where("u != v").distinct(), "component-edges")
