"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.text import materialise


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each node's links by links from its neighbours to the least node among them.

    With ``larger_only`` only neighbours above the node are moved, else only those below it.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else links
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` ``(a, b)``; the component is its least node.

    Links are rewired towards the least neighbour until nothing changes, in a number of passes that grows with the
    logarithm of the longest chain.  Self-links and repeats do no harm; no links give no rows.
    """
    upwards = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, seen = materialise(upwards), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        current = materialise(_towards_least(_towards_least(current, True), False))
