"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import saved


def _linked_to_least(links: DataFrame, keep: str) -> DataFrame:
    """Link each node's neighbours, and the node, to the least of them all.

    ``links`` has ``node`` and ``near``.  ``keep`` says which neighbours move: ``larger`` than
    the node, or ``all``.
    """
    least = links.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    moved = links.join(least, "node")
    if keep == "larger":
        pairs = moved.filter("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
    else:
        pairs = moved.select(F.explode(F.array("node", "near")).alias("node"), F.col("least").alias("near"))
    return pairs.filter("node != near").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that can be reached, for each node with a link.

    ``links`` has two columns of one type, in any order and with repeats.  Each round links
    larger neighbours and then smaller ones to the least neighbour, until every node hangs on
    the least node of its component.  The number of rounds grows with the logarithm of the
    longest chain; each round starts from a written table.
    """
    a, b = links.columns
    larger, smaller = F.greatest(a, b).alias("node"), F.least(a, b).alias("near")
    now = saved(links.select(larger, smaller).filter("node != near").distinct(), "links")
    mark = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            return now.select("node", F.col("near").alias("component")).unionByName(
                now.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            )
        mark = state
        both = now.unionByName(now.select(F.col("near").alias("node"), F.col("node").alias("near")))
        now = saved(_linked_to_least(_linked_to_least(both, "larger"), "all"), "links")
