"""Connected components of a link table, computed in joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.llm.staging import staged


def _rewired(links: DataFrame, both_ways: bool) -> DataFrame:
    """Each node's neighbours linked to its smallest one instead of to the node.

    ``links`` has ``a`` > ``b``. With ``both_ways`` only the larger neighbours move,
    otherwise the smaller ones and the node itself.
    """
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        near = near.union(links.select("b", "a"))
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = near.join(least, "node")
    if both_ways:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links``.

    ``links`` holds two comparable columns; order and repeats don't matter, null ends and
    self-links are ignored. A node that is the smallest of its component has no row. Large-star and small-star steps
    alternate until nothing moves, which takes a number of rounds logarithmic in the
    longest chain. Each round is stored, and a node with many links costs one grouped minimum.
    """
    a, b = links.columns[:2]
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    now, before = staged(now, "links"), None
    while True:
        # The links as a set: their number and an order-free checksum.
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = seen
        now = staged(_rewired(_rewired(now, True), False), "links")
