"""Connected components of links between rows, for links that fill a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardspend.session import checkpoint_root

MAX_ROUNDS = 50


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in the links (a, b); a component is its smallest node.

    Alternates large-star and small-star steps, which rewire every node to the
    smallest one it knows until each component is a star. Nothing is gathered by
    node: neighbours meet only in a minimum, which is taken before the shuffle.
    Each round is checkpointed. Null ends and loops are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    for _ in range(MAX_ROUNDS):
        # large star: larger neighbours of a node move to its smallest neighbour, or to the node itself
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # small star: a node and its smaller neighbours move to the smallest of these
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a")
        links = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b") \
            .unionAll(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
