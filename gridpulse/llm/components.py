"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.session import checkpointed


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """One star step: every node ties its larger neighbours (or its smaller ones and itself) to its smallest."""
    if upward:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = links.join(least, "a")
    moved = tied.where(F.col("b") > F.col("a")) if upward else tied
    out = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not upward:
        out = out.union(least.select("a", F.col("m").alias("b")))
    return out.where(F.col("a") > F.col("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b`` but the roots; a root is its component's least node.

    Star steps halve the distance to the root, so the number of rounds grows with its logarithm.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") > F.col("b"))
    state, links = None, checkpointed(links.distinct())
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, links = now, checkpointed(_stars(_stars(links, True), False))
