"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of everything that ``links`` (``a``, ``b``) name.

    Each round hangs the neighbours of every node under the smallest of them, first
    the larger neighbours, then the smaller ones. The links turn into one star for
    each component after a number of rounds that grows with the logarithm of the graph.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    links = written(links.where("a != b").select(high, low).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = written(both.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = written(larger.join(least, "a").select(F.inline(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))).where(
            "a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
