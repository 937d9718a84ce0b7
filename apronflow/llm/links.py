"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apronflow.llm.stages import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, for every id that ``links`` (columns a, b) names.

    Each round hangs every neighbourhood under its smallest member, first the
    larger ids, then the smaller ones, so chains shrink to stars in a number of
    rounds that grows with the logarithm of their length.  Only minima are
    gathered per id, never its list of neighbours."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("low").alias("b"))
        edges = stored(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
        state = now
