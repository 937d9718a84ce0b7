"""Exact quantiles of large groups, without sorting or holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apronflow.session import materialize

SLICES = 64
BINS = 4096


def join_groups(rows: DataFrame, table: DataFrame, group: str) -> DataFrame:
    """Join rows with a table of a few rows per group.

    Rows are dealt over slices and the table is repeated in each, so the rows of one
    group never meet in one task."""
    sliced = table.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    return rows.withColumn("_slice", (F.monotonically_increasing_id() % SLICES).cast("int")).join(
        sliced, [group, "_slice"]).drop("_slice")


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: dict[str, float]) -> DataFrame:
    """``group``, ``n`` and one linearly interpolated quantile of ``value`` per name in ``shares``.

    ``value`` is a finite double without NULLs.  The span that holds a wanted rank is cut into
    bins, the bins are counted, and the one that holds the rank becomes the next span, from its
    least to its greatest value, until both are equal.  Each round reads ``rows`` once, so they
    should be stored."""
    place = {name: F.lit(share) * (F.col("n") - 1) for name, share in shares.items()}
    ranks = F.array_distinct(F.array(*[end(p) for p in place.values() for end in (F.floor, F.ceil)]))
    spans = materialize(
        rows.groupBy(group).agg(F.count("*").alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
        .select(group, "n", "lo", "hi", F.lit(0).cast("long").alias("before"), F.explode(ranks).alias("rank")))
    span = [group, "lo", "hi"]
    # The least value falls into the first bin and the greatest into the last, so every span shrinks.
    part = (F.col(value) / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
    earlier = Window.partitionBy(*span).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    while not spans.filter("lo < hi").isEmpty():
        wide = spans.filter("lo < hi").select(*span).distinct()
        bins = (join_groups(rows, wide, group).filter(F.col(value).between(F.col("lo"), F.col("hi")))
                .groupBy(*span, F.least(F.floor(part * BINS), F.lit(BINS - 1)).alias("bin"))
                .agg(F.count("*").alias("size"), F.min(value).alias("least"), F.max(value).alias("greatest"))
                .withColumn("skipped", F.coalesce(F.sum("size").over(earlier), F.lit(0))))
        at = F.col("rank") - F.col("before")
        spans = materialize(
            spans.join(bins, span, "left")
            .filter(F.col("size").isNull() | (at >= F.col("skipped")) & (at < F.col("skipped") + F.col("size")))
            .select(group, "n", F.coalesce("least", "lo").alias("lo"), F.coalesce("greatest", "hi").alias("hi"),
                    (F.col("before") + F.coalesce("skipped", F.lit(0))).alias("before"), "rank"))
    found = spans.groupBy(group, "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "lo"))).alias("at"))

    def between(p):
        low, high = F.col("at")[F.floor(p)], F.col("at")[F.ceil(p)]
        return low + (high - low) * (p - F.floor(p))
    return found.select(group, "n", *[between(p).alias(name) for name, p in place.items()])
