"""Keyless interval joins as bucketed equi-joins.

Spark has no interval index, so a pure range condition becomes a nested loop.
Here one side gets exactly one bucket (the bucket of its point in time) and
the other side's intervals are exploded into every bucket they overlap, so the
join is an equi-join on the bucket and no pair can appear twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def point_bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / seconds)


def interval_buckets(start: Column, end: Column, seconds: int) -> Column:
    """Buckets overlapped by ``[start, end)``; empty intervals get none."""
    lo = F.floor(F.unix_seconds(start) / seconds)
    hi = F.floor((F.unix_micros(end) - 1) / (seconds * 1_000_000))
    return F.when(end > start, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def explode_intervals(df: DataFrame, start: str, end: str, seconds: int, out: str = "_bucket") -> DataFrame:
    return df.withColumn(out, F.explode(interval_buckets(F.col(start), F.col(end), seconds)))


def explode_window(df: DataFrame, ts: str, before: int, after: int, seconds: int,
                   out: str = "_bucket") -> DataFrame:
    """Buckets overlapped by the closed window ``[ts - before, ts + after]``."""
    t = F.unix_seconds(F.col(ts))
    return df.withColumn(out, F.explode(F.sequence(F.floor((t - before) / seconds),
                                                   F.floor((t + after) / seconds))))
