"""Ordered-sequence kernels that stay parallel when one key is very hot.

Position reports and the runs derived from them are long ordered sequences per
callsign or per track.  A window partitioned by the callsign alone would send a
hot key (the blank callsign of anonymous targets holds about a tenth of all
reports and forms one endless track) to a single task.  These kernels window
over ``(key, time bucket)`` instead and repair the first row of every bucket
with a small per-bucket summary table: one row per key and bucket, windowed by
key.  Because ``(t, key)`` is unique after deduplication, a bucket of ``B``
seconds holds at most ``B`` rows of one key, so no task ever sees more than one
bucket of one key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400
_BUCKET = "_seq_bucket"


def _with_bucket(df: DataFrame, ts: str, bucket_seconds: int) -> DataFrame:
    return df.withColumn(_BUCKET, F.floor(F.col(ts) / F.lit(bucket_seconds)))


def _join_summary(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a per-(key, bucket) summary back onto its rows, null-safely."""
    on = keys + [_BUCKET]
    renamed = summary.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                             *[c for c in summary.columns if c not in on])
    cond = reduce(lambda a, b: a & b,
                  [df[c].eqNullSafe(renamed[f"_r_{c}"]) for c in on])
    joined = df.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{c}" for c in on])


def with_neighbour(df: DataFrame, keys: list[str], ts: str, cols: list[str],
                   direction: str = "previous", prefix: str | None = None,
                   bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add the values of the previous (or next) row of the same key.

    ``ts`` is a long column (epoch seconds) that orders the rows of a key and is
    unique within it.  For each column ``c`` in ``[ts] + cols`` the result gets
    ``<prefix><c>``: the value at the neighbouring row, NULL at the first (or
    last) row of the key.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix or ("prev_" if direction == "previous" else "next_")
    carried = [ts] + [c for c in cols if c != ts]
    shift = F.lag if direction == "previous" else F.lead
    df = _with_bucket(df, ts, bucket_seconds)
    w = Window.partitionBy(*keys, _BUCKET).orderBy(ts)
    inner = df.select("*", *[shift(c).over(w).alias(f"_in_{c}") for c in carried])

    # The row next to a bucket's edge lives in the neighbouring non-empty
    # bucket of the same key: its last row (looking back) or first row.
    edge = F.max_by if direction == "previous" else F.min_by
    summary = inner.groupBy(*keys, _BUCKET).agg(
        edge(F.struct(*carried), F.col(ts)).alias("_edge"))
    ws = Window.partitionBy(*keys).orderBy(_BUCKET)
    summary = summary.select(*keys, _BUCKET, shift("_edge").over(ws).alias("_carry"))

    out = _join_summary(inner, summary, keys)
    at_edge = F.col(f"_in_{ts}").isNull()
    out = out.select(
        *[c for c in df.columns if c != _BUCKET],
        *[F.when(at_edge, F.col("_carry").getField(c)).otherwise(F.col(f"_in_{c}"))
          .alias(f"{prefix}{c}") for c in carried])
    return out


def earlier_sums(df: DataFrame, keys: list[str], ts: str, cols: list[str],
                 bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``sum_<c>`` for each column: its sum over the key's rows with a smaller ``ts``, 0 without any.

    ``ts`` need not be unique; NULL keys form a key of their own."""
    df = _with_bucket(df, ts, bucket_seconds)
    earlier = Window.partitionBy(*keys, _BUCKET).orderBy(ts).rangeBetween(Window.unboundedPreceding, -1)
    inner = df.select("*", *[F.sum(c).over(earlier).alias(f"_in_{c}") for c in cols])
    summary = inner.groupBy(*keys, _BUCKET).agg(*[F.sum(c).alias(f"_b_{c}") for c in cols])
    ws = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, _BUCKET, *[F.sum(f"_b_{c}").over(ws).alias(f"_c_{c}") for c in cols])
    return _join_summary(inner, summary, keys).select(
        *[c for c in df.columns if c != _BUCKET],
        *[(F.coalesce(f"_in_{c}", F.lit(0)) + F.coalesce(f"_c_{c}", F.lit(0))).alias(f"sum_{c}") for c in cols])
