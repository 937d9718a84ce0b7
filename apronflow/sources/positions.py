"""Surveillance position reports: deduplication and the position table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION_COLUMNS = ["t", "trk", "ssr", "x", "y", "fl", "gs", "heading", "f_id", "mode_s"]


def dedupe_positions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(t, f_id)``; the first arrival by ``(src_file, line_no)`` wins.

    A grouped ``min_by`` is an aggregate with map-side partial aggregation:
    repeated deliveries collapse before the shuffle.  ``columns`` limits the
    carried columns (default all), so a job that needs a few of them reads
    only those from the files.  The blank callsign is an ordinary key.
    """
    wanted = columns or POSITION_COLUMNS
    others = [c for c in wanted if c not in ("t", "f_id")]
    winner = F.min_by(F.struct(*others), F.struct("src_file", "line_no"))
    return (raw.groupBy("t", "f_id").agg(winner.alias("w"))
            .select(*[F.col(c) if c in ("t", "f_id") else F.col("w")[c].alias(c)
                      for c in dict.fromkeys([*wanted, "t", "f_id"])]))


def snapshot_at(positions: DataFrame, t, f_id: str | None = None) -> DataFrame:
    """All targets at one instant, or one callsign's report then.

    The equality on ``t`` (and ``f_id``) is pushed into the scan and, on a
    date-partitioned table, prunes to a single partition.
    """
    cond = F.col("t") == F.lit(t).cast("timestamp")
    if f_id is not None:
        cond = cond & (F.col("f_id") == F.lit(f_id))
    return positions.filter(cond).select("t", "f_id", "x", "y", "gs", "heading", "fl")
