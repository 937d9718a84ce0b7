"""From tagged positions to tracks and state runs.

A track is a callsign's sequence of reports without a gap of ``gap`` seconds
or more; its id is ``<f_id>_<start epoch>``.  A state run starts at a track's
first report and at every report whose zone set or queue set differs from the
previous report's.  ``s_missed`` of a run sums the missed-contact seconds of
its reports, including the gap before its first report.

All ordered work goes through the bucketed sequence kernels, so the blank
callsign (one endless track) is spread over one task per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apronflow.functions.sequences import DAY_SECONDS
from apronflow.session import materialize

TRACK_GAP = 1800
STATE_RUN_COLUMNS = ["t", "f_id", "f_id_sep", "locs", "queue", "x", "y", "gs",
                     "s_last_contact", "s_missed"]


def label_tracks(points: DataFrame, gap: int = TRACK_GAP,
                 bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``ts``, ``f_id_sep``, ``s_last_contact`` and the run start ``run_ts``
    to every point of ``t, f_id, locs, queue, ...``.

    One window over ``(f_id, day)`` finds gaps and state changes inside each
    day; a per-day summary (first and last report, latest track and run
    starts), windowed by callsign, repairs each day's first report and
    carries the open track and run in from earlier days.  The points are
    shuffled once; the summary is one row per callsign and day.
    """
    d = points.withColumn("ts", F.unix_seconds("t")) \
        .withColumn("_b", F.floor(F.col("ts") / bucket_seconds))
    w = Window.partitionBy("f_id", "_b").orderBy("ts")
    d = d.select("*", F.lag("ts").over(w).alias("_pts"), F.lag("locs").over(w).alias("_plocs"),
                 F.lag("queue").over(w).alias("_pqueue"))
    inner = F.col("_pts").isNotNull()
    in_start = inner & (F.col("ts") - F.col("_pts") >= gap)
    in_changed = inner & (in_start | ~F.col("locs").eqNullSafe(F.col("_plocs"))
                          | ~F.col("queue").eqNullSafe(F.col("_pqueue")))
    d = d.withColumn("_istart", in_start).withColumn("_ichanged", in_changed)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.select("*", F.max(F.when(F.col("_istart"), F.col("ts"))).over(running).alias("_itrack"),
                 F.max(F.when(F.col("_ichanged"), F.col("ts"))).over(running).alias("_irun"))

    state = F.struct("ts", "locs", "queue")
    days = d.groupBy("f_id", "_b").agg(
        F.min_by(state, F.col("ts")).alias("_first"), F.max_by(state, F.col("ts")).alias("_last"),
        F.max("_itrack").alias("_btrack"), F.max("_irun").alias("_brun"))
    wd = Window.partitionBy("f_id").orderBy("_b")
    days = days.withColumn("_plast", F.lag("_last").over(wd))
    first_start = F.col("_plast").isNull() | (F.col("_first.ts") - F.col("_plast.ts") >= gap)
    first_changed = (first_start | ~F.col("_first.locs").eqNullSafe(F.col("_plast.locs"))
                     | ~F.col("_first.queue").eqNullSafe(F.col("_plast.queue")))
    days = days.select("f_id", "_b", F.col("_plast.ts").alias("_plast_ts"),
                       F.col("_first.ts").alias("_first_ts"),
                       first_start.alias("_fstart"), first_changed.alias("_fchanged"),
                       F.greatest("_btrack", F.when(first_start, F.col("_first.ts"))).alias("_dtrack"),
                       F.greatest("_brun", F.when(first_changed, F.col("_first.ts"))).alias("_drun"))
    before = wd.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("*", F.max("_dtrack").over(before).alias("_ctrack"),
                       F.max("_drun").over(before).alias("_crun"))

    j = d.join(days, ["f_id", "_b"], "left")
    first = F.col("_pts").isNull()
    start = F.when(first, F.col("_fstart")).otherwise(F.col("_istart"))
    prev_ts = F.coalesce("_pts", "_plast_ts")
    at_first = F.when(F.col("_fstart"), F.col("_first_ts"))
    at_first_run = F.when(F.col("_fchanged"), F.col("_first_ts"))
    out = j.select(
        *[c for c in points.columns], "ts",
        F.when(start, F.lit(0)).otherwise(F.col("ts") - prev_ts - 1).alias("s_last_contact"),
        F.concat_ws("_", "f_id", F.greatest("_itrack", at_first, "_ctrack").cast("string")).alias("f_id_sep"),
        F.greatest("_irun", at_first_run, "_crun").alias("run_ts"))
    return out


def day_parts(points: DataFrame, gap: int = TRACK_GAP, bucket_seconds: int | None = None) -> DataFrame:
    """One row per run of each callsign and day, as if the day stood alone; days are dates, or numbered
    stretches of ``bucket_seconds``.  Points may be ``stays``, which have ``last_ts`` and ``missed`` too.

    ``track`` is the last start of a track within the day (NULL before the first), ``missed`` leaves
    out the gap before the day's first report."""
    w = Window.partitionBy("f_id", "day").orderBy("ts")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = points.select("*", F.unix_seconds("t").alias("ts"),
                      (F.floor(F.unix_seconds("t") / bucket_seconds) if bucket_seconds else F.to_date("t")).alias("day"))
    if "last_ts" not in points.columns:
        d = d.withColumns({"last_ts": F.col("ts"), "missed": F.lit(0)})
    d = d.select("*", F.lag(F.struct(F.col("last_ts").alias("ts"), "locs", "queue")).over(w).alias("before"))
    first = F.col("before").isNull()
    d = d.select("*", first.alias("first"), (~first & (F.col("ts") - F.col("before.ts") >= gap)).alias("start"))
    changed = first | F.col("start") | _differs(F.col("before"), F.struct("locs", "queue"))
    silent = F.when(F.col("start"), 0).when(~F.col("first"), F.col("ts") - F.col("before.ts") - 1)
    d = d.select("*", changed.alias("changed"), silent.alias("s_last_contact")).drop("before")
    head = F.struct("first", "t", "x", "y", "gs", "locs", "queue", "s_last_contact", F.col("ts").alias("run_ts"))
    # Each run's last report knows its first one and the day's silent seconds so far; the others are done with.
    d = d.select("f_id", "day", "ts", "last_ts", F.last(F.when(F.col("changed"), head), ignorenulls=True).over(so_far).alias("head"),
                 F.max(F.when(F.col("start"), F.col("ts"))).over(so_far).alias("track"),
                 F.sum(F.coalesce("s_last_contact", F.lit(0)) + F.col("missed")).over(so_far).alias("silent"),
                 F.coalesce(F.lead("changed").over(w), F.lit(True)).alias("ends")).filter("ends")
    return d.select("f_id", "head.*", "track", (F.col("silent") - F.coalesce(F.lag("silent").over(w), F.lit(0))).alias("missed"),
                    "last_ts", "day")


def _differs(a: Column, b: Column) -> Column:
    return ~a["locs"].eqNullSafe(b["locs"]) | ~a["queue"].eqNullSafe(b["queue"])


def day_ends(parts: DataFrame) -> DataFrame:
    """What each callsign's day looks like from outside; ``run`` is the last run that begins within the day."""
    return parts.groupBy("f_id", "day").agg(
        F.min_by(F.struct(F.col("run_ts").alias("ts"), "locs", "queue"), "run_ts").alias("first"),
        F.max_by(F.struct(F.col("last_ts").alias("ts"), "locs", "queue"), "run_ts").alias("last"),
        F.max("track").alias("track"), F.max(F.when(~F.col("first"), F.col("run_ts"))).alias("run"),
        F.max(F.when(F.col("first"), F.col("missed"))).alias("missed"))


def carried(ends: DataFrame, gap: int = TRACK_GAP) -> DataFrame:
    """Per callsign and day: does its first report begin a run (``begins``), in which track, after how many silent
    seconds; and which run it leaves open, with the seconds that later days add to it."""
    w = Window.partitionBy("f_id").orderBy("day")
    d = ends.withColumn("before", F.lag("last").over(w))
    start = F.col("before").isNull() | (F.col("first.ts") - F.col("before.ts") >= gap)
    d = d.select("*", start.alias("start"), (start | _differs(F.col("before"), F.col("first"))).alias("begins"),
                 F.when(start, 0).otherwise(F.col("first.ts") - F.col("before.ts") - 1).alias("silent"))
    d = d.select("*", F.greatest("track", F.when(F.col("start"), F.col("first.ts"))).alias("last_track"),
                 F.greatest("run", F.when(F.col("begins"), F.col("first.ts"))).alias("last_run"))
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    d = materialize(d.select("f_id", "day", "begins", "silent", "last_run", "missed", F.max("last_run").over(earlier).alias("open_run"),
                             F.when(F.col("start"), F.col("first.ts")).otherwise(F.max("last_track").over(earlier)).alias("first_track")))
    more = d.filter("NOT begins").groupBy("f_id", F.col("open_run").alias("last_run")).agg(F.sum(F.col("missed") + F.col("silent")).alias("more"))
    return d.join(more, ["f_id", "last_run"], "left").select(
        "f_id", "day", "begins", "silent", "first_track", "last_run", F.coalesce("more", F.lit(0)).alias("more"))


def placed_parts(parts: DataFrame, carry: DataFrame) -> DataFrame:
    """Parts of whole days, set into what is carried from day to day: each with its track (``track``, the start, and
    ``f_id_sep``), final seconds, and ``starts``, which is false where it only goes on with an earlier day's run."""
    first = F.col("first")
    silent = F.when(first, F.col("silent")).otherwise(F.col("s_last_contact"))
    more = F.when(F.col("run_ts") == F.col("last_run"), F.col("more")).otherwise(0)
    return (parts.join(carry, ["f_id", "day"]).withColumn("track", F.coalesce("track", "first_track"))
            .withColumns({"starts": ~first | F.col("begins"), "s_last_contact": silent,
                          "s_missed": F.col("missed") + F.when(first, F.col("silent")).otherwise(0) + more,
                          "f_id_sep": F.concat_ws("_", "f_id", F.col("track").cast("string"))}))


def build_state_runs(points_with_queues: DataFrame, gap: int = TRACK_GAP,
                     bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """State runs from points carrying ``t, f_id, x, y, gs, locs, queue``.

    The points are read and sorted once, into the runs of each day; what joins the days reads these alone."""
    parts = materialize(day_parts(points_with_queues, gap, bucket_seconds))
    placed = placed_parts(parts, carried(day_ends(parts), gap))
    return placed.filter("starts").select(*STATE_RUN_COLUMNS)
