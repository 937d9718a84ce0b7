"""Runway conflicts: two targets on one runway at the same time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apronflow.functions.intervals import explode_intervals, point_bucket
from apronflow.functions.sequences import DAY_SECONDS, with_neighbour

OVERLAP_BUCKET = 600


def zone_stays(runs: DataFrame, wanted: Callable[[Column], Column], bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """``f_id_sep, zone, t_in, t_out``: each longest unbroken stay of a track in a zone whose name is ``wanted``.

    A run lasts until the track's next run.  The last run has no duration: it ends every stay, and a
    stay that would begin with it is left out."""
    none = F.array().cast("array<string>")
    r = runs.select("f_id_sep", F.unix_seconds("t").alias("ts"), F.filter(F.coalesce("locs", none), wanted).alias("zones"))
    r = with_neighbour(r, ["f_id_sep"], "ts", ["zones"], "previous", "p_", bucket_seconds)
    r = with_neighbour(r, ["f_id_sep"], "ts", [], "next", "n_", bucket_seconds)
    held = F.when(F.col("n_ts").isNotNull(), F.col("zones")).otherwise(none)
    before = F.coalesce("p_zones", none)
    edges = F.concat(F.transform(F.array_except(held, before), lambda z: F.struct(z.alias("zone"), F.lit(True).alias("enters"))),
                     F.transform(F.array_except(before, held), lambda z: F.struct(z.alias("zone"), F.lit(False).alias("enters"))))
    e = r.select("f_id_sep", "ts", F.explode(edges).alias("e")).select("f_id_sep", "ts", "e.*")
    stays = with_neighbour(e, ["f_id_sep", "zone"], "ts", [], "next", "n_", bucket_seconds).filter("enters")
    return stays.select("f_id_sep", "zone", F.timestamp_seconds("ts").alias("t_in"), F.timestamp_seconds("n_ts").alias("t_out"))


def runway_conflicts(runs: DataFrame, bucket_seconds: int = OVERLAP_BUCKET) -> DataFrame:
    """One row per two stays of different tracks on one runway that overlap for more than 0 s.

    ``first_track`` came first (at equal times: the smaller id).  ``fast`` tells whether either
    track was airborne or at flying speed during the overlap.  The overlap begins with the second
    stay, so each pair is found once, in the bucket of that moment."""
    stays = zone_stays(runs, lambda z: z.startswith("rwy_")).withColumn("rwy", F.substring("zone", 5, 1 << 20)).drop("zone")
    first = explode_intervals(stays, "t_in", "t_out", bucket_seconds).withColumnsRenamed(
        {"f_id_sep": "first_track", "t_in": "first_in", "t_out": "first_out"})
    second = stays.withColumn("_bucket", point_bucket(F.col("t_in"), bucket_seconds)).withColumnRenamed("f_id_sep", "second_track")
    pairs = first.join(second, ["rwy", "_bucket"]).filter(
        (F.struct("first_in", "first_track") < F.struct("t_in", "second_track"))
        & (F.col("first_track") != F.col("second_track")) & (F.col("t_in") < F.col("first_out")))
    pairs = pairs.select("rwy", "first_track", "second_track", F.col("t_in").alias("t_start"),
                         F.least("first_out", "t_out").alias("t_end"))

    key = ["rwy", "first_track", "second_track", "t_start"]
    sides = explode_intervals(pairs.withColumn("f_id_sep", F.explode(F.array("first_track", "second_track"))),
                              "t_start", "t_end", bucket_seconds)
    air = explode_intervals(zone_stays(runs, lambda z: z == "air"), "t_in", "t_out", bucket_seconds).drop("zone")
    fast = (sides.join(air, ["f_id_sep", "_bucket"]).filter("t_in < t_end AND t_out > t_start")
            .select(*key, F.lit(True).alias("fast")).distinct())
    return pairs.join(fast, key, "left").select(
        *key, "t_end", (F.unix_seconds("t_end") - F.unix_seconds("t_start")).alias("s_overlap"),
        F.coalesce("fast", F.lit(False)).alias("fast"))
