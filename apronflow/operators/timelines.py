"""What the tower logged, beside what surveillance saw and what was expected before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apronflow.functions.intervals import explode_intervals, point_bucket
from apronflow.operators.departures import DAY, HORIZONS, TRAFFIC_BAND, track_identity
from apronflow.operators.flights import eligible

FLIGHT = ["flt_sep_id", "type"]


def _both_ways(versions: DataFrame) -> DataFrame:
    """Eligible versions of departures and arrivals with ``type`` ``dep`` or ``arr``."""
    return eligible(versions, (0, 1)).withColumn("type", F.when(F.col("dep_arr") == 0, "dep").otherwise("arr"))


def _latest(dep: str, arr: str) -> Column:
    """The newest value that the flight's versions state, of one column for departures and another for arrivals."""
    value = F.when(F.col("type") == "dep", F.col(dep)).otherwise(F.col(arr))
    return F.max_by(value, F.when(value.isNotNull(), F.struct("t", "src_file", "line_no")))


def flight_timeline(versions: DataFrame, movements: DataFrame) -> DataFrame:
    """Logged and seen stand and runway times of every arriving and departing flight.

    Of the tracks that bear the flight's callsign and begin within its log range, the one whose runway time
    is nearest to the logged one is taken, then the latest.  A flight without such a track or without
    a logged runway time keeps its row, with NULL for all that surveillance would tell."""
    logged = _both_ways(versions).groupBy(*FLIGHT).agg(
        F.max("acid").alias("acid"), F.max("flt_sep_first").alias("flt_sep_first"), F.max("flt_sep_last").alias("flt_sep_last"),
        _latest("aobt", "aibt").alias("stand_log"), _latest("atd", "ata").alias("runway_log"), _latest("trwy", "lrwy").alias("rwy_log"))
    is_dep = F.col("type") == "dep"
    tracks = track_identity(movements.filter(F.col("type").isin("dep", "arr"))).select(
        "type", F.col("callsign").alias("acid"), point_bucket(F.col("track_start"), DAY).alias("_day"), "track_start", "f_id_sep",
        F.col("rwy").alias("rwy_seen"), F.when(is_dep, F.col("t_taxi_start")).otherwise(F.col("t_taxi_end")).alias("stand_seen"),
        F.when(is_dep, F.col("t_taxi_end")).otherwise(F.col("t_taxi_start")).alias("runway_seen"))
    ranges = explode_intervals(logged.filter("runway_log IS NOT NULL").select(
        *FLIGHT, "acid", "runway_log", "flt_sep_first", "flt_sep_last"), "flt_sep_first", "flt_sep_last", DAY, "_day")
    off = F.abs(F.unix_micros("runway_seen") - F.unix_micros("runway_log"))
    seen = ["f_id_sep", "rwy_seen", "stand_seen", "runway_seen"]
    best = (ranges.join(tracks, ["type", "acid", "_day"])
            .filter("track_start >= flt_sep_first AND track_start < flt_sep_last")
            .groupBy(*FLIGHT).agg(F.max_by(F.struct(*seen), F.struct(-off, "track_start")).alias("best"))
            .select(*FLIGHT, "best.*"))
    apart = lambda place: F.unix_seconds(f"{place}_seen") - F.unix_seconds(f"{place}_log")
    return logged.join(best, FLIGHT, "left").select(
        *FLIGHT, "acid", "f_id_sep", "rwy_log", "rwy_seen", "stand_log", "stand_seen", "runway_log", "runway_seen",
        apart("stand").alias("d_stand"), apart("runway").alias("d_runway"))


def estimate_accuracy(versions: DataFrame, horizons: tuple[int, ...] = HORIZONS, band: int = TRAFFIC_BAND) -> DataFrame:
    """Errors of the off-block and landing estimates that were valid some minutes before the event, per horizon.

    Flights without an actual time do not count; ``pct_<band>`` is the share of errors of up to ``band`` seconds."""
    v = _both_ways(versions)
    actual = v.groupBy(*FLIGHT).agg(_latest("aobt", "ata").alias("actual")).filter("actual IS NOT NULL")
    estimate = F.when(F.col("type") == "dep", F.col("obt_predict")).otherwise(F.col("at_predict"))
    known = v.select(*FLIGHT, "valid_from", "valid_to", estimate.alias("estimate")).join(actual, FLIGHT)

    def error_at(minutes: int) -> Column:
        moment = F.timestamp_add("MINUTE", F.lit(-minutes), F.col("actual"))
        valid = (F.col("valid_from") <= moment) & (moment < F.col("valid_to"))
        return F.max(F.when(valid, F.unix_seconds("estimate") - F.unix_seconds("actual")))
    flights = known.groupBy(*FLIGHT).agg(F.array(*[
        F.struct(F.lit(h).alias("horizon"), error_at(h).alias("e")) for h in horizons]).alias("at"))
    e = F.col("e")
    return flights.select("type", F.inline("at")).groupBy("type", "horizon").agg(
        F.count("*").alias("n_flights"), F.count(e).alias("n_known"), F.avg(e).alias("mean_error"),
        F.avg(F.abs(e)).alias("mae"), (F.avg((F.abs(e) <= band).cast("double")) * 100).alias(f"pct_{band}"))
