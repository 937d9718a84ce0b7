"""The point-in-time departures table.

Each eligible departing flight is matched to its observed taxi-out track and
expanded to four prediction horizons before its anchor (the last start-up
request).  Every feature is looked up as it was known at the prediction time
``t_predict``: the flight's plan version valid then, traffic planned around
its off-block estimate, the newest weather forecast and the newest runway plan
published by then.  Only the label (taxi time) and the anchor use hindsight.

Range lookups are bucketed equi-joins (see ``functions.intervals``); the
per-flight lookups are equi-joins on the flight id with range residuals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apronflow.functions.calendar import HOME_ZONE, local_calendar
from apronflow.functions.intervals import explode_intervals, explode_window, point_bucket
from apronflow.operators.flights import eligible
from apronflow.operators.forecasts import WEATHER_COLUMNS
from apronflow.operators.runway_plans import RUNWAY_COLUMNS

HORIZONS = (0, 30, 120, 180)
TRAFFIC_BAND = 600
TRAFFIC_BUCKET = 600
LOOKUP_BUCKET = 3600

MATCH_COLUMNS = ["flt_sep_id", "f_id_sep", "t0_predict", "final_trwy", "rwy", "red_zone", "t_taxi",
                 "t_taxi_start", "t_taxi_end", "s_missed_rwy", "s_missed_red_zone"]
PROBE_COLUMNS = ["flt_sep_id", "horizon", "t_predict", "trwy", "actype", "obt_predict", "depgnr", "sid",
                 "center_crossing"]
DEPARTURE_COLUMNS = (
    ["flt_sep_id", "horizon", "t_predict", "t0_predict", "f_id_sep", "final_trwy", "rwy", "red_zone",
     "t_taxi", "t_taxi_start", "t_taxi_end", "s_missed_rwy", "s_missed_red_zone", "t_spent", "trwy",
     "actype", "obt_predict", "depgnr", "sid", "center_crossing", "n_civil", "n_dep", "n_arr", "wtc"]
    + WEATHER_COLUMNS + RUNWAY_COLUMNS + ["local_doy", "local_dow", "local_mod", "local_week"])


DAY = 86_400


def track_identity(movements: DataFrame) -> DataFrame:
    """Add ``callsign`` (text before the last '_') and ``track_start``."""
    m = F.regexp_extract("f_id_sep", r"^(.*)_(-?[0-9]+)$", 1)
    s = F.regexp_extract("f_id_sep", r"^(.*)_(-?[0-9]+)$", 2)
    return movements.withColumn("callsign", m).withColumn("track_start", F.timestamp_seconds(s.cast("long")))


def runway_ends(rwy):
    return F.split(rwy, "/")


def match_tracks(anchors: DataFrame, movements: DataFrame) -> DataFrame:
    """Each anchor's taxi-out track: same callsign, track start within the
    flight's log range, a departure with a taxi time, final planned runway an
    end of the runway used.  Several matches: latest track start wins (the
    track id is the callsign and start, so this is a total order)."""
    a = explode_intervals(anchors.filter(F.col("t0_predict").isNotNull()), "flt_sep_first", "flt_sep_last", DAY, "_day")
    m = track_identity(movements).filter((F.col("type") == "dep") & F.col("t_taxi").isNotNull()) \
        .withColumn("_day_m", point_bucket(F.col("track_start"), DAY))
    # With the day in the key, a callsign that flies daily meets its own day's tracks only.
    j = a.join(m, (a["acid"] == m["callsign"]) & (a["_day"] == m["_day_m"])
               & (m["track_start"] >= a["flt_sep_first"]) & (m["track_start"] < a["flt_sep_last"])
               & F.array_contains(runway_ends(m["rwy"]), a["final_trwy"]))
    cols = [c for c in MATCH_COLUMNS if c != "flt_sep_id"]
    best = j.groupBy("flt_sep_id").agg(
        F.max_by(F.struct(*cols), F.col("track_start")).alias("b"))
    return best.select("flt_sep_id", *[F.col("b")[c].alias(c) for c in cols])


def expand_horizons(matched: DataFrame, horizons=HORIZONS) -> DataFrame:
    h = F.explode(F.array(*[F.lit(x) for x in horizons])).alias("horizon")
    return matched.select("*", h).withColumn(
        "t_predict", F.timestamp_add("MINUTE", -F.col("horizon"), F.col("t0_predict")))


def horizon_probes(matched: DataFrame, versions: DataFrame, horizons=HORIZONS) -> DataFrame:
    """The flight's eligible version valid at each ``t_predict``."""
    p = expand_horizons(matched.select("flt_sep_id", "t0_predict"), horizons)
    v = eligible(versions).filter(F.col("valid_from") < F.col("valid_to")).select(
        F.col("flt_sep_id").alias("_vid"), "valid_from", "valid_to", "src_file", "line_no", "trwy",
        "actype", "obt_predict", F.col("depGnr").alias("depgnr"), "sid", "center_crossing")
    j = p.join(v, (p["flt_sep_id"] == v["_vid"]) & (v["valid_from"] <= p["t_predict"])
               & (p["t_predict"] < v["valid_to"]))
    w = Window.partitionBy("flt_sep_id", "horizon").orderBy(
        F.col("valid_from").desc(), "src_file", "line_no")
    one = j.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return one.filter(F.col("obt_predict").isNotNull()).select(*PROBE_COLUMNS).withColumn(
        "horizon", F.col("horizon").cast("int"))


def traffic_counts(probes: DataFrame, versions: DataFrame, band: int = TRAFFIC_BAND,
                   bucket: int = TRAFFIC_BUCKET) -> DataFrame:
    """Versions valid at ``t_predict`` whose event time is within ``band``
    seconds of the probe's off-block estimate: civil, departure and arrival
    counts (NULL when none)."""
    event = (F.when(F.col("dep_arr") == 0, F.col("obt_predict"))
             .when(F.col("dep_arr") == 1, F.col("at_predict")))
    v = (versions.filter(F.col("valid_from") < F.col("valid_to"))
         .select("valid_from", "valid_to", "civ_reg_gnr", "dep_arr", event.alias("event"))
         .filter(F.col("event").isNotNull())
         .withColumn("_bucket", point_bucket(F.col("event"), bucket)))
    p = explode_window(probes.select("flt_sep_id", "horizon", "t_predict", "obt_predict"),
                       "obt_predict", band, band, bucket)
    j = p.join(v, "_bucket").filter(
        (F.col("valid_from") <= F.col("t_predict")) & (F.col("t_predict") < F.col("valid_to"))
        & (F.abs(F.unix_seconds("event") - F.unix_seconds("obt_predict")) <= band))
    civ = F.col("civ_reg_gnr")
    counts = j.groupBy("flt_sep_id", "horizon").agg(
        F.count_if(civ).alias("n_civil"),
        F.count_if(~civ & (F.col("dep_arr") == 0)).alias("n_dep"),
        F.count_if(~civ & (F.col("dep_arr") == 1)).alias("n_arr"))
    return probes.select("flt_sep_id", "horizon").join(counts, ["flt_sep_id", "horizon"], "left")


def _latest_valid(probes: DataFrame, table: DataFrame, order: list[str], cols: list[str],
                  bucket: int) -> DataFrame:
    """The row of ``table`` published by ``t_predict`` and valid at
    ``obt_predict`` that is largest in ``order``; NULL columns when none."""
    t = explode_intervals(table.select("t_publish", "valid_from", "valid_to", *order, *cols)
                          .filter(F.col("valid_from") < F.col("valid_to")),
                          "valid_from", "valid_to", bucket)
    p = probes.select("flt_sep_id", "horizon", "t_predict", "obt_predict",
                      point_bucket(F.col("obt_predict"), bucket).alias("_bucket"))
    j = p.join(t, "_bucket").filter(
        (F.col("t_publish") <= F.col("t_predict")) & (F.col("valid_from") <= F.col("obt_predict"))
        & (F.col("obt_predict") < F.col("valid_to")))
    best = j.groupBy("flt_sep_id", "horizon").agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("b"))
    best = best.select("flt_sep_id", "horizon", *[F.col("b")[c].alias(c) for c in cols])
    return probes.select("flt_sep_id", "horizon").join(best, ["flt_sep_id", "horizon"], "left")


def latest_weather(probes: DataFrame, forecasts: DataFrame, bucket: int = LOOKUP_BUCKET) -> DataFrame:
    """Newest forecast (highest id, then latest step) published by the
    prediction time and valid at the off-block estimate."""
    f = forecasts.withColumnRenamed("t", "step_t")
    return _latest_valid(probes, f, ["forecast_id", "step_t"], WEATHER_COLUMNS, bucket)


def latest_runway_plan(probes: DataFrame, plans: DataFrame, bucket: int = LOOKUP_BUCKET) -> DataFrame:
    """Newest runway plan (latest publication, then highest wfs and form id)
    published by the prediction time and valid at the off-block estimate."""
    p = plans.withColumn("_pub", F.col("t_publish"))
    return _latest_valid(probes, p, ["_pub", "wfs_id", "form_id"], RUNWAY_COLUMNS, bucket)


def build_departures(matched: DataFrame, probes: DataFrame, dwell: DataFrame, traffic: DataFrame,
                     weather: DataFrame, runway: DataFrame, types: DataFrame,
                     tz: str = HOME_ZONE) -> DataFrame:
    keys = ["flt_sep_id", "horizon"]
    wtc = types.select(F.col("designator").alias("actype"), "wtc")
    d = (probes.join(matched, "flt_sep_id")
         .join(dwell, "f_id_sep", "left")
         .join(traffic, keys, "left").join(weather, keys, "left").join(runway, keys, "left")
         .join(wtc, "actype", "left"))
    return local_calendar(d, "t_predict", tz).select(*DEPARTURE_COLUMNS)
