"""Movements: classify each track as arrival or departure and measure dwell.

Edge events between consecutive runs of a track mark leaving or entering the
runway and the red zone (the apron-side stand areas).  An arrival taxis from
its first runway exit to its first red-zone entry; a departure from its last
red-zone exit to its last runway entry, so runway crossings count as taxi
time.  Everything is a per-track aggregate with map-side partial aggregation;
the only ordered step (previous run) uses the bucketed kernel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apronflow.functions.sequences import DAY_SECONDS, with_neighbour

MOVEMENT_COLUMNS = ["f_id_sep", "type", "t_taxi_start", "t_taxi_end", "t_taxi", "rwy", "red_zone",
                    "s_missed_rwy", "s_missed_red_zone"]


def _has(locs: Column, word: str) -> Column:
    return F.coalesce(F.exists(locs, lambda l: l.contains(word)), F.lit(False))


def zone_suffix(locs: Column, prefix: str) -> Column:
    """Text after ``prefix`` in the first element of sorted ``locs`` starting with it."""
    first = F.get(F.filter(F.array_sort(locs), lambda l: l.startswith(prefix)), 0)
    return F.substring(first, len(prefix) + 1, 1 << 20)


def run_events(runs: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Runs with the zones of their previous run and the taxi edge events."""
    r = runs.select("f_id_sep", "locs", "s_missed", F.unix_seconds("t").alias("ts"))
    return edge_events(with_neighbour(r, ["f_id_sep"], "ts", ["locs"], "previous", "p_", bucket_seconds))


def edge_events(pairs: DataFrame) -> DataFrame:
    """Add the taxi edge events between ``locs`` and ``p_locs``, the zones of a run and of the one before;
    without one before (``p_ts`` NULL) there is none."""
    has_prev = F.col("p_ts").isNotNull()
    R, Z, A = (_has(F.col("locs"), word) for word in ("rwy", "red_zone", "air"))
    pR, pZ, pA = (_has(F.col("p_locs"), word) for word in ("rwy", "red_zone", "air"))
    return pairs.select(
        "*",
        (has_prev & pR & ~R & ~A).alias("runway_out"),
        (has_prev & ~pZ & Z).alias("red_zone_in"),
        (has_prev & (~pR | pA) & R & ~A).alias("runway_in"),
        (has_prev & pZ & ~Z).alias("red_zone_out"))


def taxi_edges(events: DataFrame, *keys: str) -> DataFrame:
    """Per key the events that may bound its taxi time, each with time, zone name and missed seconds: the first runway
    exit and red-zone entry, the last runway entry and red-zone exit."""
    ts = F.col("ts")

    def event(flag: str, name: Column) -> Column:
        return F.when(F.col(flag), F.struct(ts.alias("ts"), name.alias("name"),
                                            F.col("s_missed").alias("s_missed")))

    return events.groupBy(*keys).agg(
        F.min_by(event("runway_out", zone_suffix(F.col("p_locs"), "rwy_")),
                 F.when(F.col("runway_out"), ts)).alias("rwy_out"),
        F.min_by(event("red_zone_in", zone_suffix(F.col("locs"), "red_zone_")),
                 F.when(F.col("red_zone_in"), ts)).alias("rz_in"),
        F.max_by(event("runway_in", zone_suffix(F.col("locs"), "rwy_")),
                 F.when(F.col("runway_in"), ts)).alias("rwy_in"),
        F.max_by(event("red_zone_out", zone_suffix(F.col("p_locs"), "red_zone_")),
                 F.when(F.col("red_zone_out"), ts)).alias("rz_out"))


def classify_movements(runs: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """One row per track: type ``arr``, ``dep``, ``double`` or NULL, with taxi
    start, end and seconds, runway and red-zone names and missed seconds."""
    return movement_fields(taxi_edges(run_events(runs, bucket_seconds), "f_id_sep"))


def movement_fields(edges: DataFrame) -> DataFrame:
    """The classification of tracks from their ``taxi_edges``."""
    is_arr = F.col("rwy_out.ts") < F.col("rz_in.ts")
    is_dep = F.col("rz_out.ts") < F.col("rwy_in.ts")
    kind = (F.when(is_arr & is_dep, "double").when(is_arr, "arr").when(is_dep, "dep"))
    start = F.when(kind == "arr", F.col("rwy_out.ts")).when(kind == "dep", F.col("rz_out.ts"))
    end = F.when(kind == "arr", F.col("rz_in.ts")).when(kind == "dep", F.col("rwy_in.ts"))
    rwy_ev = F.when(kind == "arr", F.col("rwy_out")).when(kind == "dep", F.col("rwy_in"))
    rz_ev = F.when(kind == "arr", F.col("rz_in")).when(kind == "dep", F.col("rz_out"))
    return edges.select(
        "f_id_sep", kind.alias("type"),
        F.timestamp_seconds(start).alias("t_taxi_start"),
        F.timestamp_seconds(end).alias("t_taxi_end"),
        (end - start).cast("int").alias("t_taxi"),
        rwy_ev["name"].alias("rwy"), rz_ev["name"].alias("red_zone"),
        rwy_ev["s_missed"].alias("s_missed_rwy"), rz_ev["s_missed"].alias("s_missed_red_zone"))


def dwell_keys() -> Column:
    """What a run's duration counts for: its zones, and its queues as ``<queue>_queue``."""
    none = F.array().cast("array<string>")
    return F.array_union(F.coalesce("locs", none),
                         F.transform(F.coalesce("queue", none), lambda q: F.concat(q, F.lit("_queue"))))


def dwell_maps(entries: DataFrame) -> DataFrame:
    """One map per track from rows of f_id_sep, key and secs."""
    return (entries.groupBy("f_id_sep", "key").agg(F.sum("secs").alias("secs")).groupBy("f_id_sep").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "secs")))).alias("t_spent")))


def zone_dwell_times(runs: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Per track, a map from zone (and ``<queue>_queue``) to seconds spent.

    A run lasts until the next run of its track; the last run counts nowhere.
    Overlapping zones each get the full duration.  A track with no timed run
    has a NULL map.
    """
    r = runs.select("f_id_sep", "locs", "queue", F.unix_seconds("t").alias("ts"))
    r = with_neighbour(r, ["f_id_sep"], "ts", [], "next", "n_", bucket_seconds)
    r = r.filter(F.col("n_ts").isNotNull()).withColumn("dur", F.col("n_ts") - F.col("ts"))
    spent = dwell_maps(r.select("f_id_sep", F.col("dur").alias("secs"), F.explode(dwell_keys()).alias("key")))
    return runs.select("f_id_sep").distinct().join(spent, "f_id_sep", "left")


def build_movements(runs: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Every track's classification joined with its dwell map."""
    return classify_movements(runs, bucket_seconds).join(
        zone_dwell_times(runs, bucket_seconds), "f_id_sep", "left")


def tag_outer_ramp(runs: DataFrame) -> DataFrame:
    """Add ``xramp`` to runs on the ramp but in no red zone."""
    outer = F.array_contains("locs", "ramp") & ~F.exists("locs", lambda l: l.contains("red_zone"))
    return runs.withColumn("locs", F.when(outer, F.array_sort(F.array_union("locs", F.array(F.lit("xramp")))))
                           .otherwise(F.col("locs")))


def taxi_routes(runs: DataFrame, movements: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """How often arrivals and departures take each sequence of taxiways, and their mean taxi time.

    A track adds a taxiway to its route whenever it enters it while taxiing.  Only
    these entries are gathered per track, in time order."""
    tracks = movements.filter(F.col("type").isin("arr", "dep"))
    taxiing = runs.join(tracks.select("f_id_sep", "t_taxi_start", "t_taxi_end"), "f_id_sep").filter(
        "t >= t_taxi_start AND t < t_taxi_end")
    none = F.array().cast("array<string>")
    visits = with_neighbour(
        taxiing.select("f_id_sep", F.unix_seconds("t").alias("ts"),
                       F.filter(F.coalesce("locs", none), lambda l: l.startswith("twy_")).alias("twys")),
        ["f_id_sep"], "ts", ["twys"], "previous", "p_", bucket_seconds)
    entered = visits.select("f_id_sep", "ts", F.array_sort(F.array_except("twys", F.coalesce("p_twys", none))).alias("new"))
    routes = entered.filter(F.size("new") > 0).groupBy("f_id_sep").agg(F.array_join(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("ts", "new"))), lambda x: x["new"])), " > ").alias("route"))
    return (tracks.join(routes, "f_id_sep", "left")
            .groupBy("type", "rwy", F.coalesce("route", F.lit("")).alias("route"))
            .agg(F.count("*").alias("n_tracks"), F.avg("t_taxi").alias("mean_taxi_s")))


def mean_taxi_out_by_runway(movements: DataFrame) -> DataFrame:
    """Departure count and mean taxi-out seconds per runway (NULL runway kept)."""
    return (movements.filter((F.col("type") == "dep") & F.col("t_taxi").isNotNull())
            .groupBy("rwy").agg(F.count("*").alias("n"), F.avg("t_taxi").alias("mean_t_taxi")))


def widen_dwell(departures: DataFrame, keys: list[str]) -> DataFrame:
    """One column per dwell key (for example each ``<queue>_queue``), 0 when
    the key or the whole map is absent."""
    return departures.select("flt_sep_id", "horizon", *[
        F.coalesce(F.try_element_at("t_spent", F.lit(k)), F.lit(0)).cast("long").alias(k) for k in keys])


def own_queue_time(departures: DataFrame) -> DataFrame:
    """Seconds in the queue of the runway the flight took off from."""
    key = F.concat(F.col("trwy"), F.lit("_queue"))
    own = F.coalesce(F.try_element_at("t_spent", key), F.lit(0)).cast("long")
    return departures.select("flt_sep_id", "horizon", "trwy", "t_taxi", own.alias("own_queue_s"))


def queue_profile(own: DataFrame, by: str = "month", year: int | None = None,
                  tz: str = "Europe/Amsterdam") -> DataFrame:
    """Mean own-queue time of horizon-0 departures per local month or day of
    year of the taxi end."""
    local = F.from_utc_timestamp(F.col("t_taxi_end"), tz)
    period = F.month(local) if by == "month" else F.dayofyear(local)
    d = own.filter(F.col("horizon") == 0)
    if year is not None:
        d = d.filter(F.year(local) == year)
    return d.groupBy(period.alias("period")).agg(F.count("*").alias("n"),
                                                 F.avg("own_queue_s").alias("mean_queue_s"))
