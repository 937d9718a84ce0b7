"""Flight-plan change log to flights and their versions (type-2 history).

A flight plan ``(sfplid, acid)`` produces many snapshots.  Bursts of
snapshots a second or two apart are collapsed to their last row; flights are
identified by their actual take-off (leaving home) or landing (reaching home)
time, and leftover snapshots form cancelled flights.  Every version gets the
interval ``[t, next t)`` during which it was the flight's latest known state.

Windows here are keyed by flight plan or flight, whose snapshots are bounded
by the plan's life (a few dozen rows), so no key is hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apronflow.sources.flight_log import LOG_COLUMNS

HOME = "QHUB"
BURST_GAP = 2
SESSION_GAP = 8 * 3600
GA_GATES = r"A[1-2]\d|GD|GL|HG"
PLAN_KEYS = ["sfplid", "acid"]
ORDER = ["t", "src_file", "line_no"]

CLEAN_COLUMNS = LOG_COLUMNS + ["landplane", "civ_reg_gnr", "dep_arr", "local", "obt_predict", "at_predict"]
VERSION_COLUMNS = CLEAN_COLUMNS + ["flown", "flt_sep_id", "flt_sep_first", "flt_sep_last",
                                   "valid_from", "valid_to"]


def _nsafe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                extra: Column | None = None) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_k_{k}"]) for k in keys])
    if extra is not None:
        cond = cond & extra
    return left.join(r, cond, how).drop(*[f"_k_{k}" for k in keys])


def debounce(log: DataFrame, keys: list[str] = PLAN_KEYS, gap: int = BURST_GAP) -> DataFrame:
    """Keep the last row of each burst: a row survives when no row of its plan
    follows or the next row is more than ``gap`` seconds later."""
    w = Window.partitionBy(*keys).orderBy(*ORDER)
    nxt = F.lead("t").over(w)
    return (log.withColumn("_next_t", nxt)
            .filter(F.col("_next_t").isNull()
                    | (F.unix_seconds("_next_t") - F.unix_seconds("t") > gap))
            .drop("_next_t"))


def flag_general_aviation(df: DataFrame) -> DataFrame:
    reg = F.col("reg")
    flag = (F.coalesce(F.col("acid") == reg, F.lit(False))
            | F.coalesce(F.concat(F.lit("N"), F.col("acid")) == reg, F.lit(False))
            | F.coalesce(F.col("depGnr").rlike(GA_GATES), F.lit(False))
            | F.coalesce(F.col("arrGnr").rlike(GA_GATES), F.lit(False)))
    return df.withColumn("civ_reg_gnr", flag)


def classify_direction(df: DataFrame, home: str = HOME) -> DataFrame:
    dep_home = F.col("adep") == home
    arr_home = F.col("dest") == home
    dep_arr = (F.when(F.col("adep").isNull() | F.col("dest").isNull(), F.lit(None))
               .when(dep_home & arr_home, 3).when(dep_home, 0).when(arr_home, 1).otherwise(2))
    local = ~(F.coalesce(dep_home, F.lit(False)) != F.coalesce(arr_home, F.lit(False)))
    return df.withColumn("dep_arr", dep_arr.cast("int")).withColumn("local", local)


def best_estimates(df: DataFrame) -> DataFrame:
    return (df.withColumn("obt_predict", F.coalesce("tobt", "eobt", "sobt"))
            .withColumn("at_predict", F.coalesce("slot", "eta")))


def flag_landplanes(df: DataFrame, types: DataFrame) -> DataFrame:
    """``landplane`` from the type lookup; unknown or NULL types are false.

    The lookup has one row per designator; Spark broadcasts it while it is under the session's threshold.
    """
    lookup = types.select(F.col("designator").alias("_des"), F.col("landplane").alias("_lp"))
    joined = df.join(lookup, df["actype"] == lookup["_des"], "left")
    return joined.withColumn("landplane", F.coalesce("_lp", F.lit(False))).drop("_des", "_lp")


def clean_flight_log(typed: DataFrame, types: DataFrame, home: str = HOME) -> DataFrame:
    d = debounce(typed.filter(F.col("t").isNotNull()))
    d = flag_landplanes(d, types)
    d = best_estimates(classify_direction(flag_general_aviation(d), home))
    return d.select(*CLEAN_COLUMNS)


def _flight_id(*parts: Column) -> Column:
    """Concatenate with '_' treating NULL as empty text."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("_"))
        pieces.append(F.coalesce(p.cast("string"), F.lit("")))
    return F.concat(*pieces)


def session_starts(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Flag rows that start a plan session: first row or a gap of ``gap`` or more."""
    w = Window.partitionBy(*PLAN_KEYS).orderBy(*ORDER)
    prev = F.lag("t").over(w)
    return log.withColumn("_session_start",
                          prev.isNull() | (F.unix_seconds("t") - F.unix_seconds(prev) >= gap))


def flown_flights(log: DataFrame, home: str = HOME, gap: int = SESSION_GAP) -> DataFrame:
    """One row per flown flight: ``sfplid, acid, flt_sep_id, flt_sep_first, flt_sep_last``."""
    dep = (log.filter((F.col("adep") == home) & F.col("atd").isNotNull())
           .groupBy(*PLAN_KEYS, F.col("atd").alias("event")).agg(F.max("t").alias("flt_sep_last")))
    arr = (log.filter((F.col("dest") == home) & F.col("ata").isNotNull())
           .groupBy(*PLAN_KEYS, F.col("ata").alias("event")).agg(F.max("t").alias("flt_sep_last")))
    flights = dep.unionByName(arr).distinct()
    starts = (session_starts(log, gap).filter("_session_start")
              .select(*PLAN_KEYS, F.col("t").alias("_start")))
    # Latest session start at or before the flight's last row, per plan: an
    # equi-join on the plan key with a range residual; plans are small.
    with_start = _nsafe_join(flights, starts, PLAN_KEYS, "left",
                             extra=F.col("_start") <= F.col("flt_sep_last"))
    first = with_start.groupBy(*PLAN_KEYS, "event", "flt_sep_last").agg(
        F.max("_start").alias("flt_sep_first"))
    return first.select(
        *PLAN_KEYS,
        _flight_id(F.col("sfplid"), F.col("acid"), F.unix_seconds("event")).alias("flt_sep_id"),
        "flt_sep_first", "flt_sep_last")


def assign_flown(log: DataFrame, flights: DataFrame) -> DataFrame:
    """Rows inside a flown flight's closed interval; overlapping flights repeat rows."""
    f = flights.select(*PLAN_KEYS, "flt_sep_id", "flt_sep_first", "flt_sep_last")
    inside = (F.col("t") >= F.col("flt_sep_first")) & (F.col("t") <= F.col("flt_sep_last"))
    return _nsafe_join(log, f, PLAN_KEYS, "inner", extra=inside).withColumn("flown", F.lit(True))


def unflown_rows(log: DataFrame, flights: DataFrame) -> DataFrame:
    f = flights.select(*PLAN_KEYS, "flt_sep_first", "flt_sep_last")
    inside = (F.col("t") >= F.col("flt_sep_first")) & (F.col("t") <= F.col("flt_sep_last"))
    return _nsafe_join(log, f, PLAN_KEYS, "left_anti", extra=inside)


def cancelled_flights(unflown: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Leftover rows re-sessionized by the gap rule; each session is a
    cancelled flight ``<sfplid>_<acid>_<last epoch>_DNF``."""
    s = session_starts(unflown, gap)
    w = Window.partitionBy(*PLAN_KEYS).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_sid", F.max(F.when(F.col("_session_start"), F.col("t"))).over(w))
    bounds = Window.partitionBy(*PLAN_KEYS, "_sid")
    s = (s.withColumn("flt_sep_first", F.min("t").over(bounds))
         .withColumn("flt_sep_last", F.max("t").over(bounds)))
    return (s.withColumn("flt_sep_id", F.concat(
        _flight_id(F.col("sfplid"), F.col("acid"), F.unix_seconds("flt_sep_last")), F.lit("_DNF")))
        .withColumn("flown", F.lit(False))
        .drop("_session_start", "_sid"))


def validity_ranges(versions: DataFrame) -> DataFrame:
    """``[t, next t)`` per flight; the last version's range is empty."""
    w = Window.partitionBy("flt_sep_id").orderBy(*ORDER)
    return (versions.withColumn("valid_from", F.col("t"))
            .withColumn("valid_to", F.coalesce(F.lead("t").over(w), F.col("t"))))


def build_flight_versions(clean: DataFrame, home: str = HOME, gap: int = SESSION_GAP) -> DataFrame:
    flights = flown_flights(clean, home, gap)
    flown = assign_flown(clean, flights)
    cancelled = cancelled_flights(unflown_rows(clean, flights), gap)
    cols = CLEAN_COLUMNS + ["flown", "flt_sep_id", "flt_sep_first", "flt_sep_last"]
    versions = flown.select(*cols).unionByName(cancelled.select(*cols)).distinct()
    return validity_ranges(versions).select(*VERSION_COLUMNS)


def eligible(versions: DataFrame, directions: tuple[int, ...] = (0,)) -> DataFrame:
    """Versions of flown, non-local, non-general-aviation land planes: departures (0), arrivals (1) or both."""
    cond = (F.col("flown") & F.col("landplane") & ~F.col("local") & ~F.col("civ_reg_gnr")
            & F.col("dep_arr").isin(*directions))
    return versions.filter(F.coalesce(cond, F.lit(False)))


def departure_anchors(versions: DataFrame) -> DataFrame:
    """Per eligible flight: anchor ``t0_predict`` (last start-up request), log
    range and the final planned runway."""
    e = eligible(versions)
    final = F.when(F.col("t") == F.col("flt_sep_last"), F.col("trwy"))
    return e.groupBy("flt_sep_id").agg(
        F.max("acid").alias("acid"), F.max("asrt").alias("t0_predict"),
        F.max("flt_sep_first").alias("flt_sep_first"), F.max("flt_sep_last").alias("flt_sep_last"),
        F.max(final).alias("final_trwy"))
