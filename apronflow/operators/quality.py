"""Data-quality audits of the derived tables.

Each audit is one or two grouped aggregates (conditional distinct counts
rather than scalar subqueries) plus, where useful, a side list of the
offending rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apronflow.functions.intervals import explode_intervals, point_bucket
from apronflow.operators.departures import DAY, runway_ends, track_identity
from apronflow.operators.flights import eligible
from apronflow.operators.forecasts import WEATHER_COLUMNS
from apronflow.operators.runway_plans import RUNWAY_COLUMNS

HORIZONS = (0, 30, 120, 180)


def movement_census(movements: DataFrame) -> DataFrame:
    m = track_identity(movements)
    return m.groupBy("type").agg(F.count_distinct("f_id_sep").alias("n_tracks"),
                                 F.count_distinct("callsign").alias("n_callsigns"))


def double_tracks(movements: DataFrame) -> DataFrame:
    return movements.filter(F.col("type") == "double").select(
        "f_id_sep", "t_taxi_start", "t_taxi_end", "t_taxi", "rwy", "red_zone")


FUNNEL_STAGES = ["all", "has_anchor", "same_callsign", "in_range", "is_dep", "has_taxi", "same_runway"]


def match_funnel(anchors: DataFrame, movements: DataFrame) -> DataFrame:
    """Anchors surviving each cumulative matching condition, anchors lost at
    each stage and survivors with two or more qualifying tracks."""
    m = track_identity(movements).select(
        "callsign", "track_start", "type", "t_taxi", "rwy")
    # Tracks of a callsign are only counted; with the day in the key, its flights then meet the tracks of their own days.
    known = anchors.join(m.groupBy(F.col("callsign").alias("acid")).agg(F.count("*").alias("q3")), "acid", "left")
    days = explode_intervals(known.select("flt_sep_id", "acid", "t0_predict", "flt_sep_first", "flt_sep_last", "final_trwy"),
                             "flt_sep_first", "flt_sep_last", DAY, "_day")
    m = m.withColumn("_day", point_bucket(F.col("track_start"), DAY)).withColumnRenamed("callsign", "acid")
    c4 = (F.col("track_start") >= F.col("flt_sep_first")) & (F.col("track_start") < F.col("flt_sep_last"))
    c5 = c4 & (F.col("type") == "dep")
    c6 = c5 & F.col("t_taxi").isNotNull()
    c7 = c6 & F.coalesce(F.array_contains(runway_ends(F.col("rwy")), F.col("final_trwy")), F.lit(False))
    met = days.filter("t0_predict IS NOT NULL").join(m, ["acid", "_day"]).groupBy("flt_sep_id").agg(
        *[F.sum(F.coalesce(c, F.lit(False)).cast("int")).alias(f"q{i}") for i, c in enumerate([c4, c5, c6, c7], start=4)])
    has_anchor = F.col("t0_predict").isNotNull()
    per = known.select("flt_sep_id", has_anchor.cast("int").alias("q2"), F.when(has_anchor, F.col("q3")).alias("q3")).join(
        met, "flt_sep_id", "left")
    aggs = [F.count("*").alias("n1"), F.lit(0).alias("m1"),
            F.sum("q2").alias("n2"), F.lit(0).alias("m2")]
    for i in range(3, 8):
        aggs += [F.count_if(F.col(f"q{i}") >= 1).alias(f"n{i}"), F.count_if(F.col(f"q{i}") >= 2).alias(f"m{i}")]
    counts = per.agg(*aggs)
    stages = F.explode(F.array(*[F.struct(F.lit(i).alias("stage"), F.lit(name).alias("name"),
                                          F.col(f"n{i}").cast("long").alias("n_flights"),
                                          F.col(f"m{i}").cast("long").alias("n_multi"),
                                          (F.col(f"n{i-1}") - F.col(f"n{i}") if i > 1 else F.lit(0))
                                          .cast("long").alias("n_lost"))
                                for i, name in enumerate(FUNNEL_STAGES, start=1)]))
    return counts.select(stages.alias("s")).select(
        F.col("s.stage").cast("int").alias("stage"), "s.name", "s.n_flights", "s.n_lost", "s.n_multi")


def anchor_derivation_diff(versions: DataFrame, anchors: DataFrame) -> DataFrame:
    """Flights where the production anchor and a derivation from the flight's
    last row disagree (null-safely), or exist on one side only."""
    e = eligible(versions).filter(F.col("t") == F.col("flt_sep_last"))
    b = e.groupBy("flt_sep_id").agg(F.max_by(F.struct("asrt", "trwy", "flt_sep_first", "flt_sep_last"),
                                             F.struct("t", "src_file", "line_no")).alias("b"))
    b = b.select("flt_sep_id", F.col("b.asrt").alias("b_t0_predict"), F.col("b.trwy").alias("b_final_trwy"),
                 F.col("b.flt_sep_first").alias("b_first"), F.col("b.flt_sep_last").alias("b_last"))
    a = anchors.select("flt_sep_id", F.col("t0_predict").alias("a_t0_predict"),
                       F.col("final_trwy").alias("a_final_trwy"), F.col("flt_sep_first").alias("a_first"),
                       F.col("flt_sep_last").alias("a_last"))
    j = a.join(b, "flt_sep_id", "full_outer")
    differs = reduce(lambda x, y: x | y, [~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
                                          for c in ("t0_predict", "final_trwy", "first", "last")])
    return j.filter(F.col("a_t0_predict").isNotNull() & differs).select(
        "flt_sep_id", "a_t0_predict", "b_t0_predict", "a_final_trwy", "b_final_trwy",
        "a_first", "b_first", "a_last", "b_last")


def _mismatch(value: Column) -> Column:
    return value.isNotNull() & ~F.coalesce(F.array_contains(runway_ends(F.col("rwy")), value), F.lit(False))


def runway_mismatches(departures: DataFrame) -> DataFrame:
    return departures.groupBy("horizon").agg(
        F.count("*").alias("n_rows"), F.count_if(_mismatch(F.col("trwy"))).alias("n_trwy_mismatch"),
        F.count_if(_mismatch(F.col("final_trwy"))).alias("n_final_mismatch"))


def runway_mismatch_list(departures: DataFrame) -> DataFrame:
    return departures.filter(_mismatch(F.col("trwy")) | _mismatch(F.col("final_trwy"))).select(
        "flt_sep_id", "horizon", "trwy", "final_trwy", "rwy")


def horizon_coverage(matched: DataFrame, probes: DataFrame, horizons=HORIZONS) -> DataFrame:
    spark = matched.sparkSession
    hs = spark.createDataFrame([(h,) for h in horizons], "horizon int")
    n_matched = matched.agg(F.count_distinct("flt_sep_id").alias("n_matched"))
    covered = probes.groupBy("horizon").agg(F.count_distinct("flt_sep_id").alias("n_covered"))
    out = hs.crossJoin(n_matched).join(covered, "horizon", "left").withColumn(
        "n_covered", F.coalesce("n_covered", F.lit(0)).cast("long"))
    return out.select("horizon", F.col("n_matched").cast("long"), "n_covered",
                      (F.col("n_matched") - F.col("n_covered")).cast("long").alias("n_missing"))


def flights_without_estimate(matched: DataFrame, probes: DataFrame) -> DataFrame:
    return matched.select("flt_sep_id").join(probes.select("flt_sep_id"), "flt_sep_id", "left_anti")


def key_text(cols: list[Column]) -> Column:
    """Key values joined by '|', NULL as 'NULL', timestamps as epoch seconds."""
    return F.concat_ws("|", *[F.coalesce(c, F.lit("NULL")) for c in cols])


def _as_text(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType.simpleString()
    return F.unix_seconds(F.col(c)).cast("string") if dtype == "timestamp" else F.col(c).cast("string")


def duplicate_keys_of(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Keys occurring more than once: ``table, key_text, n``."""
    k = df.select(key_text([_as_text(df, c) for c in keys]).alias("key_text"))
    return (k.groupBy("key_text").agg(F.count("*").alias("n")).filter(F.col("n") >= 2)
            .select(F.lit(table).alias("table"), "key_text", "n"))


def diff_tables(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """What changed from table ``a`` to ``b``: ``key_text, status, columns``, one row per key that differs.

    NULL equals NULL, in keys too.  A key that either side holds more than once is
    'repeated', as its rows cannot be paired.  Both sides are counted in one
    aggregate by key, so neither is joined."""
    values = sorted(c for c in b.columns if c not in keys)
    sides = a.select(*keys, *values, F.lit("a").alias("_side")).unionByName(
        b.select(*keys, *values, F.lit("b").alias("_side")))
    on = lambda side: F.col("_side") == side
    both = sides.groupBy(*keys).agg(*[
        f for side in "ab" for f in (
            F.count_if(on(side)).alias(f"_n{side}"),
            F.first(F.when(on(side), F.struct(*values)), ignorenulls=True).alias(f"_{side}"))])
    differs = F.filter(F.array(*[F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), F.lit(c)) for c in values]),
                       lambda c: c.isNotNull())
    status = (F.when((F.col("_na") > 1) | (F.col("_nb") > 1), "repeated").when(F.col("_na") == 0, "added")
              .when(F.col("_nb") == 0, "removed").when(F.size(differs) > 0, "changed"))
    return (both.select(key_text([_as_text(both, c) for c in keys]).alias("key_text"), status.alias("status"),
                        differs.alias("columns"))
            .filter("status IS NOT NULL")
            .withColumn("columns", F.when(F.col("status") == "changed", F.col("columns"))
                        .otherwise(F.array().cast("array<string>"))))


def shared_flight_starts(versions: DataFrame) -> DataFrame:
    """Flights of one plan that share their first row with another flight."""
    f = versions.select("sfplid", "acid", "flt_sep_id", "flt_sep_first").distinct()
    # A window keeps flights without plan id or callsign; a join on these would lose them.
    hits = f.withColumn("n", F.count("*").over(Window.partitionBy("sfplid", "acid", "flt_sep_first"))).filter("n >= 2")
    return hits.select(F.lit("flight_shared_start").alias("table"), F.col("flt_sep_id").alias("key_text"), "n")


def missing_enrichment(departures: DataFrame) -> DataFrame:
    no_w = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in WEATHER_COLUMNS])
    no_r = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in RUNWAY_COLUMNS])
    return departures.groupBy("horizon").agg(
        F.count("*").alias("n_rows"), F.count_if(no_w).alias("n_no_weather"),
        F.count_if(no_r).alias("n_no_runway_plan"), F.count_if(no_w & no_r).alias("n_no_both"))


def missing_enrichment_rows(departures: DataFrame) -> DataFrame:
    no_w = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in WEATHER_COLUMNS])
    no_r = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in RUNWAY_COLUMNS])
    return departures.filter(no_w | no_r).select("flt_sep_id", "horizon", no_w.alias("no_weather"),
                                                 no_r.alias("no_runway_plan"))


def null_profile(departures: DataFrame, by: str = "horizon") -> DataFrame:
    """NULL count per column and horizon, with horizon-NULL totals; clean
    columns are omitted.  One rollup pass, then an unpivot."""
    cols = [c for c in departures.columns if c != by]
    agg = departures.rollup(by).agg(F.count("*").alias("_n"),
                                    *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot([by, "_n"], cols, "column", "n_null")
    return long.filter(F.col("n_null") > 0).select(
        "column", F.col(by).cast("int").alias(by), F.col("n_null").cast("long"), F.col("_n").cast("long").alias("n_rows"))
