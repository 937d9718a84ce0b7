"""Boundary cases and properties of the operators on rows built here."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from apronflow.models.feedback import lookback_error_mean
from apronflow.operators import movements as MV
from apronflow.operators.flights import debounce, validity_ranges
from apronflow.operators.forecasts import midpoint_validity, unroll_forecast_hours
from apronflow.operators.nearest import nearest_target
from apronflow.operators.queues import assign_queues
from apronflow.operators.runway_plans import build_runway_plans, rejected_periods
from apronflow.operators.state_runs import build_state_runs, label_tracks
from apronflow.operators.training import chronological_split
from apronflow.operators.zone_tags import tag_zones

T0 = dt.datetime(2024, 3, 1)


def ts(sec):
    return T0 + dt.timedelta(seconds=sec)


def rect(name, x0, x1, y0, y1):
    return (name, [(float(x0), float(y0)), (float(x1), float(y0)), (float(x1), float(y1)), (float(x0), float(y1))])


ZONE_SCHEMA = "name string, ring array<struct<x:double,y:double>>"


def test_queue_scenario(spark):
    zones = spark.createDataFrame([
        rect("04/22_threshold", 375, 525, 225, 375), rect("ramp", -75, 75, -75, 225),
        rect("left", 0, 300, 0, 750), rect("36L_threshold", 375, 525, 975, 1125),
        rect("36R_threshold", 675, 825, 975, 1125), rect("36C_threshold", 375, 825, 975, 1125)], ZONE_SCHEMA)
    fast = {(0, "01"), (0, "04"), (1, "05")}
    pts = [(0, "01", 0, 0), (0, "02", 0, 150), (0, "03", 150, 150), (0, "04", 450, 0), (0, "05", 450, 150),
           (0, "06", 450, 300), (1, "01", 450, 300), (1, "02", 450, 450), (1, "03", 450, 600),
           (1, "04", 450, 750), (1, "08", 600, 600), (1, "09", 675, 525), (1, "10", 750, 600),
           (1, "05", 450, 900), (1, "06", 450, 1050), (1, "07", 600, 900), (1, "13", 600, 1050),
           (1, "14", 750, 1050), (1, "11", 1050, 600), (1, "12", 1200, 600)]
    rows = [(ts(t), f, float(x), float(y), 50 if (t, f) in fast else 1) for t, f, x, y in pts]
    df = spark.createDataFrame(rows, "t timestamp, f_id string, x double, y double, gs bigint")
    out = {(int((r["t"] - T0).total_seconds()), r["f_id"]): r["queue"]
           for r in assign_queues(tag_zones(df, zones)).collect()}
    q0422, q36 = ["04/22"], ["36C", "36L", "36R"]
    expect = {(0, "01"): [], (0, "02"): [], (0, "03"): [], (0, "04"): [], (0, "05"): q0422, (0, "06"): q0422,
              (1, "05"): [], (1, "11"): [], (1, "12"): []}
    for f in ("01", "02", "03", "04", "08", "09", "10"):
        expect[(1, f)] = q0422
    for f in ("06", "07", "13", "14"):
        expect[(1, f)] = q36
    assert out == expect
    tags = {(int((r["t"] - T0).total_seconds()), r["f_id"]): r["locs"] for r in tag_zones(df, zones).collect()}
    assert tags[(0, "01")] == ["air", "left", "ramp"] or tags[(0, "01")] == ["left", "ramp"]


def test_tagging_ways_agree(spark):
    random.seed(4)
    zones = spark.createDataFrame([rect("a", 0, 100, 0, 100), ("l", [(0.0, 0.0), (50.0, 0.0), (50.0, 20.0),
                                                                  (20.0, 20.0), (20.0, 50.0), (0.0, 50.0)])],
                                  ZONE_SCHEMA)
    pts = [(ts(i), str(i), float(random.choice([0, 20, 50, 100, random.uniform(-10, 110)])),
            float(random.choice([0, 20, 50, random.uniform(-10, 110)])), 10) for i in range(300)]
    df = spark.createDataFrame(pts, "t timestamp, f_id string, x double, y double, gs bigint")
    a = sorted((r["f_id"], tuple(r["locs"])) for r in tag_zones(df, zones).collect())
    b = sorted((r["f_id"], tuple(r["locs"])) for r in tag_zones(df, zones, force_grid=True, cell=30.0).collect())
    assert a == b


def _points(spark, rows):
    return spark.createDataFrame(
        [(ts(t), f, 0.0, 0.0, 1, locs, []) for t, f, locs in rows],
        "t timestamp, f_id string, x double, y double, gs bigint, locs array<string>, queue array<string>")


def test_track_gap_is_inclusive(spark):
    runs = build_state_runs(_points(spark, [(0, "A", ["z"]), (1799, "A", ["z"]), (3599, "A", ["z"])])).collect()
    starts = sorted(int(r["f_id_sep"].split("_")[1]) - int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
                    for r in runs)
    assert starts == [0, 3599]


def test_missed_seconds_include_gap_before_run(spark):
    runs = build_state_runs(_points(spark, [(0, "A", ["a"]), (1, "A", ["a"]), (5, "A", ["b"]), (6, "A", ["b"]),
                                            (9, "A", ["b"])])).collect()
    assert sorted((r["locs"][0], r["s_missed"]) for r in runs) == [("a", 0), ("b", 5)]


def test_results_do_not_depend_on_bucket_size(spark):
    random.seed(2)
    rows = []
    t = 0
    for i in range(400):
        t += random.choice([1, 1, 2, 5, 40, 2000])
        rows.append((t, random.choice(["", "A"]), [random.choice(["a", "b"])]))
    pts = _points(spark, rows)
    day = sorted(map(tuple, build_state_runs(pts).collect()))
    minute = sorted(map(tuple, build_state_runs(pts, bucket_seconds=60).collect()))
    assert day == minute


def _runs(spark, rows):
    return spark.createDataFrame([("T_0", ts(t), locs, 0) for t, locs in rows],
                                 "f_id_sep string, t timestamp, locs array<string>, s_missed bigint") \
        .withColumn("queue", F.array().cast("array<string>"))


def test_departure_uses_last_runway_entry(spark):
    runs = _runs(spark, [(0, ["red_zone_01"]), (60, ["twy_a"]), (300, ["rwy_09/27"]), (320, ["twy_a"]),
                         (500, ["rwy_09/27"])])
    r = MV.classify_movements(runs).first()
    assert (r["type"], r["t_taxi"], r["rwy"], r["red_zone"]) == ("dep", 440, "09/27", "01")


def test_arrival(spark):
    r = MV.classify_movements(_runs(spark, [(0, ["rwy_09/27"]), (40, ["twy_a"]), (400, ["red_zone_02"])])).first()
    assert (r["type"], r["t_taxi"], r["rwy"], r["red_zone"]) == ("arr", 360, "09/27", "02")


def test_debounce_and_validity(spark):
    log = spark.createDataFrame([(1, "A", ts(t), "f", i) for i, t in enumerate([0, 2, 4, 7])],
                                "sfplid long, acid string, t timestamp, src_file string, line_no long")
    assert sorted(int((r["t"] - T0).total_seconds()) for r in debounce(log).collect()) == [4, 7]
    v = spark.createDataFrame([("F", ts(10), "f", 1), ("F", ts(20), "f", 2)],
                              "flt_sep_id string, t timestamp, src_file string, line_no long")
    got = {int((r["t"] - T0).total_seconds()): int((r["valid_to"] - T0).total_seconds())
           for r in validity_ranges(v).collect()}
    assert got == {10: 20, 20: 20}


def test_runway_periods(spark):
    periods = ["0600--0730", "06000730", "2300=0100", "0600-UFN", "0630-UFN", "soon"]
    rows = [(ts(i), ts(0), p, i, 1, None, "09", None, None, None, None, None, None, None)
            for i, p in enumerate(periods)]
    forms = spark.createDataFrame(rows, "form_timestamp timestamp, start timestamp, period string, form_id long, "
                                        "wfs_id int, mas_datetime string, plr1 string, plr2 string, ptr1 string, "
                                        "ptr2 string, alr1 string, alr2 string, atr1 string, atr2 string")
    minutes = {r["form_id"]: int((r["valid_to"] - r["valid_from"]).total_seconds() // 60)
               for r in build_runway_plans(forms).collect()}
    assert minutes == {0: 90, 1: 90, 2: 120, 3: 1439, 4: 1439}
    assert [r["period"] for r in rejected_periods(forms).collect()] == ["soon"]


def test_forecast_hours_and_validity(spark):
    steps = spark.createDataFrame([(1, i, h, f, dt.datetime(2024, 3, 1, 22)) for i, (h, f) in
                                   enumerate([(22, "k"), (23, "k"), (0, "k"), (3, "l")])],
                                  "forecast_id long, pos int, t_hour long, f_type string, t_start_short timestamp")
    out = midpoint_validity(unroll_forecast_hours(steps)).orderBy("pos").collect()
    base = dt.datetime(2024, 3, 1, 22)
    assert [(r["t"] - base).total_seconds() / 3600 for r in out] == [0, 1, 2, 5]
    edges = [out[0]["valid_from"]] + [r["valid_to"] for r in out]
    assert [e.strftime("%H:%M") for e in edges] == ["21:30", "22:30", "23:30", "01:30", "04:30"]


def test_chronological_split(spark):
    df = spark.createDataFrame([(f"F{i:02d}", 30, ts(i * 3600)) for i in range(20)],
                               "flt_sep_id string, horizon int, t_predict timestamp")
    counts = {r["dtype"]: r["count"] for r in chronological_split(df).groupBy("dtype").count().collect()}
    assert counts == {"TRAIN": 14, "VALIDATE": 3, "TEST": 3}


def test_lookback_window_is_open_at_both_ends(spark):
    w = 10.0
    rows = [("P", 30, "VALIDATE", 100, 100.0, ts(3600), ts(0)),
            ("A", 30, "TRAIN", 200, 100.0, ts(0), ts(3600)),                 # ends exactly at t
            ("B", 30, "TRAIN", 300, 100.0, ts(0), ts(3600 - 600))]           # ends exactly at t - w
    df = spark.createDataFrame(rows, "flt_sep_id string, horizon int, dtype string, y int, y_hat double, "
                                     "t_predict timestamp, t_taxi_end timestamp")
    r = lookback_error_mean(df, w).filter(F.col("flt_sep_id") == "P").first()
    assert r["mean_err"] == 0.0


def test_lookback_matches_brute_force(spark):
    random.seed(9)
    rows = []
    for i in range(120):
        rows.append((f"F{i}", 30, random.choice(["TRAIN", "VALIDATE"]), random.randint(100, 900),
                     float(random.randint(100, 900)), ts(random.randint(0, 5 * 86400)),
                     ts(random.randint(0, 5 * 86400))))
    df = spark.createDataFrame(rows, "flt_sep_id string, horizon int, dtype string, y int, y_hat double, "
                                     "t_predict timestamp, t_taxi_end timestamp")
    w = 1440.5
    got = {r["flt_sep_id"]: r["mean_err"] for r in lookback_error_mean(df, w).collect()}
    for fid, _, dtype, y, yh, tp, te in rows:
        if dtype != "VALIDATE":
            continue
        errs = [yy - hh for _, _, d, yy, hh, _, e in rows
                if tp - dt.timedelta(minutes=w) < e < tp]
        expect = sum(errs) / len(errs) if errs else 0.0
        assert got[fid] == pytest.approx(expect)


def test_nearest_target_matches_brute_force(spark):
    random.seed(5)
    rows = [(ts(random.randint(0, 3)), random.choice(["", f"C{i}"]), random.uniform(-3000, 3000),
             random.uniform(-3000, 3000)) for i in range(200)]
    rows = list({(t, f): (t, f, x, y) for t, f, x, y in rows}.values())
    df = spark.createDataFrame(rows, "t timestamp, f_id string, x double, y double")
    for max_dist in (None, 500.0):
        got = {(r["t"], r["f_id"]): (r["nearest_f_id"], r["dist"])
               for r in nearest_target(df, max_dist).collect()}
        expect = {}
        for t, f, x, y in rows:
            if f == "":
                continue
            cands = [(math.hypot(x - x2, y - y2), f2) for t2, f2, x2, y2 in rows if t2 == t and f2 != f]
            cands = [c for c in cands if max_dist is None or c[0] < max_dist]
            if cands:
                d, f2 = min(cands)
                expect[(t, f)] = (f2, d)
        assert got.keys() == expect.keys()
        for k, (f2, d) in expect.items():
            assert got[k][0] == f2 and got[k][1] == pytest.approx(d)


def test_track_with_a_single_run_has_a_null_dwell_map(spark):
    from apronflow.operators.movements import zone_dwell_times
    runs = spark.createDataFrame([("A_1", ["ramp"], None, "2024-03-01 00:00:00"), ("B_1", ["ramp"], None, "2024-03-01 00:00:00"),
                                  ("B_1", [], None, "2024-03-01 00:01:00")],
                                 "f_id_sep string, locs array<string>, queue array<string>, at string") \
        .withColumn("t", F.to_timestamp("at"))
    assert {r["f_id_sep"]: r["t_spent"] for r in zone_dwell_times(runs).collect()} == {"A_1": None, "B_1": {"ramp": 60}}


def test_flights_without_plan_id_can_share_a_first_row(spark):
    from apronflow.operators.quality import shared_flight_starts
    rows = [(None, "K1", "a", 5), (None, "K1", "b", 5), (1, None, "c", 5), (1, "K1", "d", 5)]
    got = shared_flight_starts(spark.createDataFrame(rows, "sfplid long, acid string, flt_sep_id string, flt_sep_first long"))
    assert {(r["key_text"], r["n"]) for r in got.collect()} == {("a", 2), ("b", 2)}
