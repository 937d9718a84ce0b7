"""Runway conflicts, gate holds, timelines, estimates and queue effects on rows built here."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from apronflow.functions.sequences import earlier_sums
from apronflow.models.queue_effect import queue_effect
from apronflow.operators.conflicts import runway_conflicts
from apronflow.operators.gate_holds import plan_gate_holds
from apronflow.operators.movements import tag_outer_ramp, zone_dwell_times
from apronflow.operators.timelines import estimate_accuracy, flight_timeline

T0 = dt.datetime(2024, 3, 1, 23, 50)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_sums_leave_out_equal_times_and_run_over_days(spark):
    rows = spark.createDataFrame([("a", 5, 1), ("a", 5, 2), ("a", 90_000, 4), ("a", 300_000, 8), (None, 7, 16), (None, 90_000, 32)],
                                 "k string, ts long, v int")
    got = {(r["k"], r["ts"], r["v"]): r["sum_v"] for r in earlier_sums(rows, ["k"], "ts", ["v"]).collect()}
    assert got == {("a", 5, 1): 0, ("a", 5, 2): 0, ("a", 90_000, 4): 3, ("a", 300_000, 8): 7, (None, 7, 16): 0, (None, 90_000, 32): 16}


def test_conflicts_pair_overlapping_stays_once(spark):
    runs = spark.createDataFrame([
        ("a", at(0), ["rwy_09"]), ("a", at(500), ["rwy_09", "twy_a"]), ("a", at(1500), ["ramp"]), ("a", at(1600), ["rwy_09"]),
        # Airborne before, and over the runway from the same moment as c.
        ("b", at(100), ["air"]), ("b", at(700), ["air", "rwy_09"]), ("b", at(710), ["rwy_09"]), ("b", at(720), None),
        ("c", at(700), ["rwy_09", "rwy_18"]), ("c", at(1500), ["rwy_18"]), ("c", at(1501), []),
        # Touches the end of a's stay only, and has a last run without duration.
        ("d", at(1500), ["rwy_09"]), ("d", at(1550), ["twy_a"]), ("e", at(800), ["rwy_09"])],
        "f_id_sep string, t timestamp, locs array<string>")
    got = {tuple(r) for r in runway_conflicts(runs).collect()}
    assert got == {("09", "a", "b", at(700), at(720), 20, True), ("09", "a", "c", at(700), at(1500), 800, False),
                   ("09", "b", "c", at(700), at(720), 20, True)}
    assert runway_conflicts(runs.filter("false")).isEmpty()


def test_outer_ramp_is_the_ramp_without_red_zones(spark):
    runs = spark.createDataFrame([("a", at(0), ["ramp"], []), ("a", at(5), ["ramp", "red_zone_01"], ["09"]), ("a", at(12), None, None),
                                  ("a", at(20), ["ramp"], [])], "f_id_sep string, t timestamp, locs array<string>, queue array<string>")
    assert zone_dwell_times(tag_outer_ramp(runs)).first()["t_spent"] == {"09_queue": 7, "ramp": 12, "red_zone_01": 7, "xramp": 5}


def test_held_departures_keep_their_runway_entry(spark):
    runs = spark.createDataFrame([
        ("a", at(0), []), ("a", at(100), ["09"]), ("a", at(300), []),
        ("b", at(1000), ["27", "18"]), ("b", at(1250), ["18"]), ("b", at(1400), ["27"]), ("c", at(2000), []), ("c", at(2900), [])],
        "f_id_sep string, t timestamp, queue array<string>")
    track = lambda name, kind, rwy, start, end: (name, kind, rwy, None, at(start), at(end), end - start)
    moves = spark.createDataFrame([
        track("a", "dep", "09/27", 0, 300), track("b", "dep", "09/27", 1000, 1400), track("c", "dep", "09/27", 2000, 2900),
        track("d", "dep", None, 300, 400), track("x", "arr", "09/27", 100, 110)],
        "f_id_sep string, type string, rwy string, red_zone string, t_taxi_start timestamp, t_taxi_end timestamp, t_taxi int")
    got = {r["f_id_sep"]: tuple(r)[5:] for r in plan_gate_holds(runs, moves).collect()}
    assert got == {"a": (200, None, at(0), 0, 0, 0), "b": (250, 100, at(1300), 300, 250, 50),
                   "c": (0, 125, at(2775), 775, 0, 775), "d": (0, None, at(300), 0, 0, 0)}


VERSION = ("flt_sep_id string, acid string, t timestamp, valid_from timestamp, valid_to timestamp, dep_arr int, flown boolean, "
           "landplane boolean, local boolean, civ_reg_gnr boolean, src_file string, line_no long, flt_sep_first timestamp, "
           "flt_sep_last timestamp, aobt timestamp, aibt timestamp, atd timestamp, ata timestamp, trwy string, lrwy string, "
           "obt_predict timestamp, at_predict timestamp")


def version(flight, t, until, dep_arr=0, flown=True, **values):
    row = {"flt_sep_id": flight, "acid": flight.upper(), "t": at(t), "valid_from": at(t), "valid_to": at(until), "dep_arr": dep_arr,
           "flown": flown, "landplane": True, "local": False, "civ_reg_gnr": False, "src_file": "f", "line_no": t,
           "flt_sep_first": at(0), "flt_sep_last": at(20_000), **values}
    return tuple(row.get(c.split()[0]) for c in VERSION.split(", "))


def test_timeline_takes_the_track_nearest_to_the_logged_time(spark):
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    versions = spark.createDataFrame([
        version("a", 0, 10, aobt=at(90), trwy="09"), version("a", 10, 10, aobt=at(100), atd=at(700), trwy=None),
        version("b", 0, 0, 1, aibt=at(900), ata=at(400), lrwy="27"), version("c", 0, 0, aobt=at(5)), version("d", 0, 0, flown=False)], VERSION)
    moves = spark.createDataFrame([
        (f"A_{start + 50}", "dep", at(60), at(690), "09/27"), (f"A_{start + 9000}", "dep", at(9100), at(9900), "09/27"),
        (f"A_{start + 20_000}", "dep", at(100), at(700), "x"), (f"B_{start}", "arr", at(410), at(880), None),
        (f"B_{start + 1}", "dep", at(400), at(900), "x"), (f"C_{start}", "dep", at(5), at(9), "x")],
        "f_id_sep string, type string, t_taxi_start timestamp, t_taxi_end timestamp, rwy string")
    got = {r["flt_sep_id"]: tuple(r)[3:] for r in flight_timeline(versions, moves).collect()}
    assert got == {
        "a": (f"A_{start + 50}", "09", "09/27", at(100), at(60), at(700), at(690), -40, -10),
        "b": (f"B_{start}", "27", None, at(900), at(880), at(400), at(410), -20, 10),
        "c": (None, None, None, at(5), None, None, None, None, None)}


def test_estimates_are_read_as_they_stood_before_the_event(spark):
    versions = spark.createDataFrame([
        version("a", 0, 9000, obt_predict=at(9000)), version("a", 9000, 20_000, obt_predict=at(11_000), aobt=at(10_000)),
        version("b", 9990, 20_000, aobt=at(10_000), obt_predict=None), version("c", 0, 20_000, obt_predict=at(1)),
        version("d", 0, 20_000, 1, ata=at(12_000), at_predict=at(12_600))], VERSION)
    got = {(r["type"], r["horizon"]): tuple(r)[2:] for r in estimate_accuracy(versions).collect()}
    assert got == {("dep", 0): (2, 1, 1000.0, 1000.0, 0.0), ("dep", 30): (2, 1, -1000.0, 1000.0, 0.0), ("dep", 120): (2, 1, -1000.0, 1000.0, 0.0),
                   ("dep", 180): (2, 0, None, None, None), ("arr", 0): (1, 1, 600.0, 600.0, 100.0), ("arr", 30): (1, 1, 600.0, 600.0, 100.0),
                   ("arr", 120): (1, 1, 600.0, 600.0, 100.0), ("arr", 180): (1, 1, 600.0, 600.0, 100.0)}


def test_queue_effects_equal_plain_correlations(spark):
    rng = np.random.default_rng(2)
    n = 120
    own = pd.DataFrame({"flt_sep_id": [f"f{i}" for i in range(n)], "trwy": rng.choice(["09", "27", None], n),
                        "own_queue_s": rng.integers(0, 600, n), "end": rng.integers(0, 200, n) * 600})
    own = pd.concat([own.assign(horizon=h, ask=own["end"] - 1200 - 60 * h) for h in (0, 30)], ignore_index=True)
    zero = own[own["horizon"] == 0]

    def recent(r):
        hit = zero[(zero["trwy"] == r["trwy"]) & (zero["end"] > r["ask"] - 3600) & (zero["end"] < r["ask"])]
        return hit["own_queue_s"].mean() if len(hit) else 0.0
    own["recent"] = own.apply(recent, axis=1)
    own["y"] = 300 + own["own_queue_s"] + rng.integers(0, 90, 2 * n)
    own["y_hat"] = np.where(own["flt_sep_id"] == "f7", np.nan, 500.0)
    rows = [(r.flt_sep_id, r.horizon, "TEST" if r.flt_sep_id != "f8" else "VALIDATE", r.y, None if np.isnan(r.y_hat) else r.y_hat)
            for r in own.itertuples()]
    scored = spark.createDataFrame(rows, "flt_sep_id string, horizon int, dtype string, y int, y_hat double")
    queues = spark.createDataFrame([(r.flt_sep_id, r.horizon, r.trwy, r.own_queue_s, at(r.ask), at(r.end)) for r in own.itertuples()],
                                   "flt_sep_id string, horizon int, trwy string, own_queue_s long, t_predict timestamp, t_taxi_end timestamp")
    got = {(r["horizon"], r["dtype"]): r for r in queue_effect(scored, queues).collect()}
    assert len(got) == 4 and got[0, "VALIDATE"]["n"] == 1 and got[0, "VALIDATE"]["own_taxi"] is None
    for h in (0, 30):
        d = own[(own["horizon"] == h) & ~own["flt_sep_id"].isin(["f7", "f8"])]
        r = got[h, "TEST"]
        assert r["n"] == len(d) and r["mean_own"] == pytest.approx(d["own_queue_s"].mean()) and r["mean_recent"] == pytest.approx(d["recent"].mean())
        for q, c in (("own", "own_queue_s"), ("recent", "recent")):
            assert r[f"{q}_taxi"] == pytest.approx(d[c].corr(d["y"])) and r[f"{q}_error"] == pytest.approx(d[c].corr(d["y"] - d["y_hat"]))
    assert got[30, "TEST"]["mean_recent"] > 0
