"""Table comparison, taxi routes and hourly predictions on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from apronflow.models.open_departures import predict_open_departures
from apronflow.operators.movements import taxi_routes
from apronflow.operators.quality import diff_tables

T0 = dt.datetime(2024, 3, 1)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_diff_names_changed_columns_and_keeps_null_keys(spark):
    shape = "k string, n int, b string, a string"
    old = spark.createDataFrame([("x", 1, "p", None), ("x", 2, "p", "q"), (None, 1, "p", "q"), ("r", 1, "p", "q")], shape)
    new = spark.createDataFrame([("x", 1, "P", "q"), ("x", 2, "p", "q"), (None, 1, None, "q"), ("y", 1, "p", "q"),
                                 ("r", 1, "p", "q"), ("r", 1, "p", "q")], shape)
    got = {r["key_text"]: (r["status"], r["columns"]) for r in diff_tables(old, new, ["k", "n"]).collect()}
    assert got == {"x|1": ("changed", ["a", "b"]), "NULL|1": ("changed", ["b"]), "y|1": ("added", []), "r|1": ("repeated", [])}
    back = {r["key_text"]: r["status"] for r in diff_tables(new, old, ["k", "n"]).collect()}
    assert back == {"x|1": "changed", "NULL|1": "changed", "y|1": "removed", "r|1": "repeated"}
    assert diff_tables(old, old, ["k", "n"]).isEmpty()


def test_routes_list_taxiways_in_the_order_entered(spark):
    runs = spark.createDataFrame([
        ("a", at(0), ["twy_z"]), ("a", at(1), ["ramp", "twy_b", "twy_a"]), ("a", at(2), ["twy_b", "twy_c"]), ("a", at(3), ["ramp"]),
        ("a", at(4), ["twy_b"]), ("a", at(5), ["rwy_1", "twy_d"]), ("b", at(1), ["ramp"]), ("c", at(1), ["twy_a"])],
        "f_id_sep string, t timestamp, locs array<string>")
    moves = spark.createDataFrame([("a", "dep", "1", at(1), at(5), 240), ("b", "arr", None, at(0), at(2), 120),
                                   ("c", None, None, None, None, None)],
                                  "f_id_sep string, type string, rwy string, t_taxi_start timestamp, t_taxi_end timestamp, t_taxi int")
    got = {tuple(r) for r in taxi_routes(runs, moves).collect()}
    assert got == {("dep", "1", "twy_a > twy_b > twy_c > twy_b", 1, 240.0), ("arr", None, "", 1, 120.0)}


def test_open_departures_follow_the_state_of_each_hour(spark):
    shape = ("t timestamp, src_file string, line_no long, sfplid long, acid string, actype string, trwy string, depGnr string, "
             "center_crossing string, aobt timestamp, atd timestamp, dep_arr int, landplane boolean, local boolean, "
             "civ_reg_gnr boolean, obt_predict timestamp")
    plan = lambda t, n, plan_id, runway, out, due: (
        at(t), "f", n, plan_id, None, "A", runway, "B1", None, out, None, 0, True, False, False, at(due))
    clean = spark.createDataFrame([
        plan(0, 1, 1, "09", None, 130), plan(60, 2, 1, "27", None, 130), plan(125, 3, 1, "27", at(124), 130),
        plan(10, 4, 2, "09", None, 400), plan(300, 5, 3, "09", None, 290)], shape)
    types = spark.createDataFrame([("A", "M")], "designator string, wtc string")
    past = spark.createDataFrame(
        [(30, 600, "B1", "27", "M", "-", 9, 0, 0), (30, 901, "C1", "27", "M", "-", 9, 0, 0), (0, 5, "B1", "27", "M", "-", 9, 0, 0),
         (30, 5, "B1", "27", "M", "-", 2, 0, 0), (30, 299, "C1", "18", "M", "-", 9, 0, 0)],
        "horizon int, t_taxi int, depgnr string, trwy string, wtc string, center_crossing string, temp long, "
        "s_missed_rwy long, s_missed_red_zone long")
    got = {(r["asof"], r["sfplid"]): (r["trwy"], r["level"], r["t_off"]) for r in predict_open_departures(clean, types, past).collect()}
    mean = 130 + (600 + 901 + 299) / 3 / 60
    assert got == {(at(0), 1): ("09", 3, at(mean)), (at(60), 1): ("27", 1, at(140)), (at(120), 1): ("27", 1, at(140)),
                   (at(240), 2): ("09", 3, at(mean + 270)), (at(300), 2): ("09", 3, at(mean + 270))}
    none = predict_open_departures(clean, types, past.filter(F.lit(False))).collect()
    assert len(none) == 5 and all(r["y_hat"] is None and r["level"] is None and r["t_off"] is None for r in none)
