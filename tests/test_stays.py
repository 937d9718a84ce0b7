"""Reports shortened to stays lead to the runs of the single reports."""

import datetime as dt
import random

from apronflow.operators.queues import assign_queues
from apronflow.operators.state_runs import build_state_runs
from apronflow.operators.stays import stays
from apronflow.operators.zone_tags import tag_zones
from apronflow.sources.positions import dedupe_positions

T0 = dt.datetime(2024, 3, 1, 23, 40)
REPORTS = "t timestamp, f_id string, x double, y double, gs long, src_file string, line_no long"


def _zones(spark):
    square = lambda x: [(x, 0.0), (x + 100.0, 0.0), (x + 100.0, 100.0), (x, 100.0)]
    corner = [(150.0, 0.0), (250.0, 0.0), (150.0, 100.0)]
    return spark.createDataFrame([("09_threshold", square(0.0)), ("27_threshold_a", square(400.0)), ("ramp", square(50.0)), ("twy", corner)],
                                 "name string, ring array<struct<x:double,y:double>>")


def test_stays_give_the_runs_of_single_reports(spark):
    random.seed(3)
    rows = []
    for f in ("", "A", "B", "C"):
        t, x = 0, random.uniform(0, 500)
        for n in range(900):
            t += random.choice([1] * 30 + [4, 700, 1800])
            x = x if random.random() < 0.9 else random.uniform(0, 500)
            # Some reports are delivered twice, with another place in the later file.
            for file in ("a", "b") if n % 50 == 0 else ("a",):
                rows.append((T0 + dt.timedelta(seconds=t), f, x + 30 * (file == "b"), 10.0, random.choice([0, 3, 15, 16, 205, None]), file, n))
    random.shuffle(rows)
    reports, zones = spark.createDataFrame(rows, REPORTS), _zones(spark)
    single = assign_queues(tag_zones(dedupe_positions(reports, ["t", "f_id", "x", "y", "gs"]), zones))
    expected = sorted(map(str, build_state_runs(single).collect()))
    assert sorted(map(str, build_state_runs(stays(reports, zones)).collect())) == expected and len(expected) > 1000


def test_a_standing_target_needs_few_rows(spark):
    rows = [(T0 + dt.timedelta(seconds=i), "A", 10.0, 10.0, 0, "a", i) for i in range(3600)]
    found = stays(spark.createDataFrame(rows, REPORTS), _zones(spark))
    assert found.count() <= 7 and {tuple(r["queue"]) for r in found.collect()} == {("09",)}
