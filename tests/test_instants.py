"""Jobs that work on all targets of an instant together, on made-up reports."""

import datetime as dt

from pyspark.sql import functions as F

from apronflow.operators.nearest import nearest_target
from apronflow.operators.queues import assign_queues
from apronflow.operators.state_runs import build_state_runs

T0 = dt.datetime(2024, 3, 1)


def test_nearest_targets_keep_no_stored_levels(spark):
    stored = spark.sparkContext._jsc.getPersistentRDDs().size()
    rows = [(T0 + dt.timedelta(seconds=i), f, 10.0 ** k, 0.0) for i in range(50) for k, f in enumerate("ABCDE")]
    found = nearest_target(spark.createDataFrame(rows, "t timestamp, f_id string, x double, y double")).collect()
    assert {(r["f_id"], r["nearest_f_id"]) for r in found} == {("A", "B"), ("B", "A"), ("C", "B"), ("D", "C"), ("E", "D")}
    assert len(found) == 250 and spark.sparkContext._jsc.getPersistentRDDs().size() == stored


def test_queues_hold_together_over_small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        rows = [(T0 + dt.timedelta(seconds=i), str(k), 100.0 * k, 0.0, 1, ["09_threshold"] if k == 6 else []) for i in range(9) for k in range(7)]
        points = spark.createDataFrame(rows, "t timestamp, f_id string, x double, y double, gs long, locs array<string>")
        assert {(tuple(r["queue"]), r["component_size"]) for r in assign_queues(points).collect()} == {(("09",), 7)}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_state_runs_read_each_point_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(gs):
        read.add(1)
        return gs

    rows = [(T0 + dt.timedelta(hours=i), "A", 0.0, 0.0, 1, ["a" if i % 3 else "b"], []) for i in range(60)]
    points = spark.createDataFrame(rows, "t timestamp, f_id string, x double, y double, gs long, locs array<string>, queue array<string>")
    assert build_state_runs(points.withColumn("gs", counted("gs"))).count() == 60 and read.value == 60
