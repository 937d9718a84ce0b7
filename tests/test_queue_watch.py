"""The watched runway queues end with the rows of one count over the whole table, however the files arrive."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from apronflow.plans import queries as Q, surface
from apronflow.sources.tables import read_table
from apronflow.streaming.queue_watch import read_queue_minutes, update_minutes, watch_runway_queues


@pytest.fixture(scope="module")
def expected(spark, sf001):
    """Counted in plain Python from the queues of the whole table."""
    targets, seconds = defaultdict(set), defaultdict(lambda: defaultdict(int))
    for r in Q.runway_queues(spark, sf001).collect():
        for queue in r["queue"]:
            key = (r["t"].replace(second=0), queue)
            targets[key].add(r["f_id"])
            seconds[key][r["t"]] += 1
    return {(*key, len(ids), max(seconds[key].values())) for key, ids in targets.items()}


def rows(df):
    found = [tuple(r) for r in df.select("minute", "queue", "n_targets", "n_peak").collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("late", ["line_no % 3 = 0", "hour(t) < 2"])
def test_late_files_and_restarts_end_with_the_rows_of_the_whole_table(spark, sf001, tmp_path, expected, late):
    table, zones = read_table(spark, sf001, "positions"), surface.zones(spark, sf001)
    landing, target, checkpoint = (str(tmp_path / d) for d in ("landing", "target", "checkpoint"))
    assert expected
    for part in (f"NOT ({late})", late):
        table.filter(part).coalesce(2).write.mode("append").parquet(landing)
        found = watch_runway_queues(spark, landing, zones, target, checkpoint, max_files_per_batch=1)
    assert rows(found) == expected
    before = spark.read.parquet(f"{target}/minutes").count()
    assert rows(watch_runway_queues(spark, landing, zones, target, checkpoint)) == expected
    assert spark.read.parquet(f"{target}/minutes").count() == before


def test_a_replayed_batch_and_a_queue_that_was_none(spark, sf001, tmp_path):
    zones, target = surface.zones(spark, sf001), str(tmp_path)
    holding = next(r for r in zones.collect() if "_threshold" in r["name"])
    x, y = (sum(p[k] for p in holding["ring"][:4]) / 4 for k in ("x", "y"))
    row = lambda file, x: (f"2024-03-01 10:00:07", "AB1", x, y, 4, file, 1)  # an invented report
    shape = "t string, f_id string, x double, y double, gs long, src_file string, line_no long"
    batch = lambda *r: spark.createDataFrame(list(r), shape).withColumn("t", F.to_timestamp("t"))
    update_minutes(batch(row("b", x)), 0, zones, target)
    update_minutes(batch(row("b", x)), 0, zones, target)
    assert [tuple(r)[1:] for r in read_queue_minutes(spark, target).collect()] == [(holding["name"].split("_")[0], 1, 1)]
    # An earlier file arrives late; its report of the same second wins, and stands elsewhere.
    update_minutes(batch(row("a", 1e7)), 1, zones, target)
    assert read_queue_minutes(spark, target).count() == 0
