"""Change-log lines are split once, also when later steps filter on their time."""

from pyspark.sql import functions as F

from apronflow.sources.flight_log import FIELDS, ingest_flight_log


def _line(**fields):
    return ";".join(str(fields.get(name, "")) for name in FIELDS)


def test_a_filter_on_time_does_not_split_lines_again(spark):
    # Made-up lines: a good time with spaces in it, a sentinel time and none.
    lines = [_line(t=" 1709235 810", sfplid="7", acid="QKA 100", eobt="86399", etd="1709254385"), _line(t="86399", acid="B"), _line(acid="C")]
    raw = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "src_file string, line_no long, line string")
    timed = ingest_flight_log(raw).filter("t IS NOT NULL")
    row, = timed.select(F.unix_seconds("t").alias("t"), "sfplid", "acid", "eobt", F.unix_seconds("etd").alias("etd"), "dest").collect()
    assert tuple(row) == (1709235810, 7, "QKA100", None, 1709254385, None)
    assert timed._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
