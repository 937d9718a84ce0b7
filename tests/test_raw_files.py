"""Raw deliveries: numbering of lines, odd callsigns, empty fields and table files."""

import datetime as dt
import gzip

from apronflow.sources.raw_files import read_delimited, read_lines, read_position_files
from apronflow.sources.tables import SCHEMAS


def test_position_files_keep_every_line_and_callsign(spark, tmp_path):
    # Made-up reports; the callsigns are odd on purpose.
    names = ["KLM12", "", ' a"b ', "x;y;", "Zürich", "KLM12"]
    for day in ("one", "two"):
        with gzip.open(tmp_path / f"{day}.csv.gz", "wt", encoding="utf-8", newline="") as f:
            f.writelines(f"1709251200;7;;0.1;-12345678.9;;41;;{n};\n" for n in names)
    rows = read_position_files(spark, str(tmp_path)).orderBy("src_file", "line_no").collect()
    assert [(r.src_file, r.line_no, r.f_id) for r in rows] == [
        (f"{day}.csv.gz", i, n) for day in ("one", "two") for i, n in enumerate(names, 1)]
    first = rows[0]
    assert first.t == dt.datetime.fromtimestamp(1709251200)
    assert (first.trk, first.ssr, first.x, first.y, first.fl, first.gs, first.heading, first.mode_s) == (
        7, None, 0.1, -12345678.9, None, 41, None, None)


def test_line_numbers_run_on_across_blocks(spark, tmp_path):
    lines = [f"line {i}" * (i % 7) for i in range(5000)]
    (tmp_path / "log.txt").write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        found = read_lines(spark, str(tmp_path))
        assert found.select("line").rdd.getNumPartitions() > 1
        assert [(r.line_no, r.line) for r in found.orderBy("line_no").collect()] == list(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_delimited_tables_keep_nulls_empty_texts_and_repeats(spark, tmp_path):
    row = (3, "A, \"B\"", "", "Q1", None, " Jet ", "two\nlines", "M")
    rows = [row, row, (4, *[None] * 7)]
    path = str(tmp_path / "types")
    df = spark.createDataFrame(rows, SCHEMAS["aircraft_types"]).withColumnRenamed("wtc", "Wake Category")
    df.write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    found = read_delimited(spark, path, "aircraft_types", {"wtc": "Wake Category"})
    assert found.schema.names == SCHEMAS["aircraft_types"].names
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
