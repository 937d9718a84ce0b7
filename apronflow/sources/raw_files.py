"""Readers for deliveries that are not Parquet yet.  No schema is inferred.

Positions come as gzip files without a header, one report per line:
``t;trk;ssr;x;y;fl;gs;heading;f_id;mode_s`` with ``t`` in epoch seconds.  An empty
or unreadable number is NULL.  Callsigns are not quoted: whatever stands between
the eighth and the last separator is the callsign, further ``;`` included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apronflow.sources.tables import SCHEMAS


def read_lines(spark: SparkSession, path: str, src_file: Column | None = None) -> DataFrame:
    """src_file, line_no (from 1, within its file) and line of all text files at ``path``.

    Spark reads a file in one or more blocks.  Row ids count up within a block, so
    a line's number follows from its block's first id and the lines of the blocks
    before: a small table, and no file has to be sorted.  ``src_file`` defaults to
    the file's name."""
    name = F.col("_metadata.file_name") if src_file is None else src_file
    lines = spark.read.option("lineSep", "\n").text(path).select(
        name.alias("src_file"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    return lines.join(blocks, ["_file", "_block"]).select(
        "src_file", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line")


def read_position_files(spark: SparkSession, path: str, src_file: Column | None = None) -> DataFrame:
    """One typed row per line of the position files at ``path``."""
    field = F.split("line", ";", 9)
    callsign, mode_s = F.regexp_extract(field[8], "(?s)^(.*);", 1), F.substring_index(field[8], ";", -1)
    number = lambda i, kind="long": field[i].try_cast(kind)
    return read_lines(spark, path, src_file).select(
        "src_file", "line_no", F.timestamp_seconds(number(0)).alias("t"), number(1).alias("trk"), number(2).alias("ssr"),
        number(3, "double").alias("x"), number(4, "double").alias("y"), number(5).alias("fl"), number(6).alias("gs"),
        number(7).alias("heading"), callsign.alias("f_id"), mode_s.try_cast("long").alias("mode_s"))


def read_delimited(spark: SparkSession, path: str, table: str, headers: dict[str, str] | None = None) -> DataFrame:
    """A comma-separated table with a header, in the declared types of ``table``.

    ``headers`` maps columns to their names in the file where these differ; a file
    with other headers is an error.  ``""`` is an empty text and nothing is NULL."""
    # Spark compares texts with its null marker, by default the empty text, so the marker is one that no text has.
    columns = SCHEMAS[table]
    named = T.StructType([T.StructField((headers or {}).get(c.name, c.name), c.dataType) for c in columns])
    return spark.read.schema(named).csv(
        path, header=True, enforceSchema=False, multiLine=True, escape='"', nullValue="\0").toDF(*columns.names)
