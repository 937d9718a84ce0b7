"""Runway queues minute by minute, kept right while position files keep arriving.

Targets queue together only within one second, so a minute's row follows from the
reports of that minute alone.  Each micro-batch stores its reports, finds the
minutes that they touch and counts only these again, from all reports stored so
far: a late report thus also counts in a minute already published, and may link
other targets to a queue.

Readers take each minute as the latest batch that touched it left it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apronflow.operators.queues import QUEUE_SPEED, runway_queues
from apronflow.operators.zone_tags import tag_zones
from apronflow.sources.positions import dedupe_positions
from apronflow.streaming.batches import store_reports, take_in, write_batch

MINUTES = "minute timestamp, queue string, n_targets long, n_peak long, batch_id long"


def queue_minutes(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """minute, queue, n_targets (distinct callsigns) and n_peak (most at one second) of deduplicated reports."""
    slow = tag_zones(positions.filter(F.col("gs") <= QUEUE_SPEED), zones)
    waiting = runway_queues(slow).select(F.date_trunc("minute", "t").alias("minute"), "t", "f_id", F.explode("queue").alias("queue"))
    # A callsign has one row a second, so both counts come from small groups first.
    targets = waiting.groupBy("minute", "queue", "f_id").agg(F.lit(1).alias("n")).groupBy("minute", "queue").agg(
        F.sum("n").cast("long").alias("n_targets"))
    peaks = waiting.groupBy("minute", "queue", "t").agg(F.count("*").alias("n")).groupBy("minute", "queue").agg(
        F.max("n").alias("n_peak"))
    return targets.join(peaks, ["minute", "queue"])


def update_minutes(batch: DataFrame, batch_id: int, zones: DataFrame, target: str) -> None:
    """Store a batch of raw reports and count the minutes that it touches again."""
    stored = store_reports(batch, batch_id, f"{target}/reports")
    touched = stored.filter(F.col("batch_id") == batch_id).select("day", F.date_trunc("minute", "t").alias("minute")).distinct()
    days = [r["day"] for r in touched.select("day").distinct().collect()]
    again = (stored.filter(F.col("day").isin(days))
             .withColumn("minute", F.date_trunc("minute", "t")).join(touched, ["day", "minute"], "left_semi"))
    counted = queue_minutes(dedupe_positions(again, ["t", "f_id", "x", "y", "gs"]), zones)
    # A minute without a queue gets a row too: it may have had one before.
    write_batch(touched.select("minute").join(counted, "minute", "left"), batch_id, f"{target}/minutes")


def read_queue_minutes(spark: SparkSession, target: str) -> DataFrame:
    """The current minutes: minute, queue, n_targets and n_peak."""
    log = spark.read.schema(MINUTES).parquet(f"{target}/minutes")
    newest = F.max("batch_id").over(Window.partitionBy("minute"))
    return (log.withColumn("newest", newest).filter("batch_id = newest AND queue IS NOT NULL")
            .select("minute", "queue", "n_targets", "n_peak"))


def watch_runway_queues(spark: SparkSession, landing: str, zones: DataFrame, target: str, checkpoint: str,
                        max_files_per_batch: int | None = None) -> DataFrame:
    """Take in every position file that landed since the last run and return the current minutes.

    The tables under ``target`` belong to this ``checkpoint``, which records the files taken in."""
    take_in(spark, landing, checkpoint, lambda batch, batch_id: update_minutes(batch, batch_id, zones, target), max_files_per_batch)
    return read_queue_minutes(spark, target)
