"""Flight-plan jobs: raw change-log lines to cleaned rows, versions and anchors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apronflow.operators.flights import build_flight_versions, clean_flight_log, departure_anchors
from apronflow.operators.quality import diff_tables
from apronflow.session import materialize
from apronflow.sources.aircraft import load_aircraft_types
from apronflow.sources.flight_log import ingest_flight_log
from apronflow.sources.tables import read_table


def typed_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_flight_log(read_table(spark, base_dir, "flight_log"))


def aircraft_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_aircraft_types(read_table(spark, base_dir, "aircraft_types"))


def clean_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_flight_log(typed_log(spark, base_dir), aircraft_types(spark, base_dir))


def flight_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions; the cleaned log is materialized because identification reads
    it three times (flights, flown rows, leftovers)."""
    return build_flight_versions(materialize(clean_log(spark, base_dir)))


def newest_delivery_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the newest file of the change log altered the flight versions."""
    log, types = read_table(spark, base_dir, "flight_log"), aircraft_types(spark, base_dir)
    newest = log.agg(F.max("src_file")).first()[0]
    before, after = (build_flight_versions(materialize(clean_flight_log(ingest_flight_log(lines), types)))
                     for lines in (log.filter(F.col("src_file") < F.lit(newest)), log))
    return diff_tables(before, after, ["flt_sep_id", "src_file", "line_no"])


def anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    return departure_anchors(flight_versions(spark, base_dir))
