"""Surface-movement jobs: raw positions to state runs and movements.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame; the heavy shared stages (state runs) are materialized
once per call so that classification and dwell read them without recomputing
the position pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apronflow.operators.movements import (build_movements, classify_movements,
                                           mean_taxi_out_by_runway, tag_outer_ramp, taxi_routes, zone_dwell_times)
from apronflow.operators.queues import runway_queues
from apronflow.operators.state_runs import build_state_runs
from apronflow.operators.stays import stays
from apronflow.operators.zone_tags import tag_zones
from apronflow.session import materialize
from apronflow.sources.positions import dedupe_positions
from apronflow.sources.tables import read_table
from apronflow.sources.zones import airport_zones


def positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe_positions(read_table(spark, base_dir, "positions"))


def zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return airport_zones(read_table(spark, base_dir, "zone_docs"),
                         read_table(spark, base_dir, "drawing_entities"))


def tagged_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = dedupe_positions(read_table(spark, base_dir, "positions"), ["t", "f_id", "x", "y", "gs"])
    return tag_zones(pts, zones(spark, base_dir))


def state_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_state_runs(stays(read_table(spark, base_dir, "positions"), zones(spark, base_dir)))


def materialized_state_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(state_runs(spark, base_dir))


def movements(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_movements(materialized_state_runs(spark, base_dir))


def movement_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification reads the runs twice (per-day windows and per-day
    summaries), so the runs are materialized first."""
    return classify_movements(materialized_state_runs(spark, base_dir))


def routes(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = materialized_state_runs(spark, base_dir)
    return taxi_routes(runs, materialize(classify_movements(runs)))


def dwell_times(spark: SparkSession, base_dir: str, outer_ramp: bool = False) -> DataFrame:
    runs = materialized_state_runs(spark, base_dir)
    return zone_dwell_times(tag_outer_ramp(runs) if outer_ramp else runs)


def queues(spark: SparkSession, base_dir: str) -> DataFrame:
    return runway_queues(tagged_positions(spark, base_dir))


def taxi_out_by_runway(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_taxi_out_by_runway(movement_classes(spark, base_dir))
