"""Load a folder of raw deliveries into tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

from apronflow.sources.raw_files import read_delimited, read_lines, read_position_files
from apronflow.sources.releases import Release

DELIMITED = ("aircraft_types", "weather_meta", "weather_values", "runway_forms")


def import_deliveries(spark: SparkSession, landing: str, root: str, headers: dict[str, dict[str, str]] | None = None,
                      src_file: Column | None = None) -> DataFrame:
    """Store the files under ``landing`` as tables under ``root``; ``stage`` and ``n_rows`` of each.

    ``landing`` has one folder per table: gzip position files, change-log text, and comma-separated files with a
    header for the rest.  ``headers`` names the columns of a table that the files call differently, and ``src_file``
    is the name that a line's file goes by.  The tables are published together, so readers (``releases.read_stage``)
    never see half of an import."""
    place = lambda table: os.path.join(landing, table)
    release = Release(spark, root)
    release.save("positions", read_position_files(spark, place("positions"), src_file))
    release.save("flight_log", read_lines(spark, place("flight_log"), src_file))
    for table in DELIMITED:
        release.save(table, read_delimited(spark, place(table), table, (headers or {}).get(table)))
    return release.publish()
