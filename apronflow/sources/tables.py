"""Declared schemas of the raw tables and a reader that never infers.

Each raw table is one Parquet dataset named after the table inside a base
folder.  Reading with a declared schema keeps types stable across deliveries
and lets Spark push filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

SCHEMAS: dict[str, T.StructType | str] = {
    "positions": T.StructType([
        T.StructField("t", T.TimestampType()),
        T.StructField("trk", T.LongType()),
        T.StructField("ssr", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("fl", T.LongType()),
        T.StructField("gs", T.LongType()),
        T.StructField("heading", T.LongType()),
        T.StructField("f_id", T.StringType()),
        T.StructField("mode_s", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]),
    "flight_log": T.StructType([
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "zone_docs": T.StructType([
        T.StructField("doc_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "drawing_entities": T.StructType([
        T.StructField("layer", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("points", T.ArrayType(POINT)),
    ]),
    "aircraft_types": T.StructType([
        T.StructField("load_order", T.LongType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("designator", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("engine_type", T.StringType()),
        T.StructField("engine_count", T.StringType()),
        T.StructField("wtc", T.StringType()),
    ]),
    "weather_meta": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("t_start_short", T.StringType()),
        T.StructField("t_publ_short", T.StringType()),
        T.StructField("t_start_long", T.StringType()),
        T.StructField("t_publ_long", T.StringType()),
    ]),
    "weather_values": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("data", T.StringType()),
    ]),
    "runway_forms": T.StructType(
        [
            T.StructField("form_timestamp", T.TimestampType()),
            T.StructField("start", T.TimestampType()),
            T.StructField("period", T.StringType()),
            T.StructField("form_id", T.LongType()),
            T.StructField("wfs_id", T.IntegerType()),
            T.StructField("mas_datetime", T.StringType()),
        ]
        + [T.StructField(c, T.StringType())
           for c in ("plr1", "plr2", "ptr1", "ptr2", "alr1", "alr2", "atr1", "atr2")]
    ),
    "departure_history": """
        flight_id long, horizon int, t_predict timestamp, t_taxi_start timestamp, t_taxi_end timestamp, t_taxi int,
        s_missed_rwy long, s_missed_red_zone long, trwy string, actype string, depgnr string, sid string,
        center_crossing string, n_civil long, n_dep long, n_arr long, wtc string, rvr5000_1000 long, rvr1500_300 long,
        rvr550_200 long, rvr350 long, wind_dir long, wind_dir_std long, wind_spd long, wind_spd_std long,
        wind_stoten long, temp long, dew long, snow long, snow_heavy long, rain_cool long, cb long, lightning long,
        rvr5000_2000 long, rvrcat string, plr1 string, plr2 string, ptr1 string, ptr2 string, alr1 string, alr2 string,
        atr1 string, atr2 string""",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
