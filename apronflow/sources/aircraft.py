"""Aircraft type register: one row per designator, last loaded row winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPE_COLUMNS = ["manufacturer", "model", "description", "engine_type", "engine_count", "wtc"]
# Rows of the register are bounded by the number of aircraft designators in
# use worldwide (a few thousand), so the lookup may always be broadcast.
MAX_TYPES = 100_000


def load_aircraft_types(raw: DataFrame) -> DataFrame:
    last = F.max_by(F.struct(*TYPE_COLUMNS), F.col("load_order"))
    return (raw.filter(F.col("designator").isNotNull())
            .groupBy("designator")
            .agg(last.alias("w"),
                 F.coalesce(F.bool_or(F.col("description") == "LandPlane"), F.lit(False)).alias("landplane"))
            .select("designator", *[F.col("w")[c].alias(c) for c in TYPE_COLUMNS], "landplane"))
