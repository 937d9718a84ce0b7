"""Local calendar features of UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOME_ZONE = "Europe/Amsterdam"


def local_calendar(df: DataFrame, ts: str, tz: str = HOME_ZONE, prefix: str = "local_") -> DataFrame:
    """Day of year, day of week (Sunday 0), minute of day and ISO week of ``ts`` in ``tz``."""
    local: Column = F.from_utc_timestamp(F.col(ts), tz)
    return df.select(
        "*",
        F.dayofyear(local).alias(f"{prefix}doy"),
        (F.dayofweek(local) - 1).alias(f"{prefix}dow"),
        (F.hour(local) * 60 + F.minute(local)).alias(f"{prefix}mod"),
        F.weekofyear(local).alias(f"{prefix}week"))
