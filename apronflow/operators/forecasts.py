"""Weather forecasts: coded value series to one row per forecast step.

Each hourly issue has a header (start and publication times of its short and
long range) and one row per variable holding a space-separated series, one
value per step.  Steps carry only an hour-of-day label; their timestamps are
rebuilt by accumulating hour differences from the short-range start.  Each
step is valid between the midpoints to its neighbours.  Forecasts are grouped
by id (15 steps each), so every window here is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_FORECAST_ID = 37882
MIN_YEAR_TS = "2005-01-01 00:00:00"

# Row code of each variable, in the order of the documented code list.
VARIABLE_CODES = {
    1005: "t", 1006: "f_type", 2001: "rvr5000_1000", 2003: "rvr1500_300", 2004: "rvr550_200",
    2005: "rvr350", 2011: "rvrcat", 3001: "wind_dir", 3002: "wind_dir_std", 3011: "wind_spd",
    3012: "wind_spd_std", 3021: "wind_stoten", 4001: "temp", 4011: "dew", 5001: "snow",
    5002: "snow_heavy", 5011: "rain_cool", 5021: "cb", 5031: "lightning", 6001: "rvr5000_2000",
}
STRING_VARIABLES = ("f_type", "rvrcat")
WEATHER_COLUMNS = ["rvr5000_1000", "rvr1500_300", "rvr550_200", "rvr350", "rvrcat", "wind_dir",
                   "wind_dir_std", "wind_spd", "wind_spd_std", "wind_stoten", "temp", "dew", "snow",
                   "snow_heavy", "rain_cool", "cb", "lightning", "rvr5000_2000"]
FORECAST_COLUMNS = ["forecast_id", "t", "t_publish", "valid_from", "valid_to", "f_type"] + WEATHER_COLUMNS
EDGE_MINUTES = {"k": 30, "l": 90}


def parse_day_first(s: Column, source_tz: str = "UTC") -> Column:
    """``dd/MM/yyyy HH:mm:ss`` or a bare ``dd/MM/yyyy`` (midnight), in ``source_tz``."""
    local = F.coalesce(F.try_to_timestamp(s, F.lit("dd/MM/yyyy HH:mm:ss")),
                       F.try_to_timestamp(s, F.lit("dd/MM/yyyy")))
    return local if source_tz == "UTC" else F.to_utc_timestamp(local, source_tz)


def parse_forecast_meta(meta: DataFrame, min_id: int = MIN_FORECAST_ID, source_tz: str = "UTC") -> DataFrame:
    return meta.filter(F.col("id") >= min_id).select(
        "id", *[parse_day_first(F.col(c), source_tz).alias(c)
                for c in ("t_start_short", "t_publ_short", "t_start_long", "t_publ_long")])


def kept_values(values: DataFrame) -> DataFrame:
    """Known codes with data; identical repeated rows count once."""
    return (values.filter(F.col("data").isNotNull() & F.col("row").isin(list(VARIABLE_CODES)))
            .select("id", "row", "data").distinct())


def validate_forecasts(meta: DataFrame, values: DataFrame) -> DataFrame:
    """``id, reason`` for rejected forecasts: no data, else no hour row, else no type row."""
    has = kept_values(values).groupBy("id").agg(
        F.bool_or(F.col("row") == 1005).alias("has_t"), F.bool_or(F.col("row") == 1006).alias("has_type"))
    j = meta.select("id").join(has, "id", "left")
    reason = (F.when(F.col("has_t").isNull(), "no data").when(~F.col("has_t"), "no time row")
              .when(~F.col("has_type"), "no type row"))
    return j.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def pivot_forecasts(values: DataFrame) -> DataFrame:
    """One row per ``(id, pos)`` step, one column per variable."""
    cells = kept_values(values).select(
        "id", "row", F.posexplode(F.split("data", " ")).alias("pos", "value"))
    names = F.create_map(*[x for code, name in VARIABLE_CODES.items() for x in (F.lit(code), F.lit(name))])
    cells = cells.withColumn("name", names[F.col("row")])
    wide = cells.groupBy("id", "pos").pivot("name", list(VARIABLE_CODES.values())).agg(F.max("value"))
    typed = []
    for name in VARIABLE_CODES.values():
        c = F.when(F.col(name) != "", F.col(name))
        if name not in STRING_VARIABLES:
            c = F.when(c.rlike(r"^-?[0-9]{1,18}$"), c.cast("long"))
        typed.append(c.alias(name))
    return wide.select("id", "pos", *typed)


def unroll_forecast_hours(steps: DataFrame) -> DataFrame:
    """Rebuild each step's time from hour labels, keeping the label as ``t_hour``."""
    w = Window.partitionBy("forecast_id").orderBy("pos")
    prev = F.lag("t_hour").over(w)
    offset = F.when(prev.isNull(), F.col("t_hour") - F.hour("t_start_short")).otherwise(F.col("t_hour") - prev)
    steps = steps.withColumn("_off", F.when(offset < 0, offset + 24).otherwise(offset))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.withColumn(
        "t", F.timestamp_add("HOUR", F.sum("_off").over(running), F.col("t_start_short"))).drop("_off")


def midpoint_validity(steps: DataFrame) -> DataFrame:
    w = Window.partitionBy("forecast_id").orderBy("pos")
    ts = F.unix_micros("t")
    edge = F.when(F.col("f_type") == "l", EDGE_MINUTES["l"]).otherwise(
        F.when(F.col("f_type") == "k", EDGE_MINUTES["k"]).otherwise(0)).cast("long") * 60_000_000
    prev, nxt = F.lag(ts).over(w), F.lead(ts).over(w)
    start = F.coalesce(F.floor((prev + ts) / 2), ts - edge)
    end = F.coalesce(F.floor((ts + nxt) / 2), ts + edge)
    return (steps.withColumn("valid_from", F.timestamp_micros(start.cast("long")))
            .withColumn("valid_to", F.timestamp_micros(end.cast("long"))))


def finish_forecasts(steps: DataFrame) -> DataFrame:
    publish = (F.when(F.col("f_type") == "k", F.col("t_publ_short"))
               .when(F.col("f_type") == "l", F.col("t_publ_long")))
    gust = F.when(F.col("wind_stoten") == -99, F.col("wind_spd")).otherwise(F.col("wind_stoten"))
    floor = F.lit(MIN_YEAR_TS).cast("timestamp")
    return (steps.withColumn("t_publish", publish).withColumn("wind_stoten", gust)
            .filter((F.col("t") >= floor) & (F.col("t_publish") >= floor)))


def forecast_steps(meta: DataFrame, values: DataFrame, min_id: int = MIN_FORECAST_ID,
                   source_tz: str = "UTC") -> DataFrame:
    """Steps of accepted forecasts with rebuilt times, before the final filter."""
    header = parse_forecast_meta(meta, min_id, source_tz)
    rejected = validate_forecasts(header, values)
    wide = pivot_forecasts(values).withColumnRenamed("id", "forecast_id") \
        .withColumnRenamed("t", "t_hour")
    steps = (wide.join(header.withColumnRenamed("id", "forecast_id"), "forecast_id")
             .join(rejected.withColumnRenamed("id", "forecast_id"), "forecast_id", "left_anti")
             .filter(F.col("t_hour").isNotNull()))
    return midpoint_validity(unroll_forecast_hours(steps))


def hour_label_mismatches(meta: DataFrame, values: DataFrame, min_id: int = MIN_FORECAST_ID,
                          source_tz: str = "UTC") -> DataFrame:
    """Steps whose rebuilt hour differs from their hour label."""
    s = forecast_steps(meta, values, min_id, source_tz)
    return s.filter(F.hour("t") != F.col("t_hour")).select("forecast_id", "pos", "t", "t_hour")


def build_forecasts(meta: DataFrame, values: DataFrame, min_id: int = MIN_FORECAST_ID,
                    source_tz: str = "UTC") -> DataFrame:
    return finish_forecasts(forecast_steps(meta, values, min_id, source_tz)).select(*FORECAST_COLUMNS)
