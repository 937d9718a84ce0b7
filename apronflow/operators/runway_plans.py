"""Runway-configuration forecasts: repair free-text periods into intervals.

A form publishes two or three periods written as ``HHMM-HHMM`` by hand.  The
text is normalised (doubled or ``=`` dashes, stray spaces and dashes, a
missing dash, "until further notice"), then turned into a validity interval
starting at the period's ``start`` timestamp.  When a period was filed twice,
the most complete and earliest version wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUNWAY_COLUMNS = ["plr1", "plr2", "ptr1", "ptr2", "alr1", "alr2", "atr1", "atr2"]
PLAN_COLUMNS = ["t_publish", "valid_from", "valid_to", "wfs_id", "form_id"] + RUNWAY_COLUMNS
PERIOD = r"^[0-2]\d[0-5]\d-[0-2]\d[0-5]\d$"


def repair_period(period: Column) -> Column:
    p = F.regexp_replace(F.regexp_replace(period, "--", "-"), "=", "-")
    p = F.regexp_replace(p, r"^[ -]+|[ -]+$", "")
    p = F.regexp_replace(p, r"([0-2]\d[0-5]\d)([0-2]\d[0-5]\d)", "$1-$2")
    hh = F.regexp_extract(p, r"^([0-2]\d)00-UFN$", 1)
    hhmm = F.regexp_extract(p, r"^([0-2]\d[0-5]\d)-UFN$", 1)
    return (F.when(p == "0000-UFN", F.lit("0000-2359"))
            .when(hh != "", F.concat(hh, F.lit("00-"), F.lpad((hh.cast("int") - 1).cast("string"), 2, "0"), F.lit("59")))
            .when(hhmm != "", F.concat(hhmm, F.lit("-"), F.lpad((hhmm.cast("int") - 1).cast("string"), 4, "0")))
            .otherwise(p))


def period_minutes(repaired: Column) -> Column:
    """End minus start in minutes, plus a day when negative."""
    def minute(s: Column) -> Column:
        return F.substring(s, 1, 2).cast("int") * 60 + F.substring(s, 3, 2).cast("int")
    d = minute(F.substring(repaired, 6, 4)) - minute(F.substring(repaired, 1, 4))
    return F.when(d < 0, d + 1440).otherwise(d)


def repaired_forms(forms: DataFrame) -> DataFrame:
    return forms.withColumn("_period", repair_period(F.col("period"))).withColumn(
        "_ok", F.coalesce(F.col("_period").rlike(PERIOD), F.lit(False)))


def rejected_periods(forms: DataFrame) -> DataFrame:
    return repaired_forms(forms).filter(~F.col("_ok")).select("form_id", "period")


def dedupe_runway_plans(plans: DataFrame) -> DataFrame:
    """Rank by ``wfs_id``, count of blank cells, ``mas_datetime`` (NULLs last),
    ``form_id``; keep the first per (publication, start), then per
    (publication, end)."""
    order = [F.col("wfs_id"), F.col("_n_blank"), F.col("mas_datetime").asc_nulls_last(), F.col("form_id")]
    first = plans.withColumn("_r", F.row_number().over(
        Window.partitionBy("t_publish", "valid_from").orderBy(*order))).filter("_r = 1")
    second = first.withColumn("_r", F.row_number().over(
        Window.partitionBy("t_publish", "valid_to").orderBy(*order))).filter("_r = 1")
    return second.drop("_r")


def build_runway_plans(forms: DataFrame) -> DataFrame:
    r = repaired_forms(forms).filter("_ok")
    cells = [F.coalesce(F.col(c), F.lit("-")).alias(c) for c in RUNWAY_COLUMNS]
    r = r.select(
        F.col("form_timestamp").alias("t_publish"), F.col("start").alias("valid_from"),
        F.timestamp_add("MINUTE", period_minutes(F.col("_period")), F.col("start")).alias("valid_to"),
        "wfs_id", "form_id", "mas_datetime", *cells)
    blanks = sum((F.col(c) == "-").cast("int") for c in RUNWAY_COLUMNS)
    r = r.withColumn("_n_blank", blanks)
    return dedupe_runway_plans(r).select(*PLAN_COLUMNS)
