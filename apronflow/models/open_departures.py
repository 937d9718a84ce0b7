"""Hourly taxi-time predictions for the departures that are about to leave.

At every whole hour, each flight plan is taken as the change log had it then.
A plan that leaves its stand within the next three hours gets the back-off mean
of past departures, and from that its take-off time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apronflow.models.baselines import backoff_predict
from apronflow.operators.flights import ORDER, PLAN_KEYS
from apronflow.operators.training import extend_runway, modelling_cohort

HOUR = 3600
LOOKAHEAD = 3 * HOUR


def open_departures(clean: DataFrame, lookahead: int = LOOKAHEAD) -> DataFrame:
    """Every whole hour ``asof`` with the rows of the cleaned log that were open departures then.

    A row holds until its plan's next one, and is open only in the hours before
    its off-block estimate: so it yields a few hours at most, without a join."""
    plan = Window.partitionBy(*PLAN_KEYS).orderBy(*ORDER)
    end = clean.agg(F.unix_seconds(F.max("t")).alias("_end"))
    off_block = F.unix_seconds("obt_predict")
    states = clean.withColumn("_next", F.unix_seconds(F.lead("t").over(plan))).crossJoin(F.broadcast(end))
    is_open = (F.col("dep_arr") == 0) & F.col("landplane") & ~F.col("local") & ~F.col("civ_reg_gnr") \
        & F.col("aobt").isNull() & F.col("atd").isNull() & F.col("obt_predict").isNotNull()
    first = F.ceil(F.greatest(F.unix_seconds("t"), off_block - lookahead) / HOUR)
    last = F.floor(F.least(F.col("_next") - 1, off_block, F.col("_end")) / HOUR)
    hours = states.filter(is_open).withColumn("_first", first).withColumn("_last", last).filter("_first <= _last")
    return (hours.withColumn("_hour", F.explode(F.sequence("_first", "_last")))
            .withColumn("asof", F.timestamp_seconds(F.col("_hour") * HOUR))
            .drop("_next", "_end", "_first", "_last", "_hour"))


def predict_open_departures(clean: DataFrame, types: DataFrame, history: DataFrame, h_train: int = 30) -> DataFrame:
    """Taxi-out and take-off time of every open departure; NULL where the history has no usable row."""
    fit = extend_runway(modelling_cohort(history.filter(F.col("horizon") == h_train)))
    wake = types.select(F.col("designator").alias("actype"), "wtc")
    rows = extend_runway(open_departures(clean).join(wake, "actype", "left")).select(
        "asof", *PLAN_KEYS, "trwy", F.col("depGnr").alias("depgnr"), "obt_predict", "trwy_ext", "wtc")
    return backoff_predict(rows, fit).select(
        "asof", *PLAN_KEYS, "trwy", "depgnr", "obt_predict", "y_hat", "level",
        F.timestamp_seconds(F.floor(F.unix_seconds("obt_predict") + F.col("y_hat"))).alias("t_off"))
