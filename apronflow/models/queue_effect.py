"""Do queue times explain taxi times and prediction errors, and would recent queues help to predict them?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apronflow.functions.sequences import earlier_sums

KEYS = ["flt_sep_id", "horizon"]


def recent_queue_mean(own: DataFrame, window_min: int = 60) -> DataFrame:
    """``flt_sep_id, horizon, recent``: mean queue seconds of the flights that entered the runway in the
    ``window_min`` minutes before the prediction; 0 without any, and for an unknown runway.

    ``own`` holds ``trwy, own_queue_s, t_predict, t_taxi_end`` per flight and horizon."""
    taken_off, ask = F.unix_seconds("t_taxi_end"), F.unix_seconds("t_predict")
    zero = F.lit(0).cast("long")
    flown = own.filter("horizon = 0").select(
        "trwy", taken_off.alias("ts"), "own_queue_s", F.lit(1).alias("n"), F.lit(0).alias("sign"),
        *[F.lit(None).cast(own.schema[k].dataType).alias(k) for k in KEYS])
    # The sum within the window is the sum before its end less the sum up to its start.
    asks = own.select("trwy", F.explode(F.array(
        F.struct(ask.alias("ts"), F.lit(1).alias("sign")),
        F.struct((ask - window_min * 60 + 1).alias("ts"), F.lit(-1).alias("sign")))).alias("a"), *KEYS).select(
        "trwy", "a.ts", zero.alias("own_queue_s"), F.lit(0).alias("n"), "a.sign", *KEYS)
    line = flown.unionByName(asks).filter("trwy IS NOT NULL AND ts IS NOT NULL")
    sums = earlier_sums(line, ["trwy"], "ts", ["own_queue_s", "n"]).filter("sign <> 0").groupBy(*KEYS).agg(
        F.sum(F.col("sign") * F.col("sum_own_queue_s")).alias("s"), F.sum(F.col("sign") * F.col("sum_n")).alias("c"))
    return own.select(*KEYS).join(sums, KEYS, "left").select(
        *KEYS, F.coalesce(F.try_divide("s", "c"), F.lit(0.0)).alias("recent"))


def _correlation(a: Column, b: Column) -> Column:
    varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def queue_effect(scored: DataFrame, own: DataFrame, window_min: int = 60) -> DataFrame:
    """Per horizon and split, how own and recent queue times correlate with taxi times and prediction errors.

    A correlation is NULL when a side is constant or has fewer than two rows."""
    rows = (scored.filter("y IS NOT NULL AND y_hat IS NOT NULL").select(*KEYS, "dtype", "y", (F.col("y") - F.col("y_hat")).alias("error"))
            .join(own.select(*KEYS, F.col("own_queue_s").alias("own")), KEYS).join(recent_queue_mean(own, window_min), KEYS))
    pairs = {f"{q}_{name}": _correlation(F.col(q).cast("double"), F.col(c).cast("double"))
             for q in ("own", "recent") for name, c in (("taxi", "y"), ("error", "error"))}
    return rows.groupBy("horizon", "dtype").agg(
        F.count("*").alias("n"), F.avg("own").alias("mean_own"), F.avg("recent").alias("mean_recent"),
        *[c.alias(name) for name, c in pairs.items()])
