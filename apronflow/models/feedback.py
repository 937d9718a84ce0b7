"""Trailing-error feedback: correct predictions by recent errors.

For a prediction at ``t_predict`` the trailing mean error is the mean of
``y - y_hat`` over pool flights whose taxi ended strictly inside
``(t_predict - w, t_predict)``.  A self-join over a 21-day window would be
nearly quadratic; instead pool errors and query points are put on one time
line and answered from running sums: ``sum(end < t) - sum(end <= t - w)``.
Running sums are taken within each day and lifted by the totals of earlier
days (a small per-day table), so no window runs without a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apronflow.models.evaluation import evaluate
from apronflow.session import materialize

DAY_US = 86_400 * 1_000_000
FEEDBACK_TERMS = ((55.28157368274357, 0.08), (10147.315800050748, 0.14))


def _prefix_sums(events: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query ``(qid, x, inclusive)``: sum and count of events with
    time ``< x`` (or ``<= x`` when inclusive)."""
    # At equal times, strict queries sort before events and inclusive ones after.
    ev = events.select(F.col("time"), F.lit(1).alias("_tie"), F.lit(None).cast("string").alias("qid"),
                       F.col("err"), F.lit(1).alias("cnt"))
    qs = queries.select(F.col("x").alias("time"), F.when(F.col("inclusive"), 2).otherwise(0).alias("_tie"),
                        "qid", F.lit(0.0).alias("err"), F.lit(0).alias("cnt"))
    line = ev.unionByName(qs).withColumn("_day", F.floor(F.col("time") / DAY_US))
    w = (Window.partitionBy("_day").orderBy("time", "_tie", "qid")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    line = line.select("*", F.sum("err").over(w).alias("_s"), F.sum("cnt").over(w).alias("_c"))
    days = line.groupBy("_day").agg(F.sum("err").alias("_ds"), F.sum("cnt").alias("_dc"))
    wd = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    # One row per day of the time line: a short table, windowed on its own.
    days = days.select("_day", F.coalesce(F.sum("_ds").over(wd), F.lit(0.0)).alias("_os"),
                       F.coalesce(F.sum("_dc").over(wd), F.lit(0)).alias("_oc"))
    out = line.filter(F.col("qid").isNotNull()).join(days, "_day")
    return out.select("qid", (F.col("_s") + F.col("_os")).alias("s"), (F.col("_c") + F.col("_oc")).alias("c"))


def lookback_error_mean(scored: DataFrame, windows_min, probe_split: str = "VALIDATE",
                        pool_splits=("TRAIN", "VALIDATE")) -> DataFrame:
    """``flt_sep_id, horizon, window_min, mean_err`` for each probe row and window.

    ``scored`` needs ``flt_sep_id, horizon, dtype, y, y_hat, t_predict, t_taxi_end``.
    """
    if isinstance(windows_min, (int, float)):
        windows_min = [windows_min]
    spark = scored.sparkSession
    pool = scored.filter(F.col("dtype").isin(*pool_splits) & F.col("y").isNotNull() & F.col("y_hat").isNotNull())
    events = pool.select(F.unix_micros("t_taxi_end").alias("time"), (F.col("y") - F.col("y_hat")).alias("err")) \
        .filter(F.col("time").isNotNull())
    probes = scored.filter(F.col("dtype") == probe_split).select("flt_sep_id", "horizon", "t_predict")
    ws = spark.createDataFrame([(float(w), int(round(w * 60_000_000))) for w in windows_min],
                               "window_min double, w_us long")
    p = probes.crossJoin(F.broadcast(ws)).withColumn("tp", F.unix_micros("t_predict")).withColumn(
        "qid", F.concat_ws("|", "flt_sep_id", F.col("horizon").cast("string"), F.col("window_min").cast("string")))
    q = (p.select("qid", F.col("tp").alias("x"), F.lit(False).alias("inclusive"))
         .unionByName(p.select(F.concat("qid", F.lit("|lo")).alias("qid"), (F.col("tp") - F.col("w_us")).alias("x"),
                               F.lit(True).alias("inclusive"))))
    sums = _prefix_sums(events, q)
    hi = sums.filter(~F.col("qid").endswith("|lo"))
    lo = sums.filter(F.col("qid").endswith("|lo")).select(
        F.regexp_replace("qid", r"\|lo$", "").alias("qid"), F.col("s").alias("s_lo"), F.col("c").alias("c_lo"))
    j = p.join(hi, "qid").join(lo, "qid")
    n = F.col("c") - F.col("c_lo")
    mean = F.when(n > 0, (F.col("s") - F.col("s_lo")) / n).otherwise(F.lit(0.0))
    return j.select("flt_sep_id", "horizon", "window_min", mean.alias("mean_err"))


def feedback_correction(scored: DataFrame, terms=FEEDBACK_TERMS, probe_split: str = "VALIDATE") -> DataFrame:
    """``y_hat_corr = y_hat - sum(weight * mean_err(window))``: the weighted
    trailing errors are subtracted from the prediction."""
    means = lookback_error_mean(scored, [w for w, _ in terms], probe_split)
    weights = F.create_map(*[x for w, k in terms for x in (F.lit(float(w)), F.lit(float(k)))])
    corr = means.groupBy("flt_sep_id", "horizon").agg(
        F.sum(weights[F.col("window_min")] * F.col("mean_err")).alias("_corr"))
    base = scored.filter(F.col("dtype") == probe_split).select("flt_sep_id", "horizon", "y", "y_hat", "t_predict",
                                                                "t_taxi_end", "dtype")
    return base.join(corr, ["flt_sep_id", "horizon"], "left").withColumn(
        "y_hat_corr", F.col("y_hat") - F.coalesce("_corr", F.lit(0.0))).drop("_corr")


def feedback_windows(n: int = 20, lo: float = 30.0, hi: float = 30240.0) -> list[float]:
    return [lo * (hi / lo) ** (k / (n - 1)) for k in range(n)]


def winning_steps(error: Column, mean: Column, steps: int, limit: float = 120.0) -> Column:
    """Struct of the first and last step k of 0..steps with ``|error - k / steps * mean| < limit``; NULL if there is none.

    The error moves one way as k grows, so these steps are one range.  Its ends are
    solved for, and the steps around them tried, as rounding may be off by one."""
    ends = [F.try_divide(steps * (error + sign * limit), mean) for sign in (-1, 1)]
    wins = lambda k: F.abs(error - k / F.lit(float(steps)) * mean) < limit
    around = lambda x: F.filter(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.greatest(
        F.lit(0), F.least(F.lit(steps), F.round(F.greatest(F.lit(-9.0), F.least(F.lit(steps + 9.0), x))).cast("int") + d))), wins)
    first = F.when(mean == 0, F.when(wins(F.lit(0)), 0)).otherwise(F.array_min(around(F.least(*ends))))
    last = F.when(mean == 0, F.when(wins(F.lit(0)), steps)).otherwise(F.array_max(around(F.greatest(*ends))))
    return F.when(first.isNotNull() & last.isNotNull(), F.struct(first.alias("first"), last.alias("last")))


def tune_feedback(scored: DataFrame, terms=FEEDBACK_TERMS, n_factors: int = 101) -> DataFrame:
    """Search a third window and weight on top of the existing terms that most
    raises the share of validation errors under 2 minutes.  The first strict
    improvement in visiting order (windows, then factors, ascending) wins.

    For each flight and window the factors that bring its error under the limit are one
    range.  Where ranges start and end is counted, and running sums give the
    flights that every factor wins, without a row for each factor and flight."""
    steps = n_factors - 1
    corrected = materialize(feedback_correction(scored, terms))
    valid = corrected.filter(F.col("y").isNotNull() & F.col("y_hat_corr").isNotNull())
    ranges = (valid.select("flt_sep_id", "horizon", (F.col("y_hat_corr") - F.col("y")).alias("error"))
              .join(lookback_error_mean(scored, feedback_windows()), ["flt_sep_id", "horizon"])
              .select("window_min", winning_steps(F.col("error"), F.col("mean_err"), steps).alias("won")))
    moves = ranges.select("window_min", F.explode(F.array(
        F.struct(F.lit(0).alias("k"), F.lit(0).alias("move"), F.lit(1).alias("flight")),
        F.struct(F.col("won.first").alias("k"), F.lit(1).alias("move"), F.lit(0).alias("flight")),
        F.struct((F.col("won.last") + 1).alias("k"), F.lit(-1).alias("move"), F.lit(0).alias("flight")))).alias("m"))
    moves = moves.filter("m.k IS NOT NULL").groupBy("window_min", "m.k").agg(F.sum("m.move").alias("move"), F.sum("m.flight").alias("flights"))
    window = Window.partitionBy("window_min")
    scores = moves.select("window_min", (F.col("k") / F.lit(float(steps))).alias("factor"), "k", (
        F.sum("move").over(window.orderBy("k")) / F.sum("flights").over(window) * 100).alias("pct_120")).filter(F.col("k") <= steps)
    base = evaluate(corrected.withColumn("y_hat", F.col("y_hat_corr")), by=[]).select(
        F.col("pct_120").alias("base_pct_120"))
    best = scores.orderBy(F.desc("pct_120"), "window_min", "k").limit(1)
    j = base.join(best, F.lit(True), "left")  # one row also where there is nothing to validate on
    better = F.coalesce(F.col("pct_120") > F.col("base_pct_120"), F.lit(False))
    return j.select(F.when(better, F.col("window_min")).otherwise(F.lit(0.0)).alias("window_min"),
                    F.when(better, F.col("factor")).otherwise(F.lit(0.0)).alias("factor"),
                    F.when(better, F.col("pct_120")).otherwise(F.col("base_pct_120")).alias("pct_120"),
                    "base_pct_120")

