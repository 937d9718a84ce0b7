"""Baseline taxi-time models: the global mean and back-off group means.

Both fit with one grouped aggregate over the fit rows and predict with
equi-joins to the (small) tables of group means, so fitting many training
horizons or backtest folds at once is a single job: the fold id is simply one
more grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apronflow.models.evaluation import SCORE_COLUMNS, evaluate, score_aggregates

FIT_SPLITS = ("TRAIN", "VALIDATE")
BACKOFF_LEVELS = (("depgnr", "trwy_ext", "wtc"), ("trwy_ext", "wtc"), ())
HORIZONS = (0, 30, 120, 180)


def scored_columns(df: DataFrame) -> DataFrame:
    return df.select("flt_sep_id", "horizon", "dtype", F.col("t_taxi").alias("y"), "y_hat")


def fit_rows(training: DataFrame, h_train: int = 30, splits=FIT_SPLITS) -> DataFrame:
    return training.filter((F.col("horizon") == h_train) & F.col("dtype").isin(*splits))


def mean_baseline(training: DataFrame, h_train: int = 30) -> DataFrame:
    """Every row predicted by the mean label of the fit rows of ``h_train``."""
    m = fit_rows(training, h_train).agg(F.avg("t_taxi").alias("y_hat"))
    return scored_columns(training.crossJoin(F.broadcast(m)))


def backoff_predict(rows: DataFrame, fit: DataFrame, fold: list[str] | None = None,
                    levels=BACKOFF_LEVELS) -> DataFrame:
    """Add ``y_hat`` and ``level``: the mean label of fit rows sharing the
    first level's keys whose group exists, else the next level's.  ``fold``
    columns, when given, separate independent fits (present on both sides).

    Equality is plain SQL equality, so a NULL key never matches.
    """
    fold = fold or []
    out = rows
    preds = []
    for i, keys in enumerate(levels, start=1):
        means = fit.groupBy(*fold, *keys).agg(F.avg("t_taxi").alias(f"_m{i}"))
        out = out.join(means, [*fold, *keys], "left") if (fold or keys) else out.crossJoin(F.broadcast(means))
        preds.append(F.col(f"_m{i}"))
    level = F.when(preds[0].isNotNull(), F.lit(1))
    for i, p in enumerate(preds[1:], start=2):
        level = level.when(p.isNotNull(), F.lit(i))
    return (out.withColumn("y_hat", F.coalesce(*preds)).withColumn("level", level.cast("int"))
            .drop(*[f"_m{i}" for i in range(1, len(levels) + 1)]))


def backoff_means(training: DataFrame, h_train: int = 30, levels=BACKOFF_LEVELS) -> DataFrame:
    scored = backoff_predict(training, fit_rows(training, h_train), levels=levels)
    return scored.select("flt_sep_id", "horizon", "dtype", F.col("t_taxi").alias("y"), "y_hat", "level")


def horizon_matrix(training: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Both baselines for every (training horizon, test horizon) pair, scored
    on TEST rows; all fits and scores run as one job over the union."""
    hs = training.sparkSession.createDataFrame([(h,) for h in horizons], "h_train int")
    fit = training.filter(F.col("dtype").isin(*FIT_SPLITS)).join(
        F.broadcast(hs), F.col("horizon") == F.col("h_train"))
    test = training.filter(F.col("dtype") == "TEST").crossJoin(F.broadcast(hs))
    mean_fit = fit.groupBy("h_train").agg(F.avg("t_taxi").alias("y_hat"))
    mean_scored = test.join(mean_fit, "h_train").withColumn("model", F.lit("mean"))
    back_scored = backoff_predict(test, fit, fold=["h_train"]).withColumn("model", F.lit("backoff")).drop("level")
    cols = ["model", "h_train", F.col("horizon").alias("h_test"), F.col("t_taxi").alias("y"), "y_hat"]
    scored = mean_scored.select(*cols).unionByName(back_scored.select(*cols))
    return evaluate(scored, by=["model", "h_train", "h_test"])


def month_index(df: DataFrame, ts: str = "t_taxi_end") -> DataFrame:
    return df.withColumn("_ym", F.year(ts) * 12 + F.month(ts))


BACKTEST_WINDOWS = (None, 12, 9, 6, 3, 1)


def window_means(rows: DataFrame, keys: tuple[str, ...], windows) -> DataFrame:
    """For every group and month with rows, the mean label of the months before, as far back as each window reaches.

    Months are summed once; the windows only add up these sums."""
    months = rows.groupBy(*keys, "month").agg(F.sum("t_taxi").alias("s"), F.count("t_taxi").alias("n"))
    line = Window.partitionBy(*keys).orderBy("month")
    spans = [line.rangeBetween(Window.unboundedPreceding if w is None else -w, -1) for w in windows]
    return months.select(*keys, "month", F.array(*[F.try_divide(F.sum("s").over(x), F.sum("n").over(x)) for x in spans]).alias("means"))


def rolling_backtest(training: DataFrame, horizon: int = 30, windows=BACKTEST_WINDOWS, levels=BACKOFF_LEVELS) -> DataFrame:
    """Back-off model, month by month: train on ``[m - w, m)``, test on ``m``, for each window of ``w`` months (None: all).

    A test row meets one row of monthly means at each level, whatever the number of
    windows; months without a row to fit or to test give none."""
    rows = month_index(training.filter(F.col("horizon") == horizon))
    base = rows.agg(F.min("_ym").alias("_ym0"), F.max("_ym").alias("_ym1"))
    rows = rows.crossJoin(F.broadcast(base)).withColumn("month", (F.col("_ym") - F.col("_ym0")).cast("int"))
    out = rows.filter(F.col("month") >= F.ceil((F.col("_ym1") - F.col("_ym0") + 1) / 2))
    for i, keys in enumerate(levels):
        out = out.join(window_means(rows, keys, windows).withColumnRenamed("means", f"_m{i}"), [*keys, "month"], "left")
    errors = [F.coalesce(*[F.col(f"_m{i}")[k] for i in range(len(levels))]) - F.col("t_taxi") for k in range(len(windows))]
    scores = [F.struct(F.lit("inf" if w is None else str(w)).alias("window"), F.count(e).alias("n"), *score_aggregates(e)[1:])
              for w, e in zip(windows, errors)]
    return (out.groupBy("month").agg(F.array(*scores).alias("scores")).select("month", F.inline("scores")).filter("n > 0")
            .select("window", "month", *SCORE_COLUMNS))


def summarize_folds(backtest: DataFrame) -> DataFrame:
    """Row-weighted mean of each fold metric per window (RMSE averaged, not pooled)."""
    w = F.col("n")
    metrics = ["rmse", "mae", "pct_120", "pct_300", "pct_420"]
    return backtest.groupBy("window").agg(
        F.count("*").alias("n_folds"), F.sum("n").alias("n"),
        *[(F.sum(F.col(m) * w) / F.sum(w)).alias(m) for m in metrics])
