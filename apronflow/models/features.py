"""Feature preparation fitted on training rows and applied to every row.

All fitted parameters are small tables (one row of medians, means, deviations
and quantiles; one row per category) joined back to the rows, so fitting and
applying are distributed passes.  Exact SQL aggregates are used instead of
MLlib's ``Imputer`` (approximate median) and ``StandardScaler`` (sample
deviation):

- circular calendar features map to their empirical CDF through ``n``
  quantiles (24 for day of year, 48 for minute of day);
- numeric features are filled with the median and standardised with the
  mean and population deviation (1 when constant);
- categorical features index the categories seen in training, NULL being a
  category of its own; unseen values encode as all zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apronflow.models.baselines import fit_rows
from apronflow.operators.training import CATEGORICAL, CIRCULAR, NUMERIC

KEYS = ["flt_sep_id", "horizon"]


def _quantile_levels(n: int) -> list[float]:
    return [k / (n - 1) for k in range(n)]


def cdf_expr(v: Column, qs: Column, n: int) -> Column:
    """Piecewise-linear interpolation through ``(q_k, k/(n-1))``, clipped to
    [0, 1]; a value equal to several ``q_k`` maps to the mean of the lowest
    and highest of their levels."""
    eq = F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.get(qs, k) == v)
    lt = F.size(F.filter(qs, lambda q: q < v))
    k = lt - 1
    lo, hi = F.get(qs, k), F.get(qs, k + 1)
    inner = (k + (v - lo) / (hi - lo)) / (n - 1)
    return (F.when(v.isNull() | qs.isNull(), F.lit(None).cast("double"))
            .when(F.size(eq) > 0, (F.array_min(eq) + F.array_max(eq)) / 2.0 / (n - 1))
            .when(lt == 0, F.lit(0.0))
            .when(lt >= n, F.lit(1.0))
            .otherwise(inner))


def fit_quantiles(fit: DataFrame, circular: dict[str, int] = CIRCULAR) -> DataFrame:
    """One row: ``<feature>_q`` arrays of linear-interpolated quantiles."""
    return fit.agg(*[F.percentile(F.col(c).cast("double"),
                                  F.array(*[F.lit(x) for x in _quantile_levels(n)])).alias(f"{c}_q")
                     for c, n in circular.items()])


def quantile_encode(rows: DataFrame, fit: DataFrame, circular: dict[str, int] = CIRCULAR) -> DataFrame:
    q = fit_quantiles(fit, circular)
    j = rows.crossJoin(F.broadcast(q))
    out = {f"{c.split('_')[1]}_cdf": cdf_expr(F.col(c).cast("double"), F.col(f"{c}_q"), n)
           for c, n in circular.items()}
    return j.select(*KEYS, *[e.alias(name) for name, e in out.items()])


def fit_scaling(fit: DataFrame, numeric: list[str] = NUMERIC) -> DataFrame:
    """One row: median, then mean and population deviation of filled values."""
    med = fit.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(f"{c}_med") for c in numeric])
    filled = fit.crossJoin(F.broadcast(med)).select(
        *[F.coalesce(F.col(c).cast("double"), F.col(f"{c}_med")).alias(c) for c in numeric])
    stats = filled.agg(*[F.avg(c).alias(f"{c}_mean") for c in numeric],
                       *[F.stddev_pop(c).alias(f"{c}_sd") for c in numeric])
    return med.crossJoin(stats)


def scale_expr(c: str) -> Column:
    sd = F.when(F.col(f"{c}_sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}_sd"))
    return (F.coalesce(F.col(c).cast("double"), F.col(f"{c}_med")) - F.col(f"{c}_mean")) / sd


def impute_and_scale(rows: DataFrame, fit: DataFrame, numeric: list[str] = NUMERIC) -> DataFrame:
    p = fit_scaling(fit, numeric)
    return rows.crossJoin(F.broadcast(p)).select(*KEYS, *[scale_expr(c).alias(c) for c in numeric])


def fit_categories(fit: DataFrame, categorical: list[str] = CATEGORICAL) -> DataFrame:
    """``feature, value, category_index, n_categories``: distinct fit values per
    feature, ascending with NULL first."""
    long = fit.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                   F.col(c).cast("string").alias("value"))
                                          for c in categorical])).alias("fv")).select("fv.*").distinct()
    w = Window.partitionBy("feature").orderBy(F.col("value").asc_nulls_first())
    return long.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("category_index"),
                       F.count("*").over(Window.partitionBy("feature")).cast("int").alias("n_categories"))


def one_hot_encode(rows: DataFrame, fit: DataFrame, categorical: list[str] = CATEGORICAL) -> DataFrame:
    """Long format: one row per (row, feature) with the category index (NULL
    when unseen in training) and the feature's category count."""
    cats = fit_categories(fit, categorical)
    counts = cats.select("feature", "n_categories").distinct()
    long = rows.select(*KEYS, F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                         F.col(c).cast("string").alias("value"))
                                                for c in categorical])).alias("fv")).select(*KEYS, "fv.*")
    c = cats.select(F.col("feature").alias("_f"), F.col("value").alias("_v"), "category_index")
    j = long.join(c, (long["feature"] == c["_f"]) & long["value"].eqNullSafe(c["_v"]), "left")
    j = j.join(counts, "feature", "left")
    return j.select(*KEYS, "feature", "category_index",
                    F.coalesce("n_categories", F.lit(0)).cast("int").alias("n_categories"))


@dataclass
class FeatureSpec:
    """Selected features, in documented order within each role."""
    numeric: list[str]
    circular: dict[str, int]
    categorical: list[str]

    @classmethod
    def of(cls, features: list[str] | None = None) -> "FeatureSpec":
        chosen = set(features) if features is not None else set(NUMERIC) | set(CATEGORICAL)
        return cls(numeric=[c for c in NUMERIC if c in chosen],
                   circular={c: n for c, n in CIRCULAR.items() if c in chosen},
                   categorical=[c for c in CATEGORICAL if c in chosen])


def build_feature_vectors(rows: DataFrame, fit: DataFrame, features: list[str] | None = None) -> DataFrame:
    """``flt_sep_id, horizon, dtype, y, features``: scaled numerics, calendar
    shares, then one indicator block per categorical feature."""
    spec = FeatureSpec.of(features)
    parts: list[Column] = []
    out = rows.select(*KEYS, "dtype", F.col("t_taxi").alias("y"))
    if spec.numeric:
        out = out.join(impute_and_scale(rows, fit, spec.numeric), KEYS)
        parts.append(F.array(*[F.col(c) for c in spec.numeric]))
    if spec.circular:
        out = out.join(quantile_encode(rows, fit, spec.circular), KEYS)
        parts.append(F.array(*[F.col(f"{c.split('_')[1]}_cdf") for c in spec.circular]))
    if spec.categorical:
        oh = one_hot_encode(rows, fit, spec.categorical)
        per_row = oh.groupBy(*KEYS).agg(F.map_from_entries(F.collect_list(
            F.struct("feature", F.struct("category_index", "n_categories")))).alias("_oh"))
        out = out.join(per_row, KEYS, "left")
        for c in spec.categorical:
            cell = F.col("_oh")[c]
            n = F.coalesce(cell["n_categories"], F.lit(0))
            block = F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                                lambda i: F.when(i == cell["category_index"], 1.0).otherwise(0.0))
            parts.append(F.when(n > 0, block).otherwise(F.array().cast("array<double>")))
    vec = F.concat(*parts) if parts else F.array().cast("array<double>")
    # A vector is fully numeric: a share or score that cannot be computed
    # (a NULL calendar value, or no fit rows at all) enters as 0.
    vec = F.transform(vec.cast("array<double>"), lambda x: F.coalesce(x, F.lit(0.0)))
    return out.select(*KEYS, "dtype", "y", vec.alias("features"))


def training_features(training: DataFrame, h_train: int = 30, features: list[str] | None = None,
                      splits=("TRAIN", "VALIDATE")) -> DataFrame:
    """Feature vectors of every training-set row, fitted on ``h_train``'s fit rows."""
    return build_feature_vectors(training, fit_rows(training, h_train, splits), features)
