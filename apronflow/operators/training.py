"""Modelling cohort, chronological split and column roles.

The cohort keeps departures with complete surveillance at both taxi ends, a
gate outside the remote ``S`` stands and a temperature reading of at least 3.
Each horizon is split by prediction time into the first 70% (TRAIN), the next
15% (VALIDATE) and the rest (TEST).  The rank is exact and global without a
single-partition window: per-day counts give each day's offset, and rows are
numbered within their day.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apronflow.operators.forecasts import WEATHER_COLUMNS

LABEL = "t_taxi"
SPLIT = "dtype"
NUMERIC = ["n_civil", "n_dep", "n_arr"] + [c for c in WEATHER_COLUMNS if c not in ("rvrcat", "wind_dir")]
CATEGORICAL = (["trwy", "trwy_ext", "center_crossing", "actype", "depgnr", "sid", "wtc", "rvrcat", "wind_dir",
                "plr1", "plr2", "ptr1", "ptr2", "alr1", "alr2", "atr1", "atr2",
                "local_doy", "local_dow", "local_mod", "local_week"])
CIRCULAR = {"local_doy": 24, "local_mod": 48}
# The ten features chosen by the genetic feature search for the final models.
SELECTED = ["actype", "depgnr", "n_dep", "dew", "lightning", "rvr5000_2000", "plr1", "plr2", "local_mod",
            "trwy_ext"]
TRAINING_COLUMNS = (["flt_sep_id", "horizon", "t_predict", SPLIT, LABEL] + NUMERIC
                    + ["trwy", "trwy_ext", "center_crossing", "actype", "depgnr", "sid", "wtc", "rvrcat",
                       "wind_dir", "plr1", "plr2", "ptr1", "ptr2", "alr1", "alr2", "atr1", "atr2",
                       "local_doy", "local_dow", "local_mod", "local_week"])
CUTS = ((7, 10), (17, 20))   # 0.7 and 0.85 as exact fractions


@dataclass(frozen=True)
class ColumnRoles:
    """Roles of the training-set columns."""
    label: str = LABEL
    split: str = SPLIT
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL))
    circular: dict[str, int] = field(default_factory=lambda: dict(CIRCULAR))
    meta: list[str] = field(default_factory=lambda: ["flt_sep_id", "horizon", "t_predict"])

    @property
    def features(self) -> list[str]:
        return self.numeric + self.categorical


ROLES = ColumnRoles()


def modelling_cohort(departures: DataFrame) -> DataFrame:
    first_letters = F.regexp_extract("depgnr", "[A-Za-z]+", 0)
    keep = ((F.col("temp") >= 3) & (F.nullif(first_letters, F.lit("")) != "S")
            & (F.col("s_missed_rwy") == 0) & (F.col("s_missed_red_zone") == 0))
    return departures.filter(F.coalesce(keep, F.lit(False)))


def extend_runway(df: DataFrame, runway: str = "36L") -> DataFrame:
    crossing = F.when((F.col("center_crossing") != "-") & (F.col("trwy") == runway), F.col("center_crossing"))
    return (df.withColumn("center_crossing", crossing)
            .withColumn("trwy_ext", F.when(F.col("center_crossing").isNotNull(),
                                           F.concat_ws("_", "trwy", "center_crossing"))
                        .otherwise(F.col("trwy"))))


def with_positions(df: DataFrame, by: str | None = "horizon",
                   order: tuple[str, ...] = ("t_predict", "flt_sep_id")) -> DataFrame:
    """Add ``_pos`` (1-based rank by ``order`` within ``by``) and ``_n``.

    Exact and global without a single-partition window: per-day counts give
    each day's offset (a table of one row per group and day), and rows are
    numbered within their day.
    """
    group = [by] if by else []
    d = df.withColumn("_day", F.to_date(order[0]))
    days = d.groupBy(*group, "_day").agg(F.count("*").alias("_n_day"))
    wd = Window.partitionBy(*group).orderBy("_day") if group else Window.orderBy("_day")
    days = days.select(*group, "_day",
                       F.coalesce(F.sum("_n_day").over(wd.rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)).alias("_offset"),
                       F.sum("_n_day").over(Window.partitionBy(*group)).alias("_n"))
    ranked = d.join(days, [*group, "_day"]).withColumn(
        "_pos", F.col("_offset") + F.row_number().over(Window.partitionBy(*group, "_day").orderBy(*order)))
    return ranked.drop("_day", "_n_day", "_offset")


def chronological_split(df: DataFrame, by: str = "horizon", order: tuple[str, ...] = ("t_predict", "flt_sep_id"),
                        cuts=CUTS) -> DataFrame:
    """Exact per-``by`` rank by ``order``; TRAIN, VALIDATE, TEST."""
    ranked = with_positions(df, by, order)
    (a_num, a_den), (b_num, b_den) = cuts
    split = (F.when(F.col("_pos") <= F.floor(F.col("_n") * a_num / a_den), "TRAIN")
             .when(F.col("_pos") <= F.floor(F.col("_n") * b_num / b_den), "VALIDATE").otherwise("TEST"))
    return ranked.withColumn(SPLIT, split).drop("_n", "_pos")


def select_by_role(df: DataFrame, roles: ColumnRoles = ROLES) -> DataFrame:
    cols = []
    for c in TRAINING_COLUMNS:
        if c in roles.categorical:
            cols.append(F.col(c).cast("string").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def build_training_set(departures: DataFrame, roles: ColumnRoles = ROLES) -> DataFrame:
    d = extend_runway(modelling_cohort(departures))
    return select_by_role(chronological_split(d), roles)
