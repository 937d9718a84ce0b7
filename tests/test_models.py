"""Models recover a planted signal; encoders match NumPy closed forms."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from apronflow.models import baselines as B
from apronflow.models import features as FE
from synthetic import planted_training


@pytest.fixture(scope="module")
def training(spark):
    return planted_training(spark).cache()


def test_quantile_encode_matches_interpolation(spark, training):
    fit = B.fit_rows(training, 30)
    out = FE.quantile_encode(training, fit, {"local_mod": 48}).join(
        training.select("flt_sep_id", "horizon", F.col("local_mod").cast("double").alias("v")),
        ["flt_sep_id", "horizon"]).collect()
    vals = np.array([float(r[0]) for r in fit.select("local_mod").collect()])
    qs = np.quantile(vals, np.linspace(0, 1, 48))
    refs = np.linspace(0, 1, 48)
    for r in out:
        v = r["v"]
        expect = 0.5 * (np.interp(v, qs, refs) - np.interp(-v, -qs[::-1], -refs[::-1]))
        assert r["mod_cdf"] == pytest.approx(expect, abs=1e-9)


def test_impute_and_scale_matches_numpy(spark, training):
    fit = B.fit_rows(training, 30)
    z = {(r["flt_sep_id"], r["horizon"]): r["n_civil"]
         for r in FE.impute_and_scale(training, fit, ["n_civil"]).collect()}
    raw = training.select("flt_sep_id", "horizon", "n_civil").collect()
    vals = np.array([r["n_civil"] for r in fit.select("n_civil").collect() if r["n_civil"] is not None], dtype=float)
    med = np.median(vals)
    filled = np.array([med if r["n_civil"] is None else r["n_civil"] for r in fit.select("n_civil").collect()])
    mean, sd = filled.mean(), filled.std() or 1.0
    for r in raw:
        v = med if r["n_civil"] is None else r["n_civil"]
        assert z[(r["flt_sep_id"], r["horizon"])] == pytest.approx((v - mean) / sd, rel=1e-9)


def test_feedback_search_without_validation_rows_has_one_row(spark):
    from apronflow.models.feedback import tune_feedback
    rows = spark.createDataFrame([], "flt_sep_id string, horizon int, dtype string, t_predict timestamp, "
                                     "t_taxi_end timestamp, y int, y_hat double")
    assert tune_feedback(rows).count() == 1
