"""Exact quantiles and box statistics against NumPy, and crowded runway queues against all pairs."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from apronflow.functions.quantiles import exact_quantiles
from apronflow.operators.queues import chain_labels, component_labels


def test_quantiles_equal_numpy_on_odd_groups(spark):
    rng = np.random.default_rng(3)
    groups = {"spread": rng.normal(0, 1e3, 5000), "far": np.append(rng.random(999), [1e300, -1e300]), "one": np.array([4.5]),
              "ties": np.repeat([1.0, 2.0, 2.0, 7.0], 500), "close": 1 + np.arange(9) * np.finfo(float).eps, None: np.array([3.0, 8.0])}
    rows = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double")
    shares = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.999, "e": 1.0}
    got = {r["grp"]["g"]: r for r in exact_quantiles(rows.select(F.struct("g").alias("grp"), "v"), "grp", "v", shares).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert got[g]["n"] == len(values)
        np.testing.assert_allclose([got[g][s] for s in shares], np.quantile(values, list(shares.values())), rtol=1e-12)


def parts(labels):
    return {frozenset(np.flatnonzero(labels == l)) for l in set(labels)}


@pytest.mark.parametrize("width", [300, 1500, 4000])
def test_chains_equal_those_of_all_pairs(width):
    rng = np.random.default_rng(width)
    ts, x, y = rng.integers(0, 3, 400), rng.integers(-width, width, 400) / 2, rng.integers(-width, width, 400) / 2
    a, b = np.nonzero((ts[:, None] == ts) & ((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2 <= 150 ** 2))
    assert parts(chain_labels(ts, x, y, 150.0)) == parts(component_labels(400, a, b))


def test_the_radius_itself_still_links():
    x = np.array([0.0, 150.0, 300.0, 450.0001, 450.0001])
    assert parts(chain_labels(np.zeros(5), x, np.zeros(5), 150.0)) == {frozenset({0, 1, 2}), frozenset({3, 4})}


def test_crowds_take_seconds():
    # Two crowds of 10,000 targets each, almost in reach of each other.
    rng = np.random.default_rng(5)
    x, y = rng.random(20_000) * 60, rng.random(20_000) * 60
    x[10_000:] += 210.0
    began = time.monotonic()
    labels = chain_labels(np.zeros(20_000), x, y, 150.0)
    assert len(set(labels)) == 2
    assert time.monotonic() - began < 10
