"""Searches and backtests against plain versions, on planted training rows."""

import datetime as dt
import os
import threading
from collections import defaultdict

import numpy as np
import pytest

from apronflow.models import baselines as B
from apronflow.models.feedback import FEEDBACK_TERMS, feedback_windows, tune_feedback


@pytest.fixture(scope="module")
def flights():
    """flt_sep_id, horizon, dtype, t_predict, t_taxi_end, y, y_hat: predictions too high first, then too low."""
    rng, start, rows = np.random.default_rng(6), dt.datetime(2024, 3, 1), []
    for i in range(160):
        end = start + dt.timedelta(minutes=31 * i)
        y_hat = None if i == 150 else float((1000 if i < 90 else 470) + rng.normal(0, 60))
        rows.append((f"F{i}", 30, "TRAIN" if i < 90 else "VALIDATE", end - dt.timedelta(minutes=20), end, 600 + i % 7, y_hat))
    return rows


def test_feedback_search_equals_trying_every_factor(spark, flights):
    def mean_error(at, window):
        errors = [y - y_hat for *_, end, y, y_hat in flights if y_hat is not None and at - dt.timedelta(minutes=window) < end < at]
        return np.mean(errors) if errors else 0.0

    valid = [(r[3], r[5], r[6]) for r in flights if r[2] == "VALIDATE" and r[6] is not None]
    corrected = np.array([y_hat - sum(k * mean_error(at, w) for w, k in FEEDBACK_TERMS) for at, _, y_hat in valid])
    y = np.array([y for _, y, _ in valid])
    base = best = (np.abs(corrected - y) < 120).mean() * 100
    want = (0.0, 0.0)
    for window in feedback_windows():
        means = np.array([mean_error(at, window) for at, _, _ in valid])
        for k in range(101):
            share = (np.abs(corrected - k / 100 * means - y) < 120).mean() * 100
            if share > best + 1e-9:
                best, want = share, (window, k / 100)
    scored = spark.createDataFrame(flights, "flt_sep_id string, horizon int, dtype string, t_predict timestamp, t_taxi_end timestamp, "
                                            "y int, y_hat double")
    found = tune_feedback(scored).first()
    assert want != (0.0, 0.0)
    assert tuple(found) == pytest.approx((*want, best, base))


def test_backtest_equals_fitting_every_fold(spark):
    rng, rows = np.random.default_rng(9), []
    for i in range(400):
        end = dt.datetime(2022 + i % 2, 1 + int(rng.integers(12)), 5)
        if (end.year, end.month) != (2023, 4):
            rows.append((end, int(rng.integers(200, 900)), *(str(x) if (x := rng.integers(6)) else None for _ in range(3)), 30))
    table = spark.createDataFrame(rows, "t_taxi_end timestamp, t_taxi int, depgnr string, trwy_ext string, wtc string, horizon int")
    month = lambda r: 12 * (r[0].year - 2022) + r[0].month - 1
    first, last, want = min(map(month, rows)), max(map(month, rows)), {}
    for window in B.BACKTEST_WINDOWS:
        for m in range(-(-(last - first + 1) // 2), last - first + 1):
            groups = defaultdict(list)
            for r in rows:
                if month(r) - first < m and (window is None or month(r) - first >= m - window):
                    for keys in (r[2:5], r[3:5], ()):
                        groups[keys].append(r[1])
            errors = [np.mean(next(groups[k] for k in (r[2:5], r[3:5], ()) if k in groups and None not in k)) - r[1]
                      for r in rows if month(r) - first == m and groups]
            if errors:
                e = np.abs(errors)
                want["inf" if window is None else str(window), m] = (
                    len(e), np.sqrt((e ** 2).mean()), e.mean(), *((e < x).mean() * 100 for x in (120, 300, 420)))
    found = {(r["window"], r["month"]): tuple(r)[2:] for r in B.rolling_backtest(table).collect()}
    assert found.keys() == want.keys() and len(want) > 50
    for key, scores in want.items():
        assert found[key] == pytest.approx(scores)
