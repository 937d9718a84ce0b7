"""Nearest other target at the same instant, found without all pairs.

Targets of an instant are sorted by ``x``.  Each probe looks at its neighbours in
that order, one step further at a time on both sides, and stops where the difference
in ``x`` alone exceeds the least distance found, as no later one can be nearer.  All
probes of an Arrow batch take a step together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apronflow.functions.instants import in_time_order, whole_instants
from apronflow.functions.shipping import ship_by_value

STRETCH = 600_000_000    # microseconds dealt together


def nearest_places(at: np.ndarray, name: np.ndarray, x: np.ndarray, y: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the row of the same ``at`` and another ``name`` at the least distance under ``limit`` (ties to the
    least name), or -1, and that distance.  Rows are sorted by ``at`` and ``x``."""
    found, best = np.full(len(at), -1), np.full(len(at), limit)
    for side in (1, -1):
        rows, step = np.arange(len(at)), side
        while len(rows):
            rows = rows[(rows + step >= 0) & (rows + step < len(at))]
            other = rows + step
            within = (at[other] == at[rows]) & (np.abs(x[other] - x[rows]) <= best[rows])
            rows, other = rows[within], other[within]
            dist = np.sqrt((x[rows] - x[other]) ** 2 + (y[rows] - y[other]) ** 2)
            tie = (dist == best[rows]) & (found[rows] >= 0) & (name[other] < name[found[rows]])
            nearer = (name[other] != name[rows]) & ((dist < best[rows]) | tie)
            found[rows[nearer]], best[rows[nearer]] = other[nearer], dist[nearer]
            step += side
    return found, best


def _nearest(limit: float):
    def run(batches):
        for points in whole_instants(batches, "_at"):
            points = points.sort_by([("_at", "ascending"), ("x", "ascending")]).combine_chunks()
            name = pc.rank(points["f_id"].combine_chunks(), tiebreaker="dense").to_numpy()
            found, dist = nearest_places(*(points["_at"].to_numpy(), name, points["x"].to_numpy(), points["y"].to_numpy()), limit)
            probes = np.flatnonzero((found >= 0) & pc.not_equal(points["f_id"], "").to_numpy())
            out = points.select(["t", "f_id"]).take(probes)
            yield from (out.append_column("nearest_f_id", points["f_id"].take(found[probes]))
                        .append_column("dist", pa.array(dist[probes])).combine_chunks().to_batches())
    return run


def nearest_target(positions: DataFrame, max_dist: float | None = None) -> DataFrame:
    """For each non-blank callsign's report, the nearest other report of the
    same instant (ties to the smallest callsign), strictly within ``max_dist``
    when given."""
    targets = positions.select("t", "f_id", F.col("x").cast("double"), F.col("y").cast("double"), F.unix_micros("t").alias("_at")).dropna()
    return in_time_order(targets, "_at", STRETCH).mapInArrow(
        _nearest(np.inf if max_dist is None else max_dist), "t timestamp, f_id string, nearest_f_id string, dist double")


ship_by_value(__name__)
