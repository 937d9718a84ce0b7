"""Runway queues: slow aircraft chained to a holding area at the same second.

Slow points within ``radius`` metres at the same second are linked, and a
whole chain (a connected component) inherits the queues seeded by any of its
members standing in a ``<q>_threshold`` zone.  Components never span two
seconds, so the graph is many tiny graphs: points are dealt by a short time
bucket (one shuffle) and sorted by time, and each Arrow batch of whole seconds links
the cells of a fine grid and runs a union-find over them.  Chains have no length limit,
which a fixed number of join rounds could not guarantee.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apronflow.functions.instants import in_time_order, whole_instants
from apronflow.functions.shipping import ship_by_value

QUEUE_SPEED = 15          # ground speed limit for queueing, 0.25 m/s units
QUEUE_RADIUS = 150.0      # metres
BUCKET_SECONDS = 600
THRESHOLD_PATTERN = r"^(.+)_threshold(_.*)?$"

ship_by_value(__name__)


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        grand = parent[parent]
        if np.array_equal(grand, parent):
            return parent
        parent = grand


def component_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union-find over edges ``a[i] - b[i]``: hook roots to the smaller root,
    then compress, until every edge joins equal roots."""
    parent = np.arange(n)
    while True:
        parent = _roots(parent)
        ra, rb = parent[a], parent[b]
        diff = ra != rb
        if not diff.any():
            return parent
        np.minimum.at(parent, np.maximum(ra[diff], rb[diff]), np.minimum(ra[diff], rb[diff]))


def _extent(box: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest ``v`` of each box."""
    low, high = np.full(box.max() + 1, np.inf), np.full(box.max() + 1, -np.inf)
    np.minimum.at(low, box, v)
    np.maximum.at(high, box, v)
    return low, high


def _upper_half(v: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    # The greatest value always counts as upper, so that any two different values part at some point.
    return (high > low) & ((v > low + (high - low) / 2) | (v == high))


def cells_in_reach(cell: np.ndarray, x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray, radius: float) -> np.ndarray:
    """Whether cells ``a[i]`` and ``b[i]`` hold two points within ``radius`` (inclusive), for each ``i``.

    The tightest boxes around their points settle most pairs: they are too far apart or wholly
    within reach.  The boxes of the other pairs are halved both ways until these are settled too,
    so two crowded cells are never compared point by point."""
    met = np.zeros(len(a), dtype=bool)
    pair, box = np.arange(len(a)), cell
    while len(pair):
        (x0, x1), (y0, y1) = _extent(box, x), _extent(box, y)
        nearest = [np.maximum(0, np.maximum(lo[a] - hi[b], lo[b] - hi[a])) for lo, hi in ((x0, x1), (y0, y1))]
        farthest = [np.maximum(hi[a] - lo[b], hi[b] - lo[a]) for lo, hi in ((x0, x1), (y0, y1))]
        met[pair[farthest[0] ** 2 + farthest[1] ** 2 <= radius * radius]] = True
        unsettled = (nearest[0] ** 2 + nearest[1] ** 2 <= radius * radius) & ~met[pair]
        pair, a, b = pair[unsettled], a[unsettled], b[unsettled]
        used = np.isin(box, np.concatenate([a, b]))
        box, x, y = box[used], x[used], y[used]
        quarter = 2 * _upper_half(x, x0[box], x1[box]) + _upper_half(y, y0[box], y1[box])
        quarters, box = np.unique(4 * box + quarter, return_inverse=True)
        parts = pd.DataFrame({"box": quarters // 4, "part": np.arange(len(quarters))})
        split = (pd.DataFrame({"pair": pair, "a": a, "b": b})
                 .merge(parts.rename(columns={"box": "a", "part": "pa"}), on="a")
                 .merge(parts.rename(columns={"box": "b", "part": "pb"}), on="b"))
        pair, a, b = (split[c].to_numpy() for c in ("pair", "pa", "pb"))
    return met


def chain_labels(ts: np.ndarray, x: np.ndarray, y: np.ndarray, radius: float) -> np.ndarray:
    """A label per point, equal for points of one second that a chain of steps of up to ``radius`` joins.

    Cells are so small that all points in one are linked; only whole cells are compared."""
    side = radius / 1.5
    points = pd.DataFrame({"ts": ts, "cx": np.floor(x / side), "cy": np.floor(y / side)})
    cell = points.groupby(["ts", "cx", "cy"], sort=False).ngroup().to_numpy()
    cells = points.drop_duplicates().reset_index(drop=True).rename_axis("a").reset_index()
    steps = np.array([(dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)])
    moved = cells.loc[cells.index.repeat(len(steps))]
    moved = moved.assign(cx=moved["cx"] + np.tile(steps[:, 0], len(cells)), cy=moved["cy"] + np.tile(steps[:, 1], len(cells)))
    near = moved.merge(cells.rename(columns={"a": "b"}), on=["ts", "cx", "cy"])
    a, b = near["a"].to_numpy(), near["b"].to_numpy()
    met = cells_in_reach(cell, x, y, a, b, radius)
    return component_labels(len(cells), a[met], b[met])[cell]


def queue_sets(labels: np.ndarray, seeds: pd.Series) -> tuple[list[list[str]], np.ndarray]:
    """The sets of queues that occur, the empty one first, and which one each point's component has.

    ``seeds`` holds queues that points seed, by the place of the point in ``labels``."""
    codes, names = pd.factorize(seeds, sort=True)
    label, code = np.divmod(np.unique(labels[seeds.index] * max(len(names), 1) + codes), max(len(names), 1))
    seeded, at, n = np.unique(label, return_index=True, return_counts=True)
    lists, kinds = [[], *([name] for name in names)], code[at] + 1
    known: dict[tuple[str, ...], int] = {}
    for i in np.flatnonzero(n > 1):
        several = tuple(names[code[at[i]:at[i] + n[i]]])
        if several not in known:
            known[several] = len(lists)
            lists.append(list(several))
        kinds[i] = known[several]
    of_label = np.zeros(labels.max(initial=0) + 1, dtype=np.int64)
    of_label[seeded] = kinds
    return lists, of_label[labels]


def _seeds_of(locs: pa.Array) -> pd.Series:
    """Queues that the zones of each point seed, a row for each; the index is the point's place in ``locs``."""
    names = pc.dictionary_encode(pc.list_flatten(locs))
    found = [re.match(THRESHOLD_PATTERN, name or "") for name in names.dictionary.to_pylist()]
    queues = np.array([m and m[1] for m in found] + [None], dtype=object)
    return pd.Series(queues[names.indices.fill_null(len(found)).to_numpy(zero_copy_only=False)],
                     index=pc.list_parent_indices(locs).to_numpy()).dropna()


def batch_queues(points: pa.Table, speed_max: int, radius: float) -> tuple[pa.Array, pa.Array]:
    """``queue`` and ``component_size`` of points of whole seconds (``_ts, x, y, gs, locs``)."""
    slow = np.flatnonzero(pc.less_equal(points["gs"], speed_max).fill_null(False).to_numpy())
    sizes = np.zeros(len(points), dtype=np.int64)
    lists, which = [[]], np.zeros(len(points), dtype=np.int64)
    if len(slow):
        own = points.select(["_ts", "x", "y", "locs"]).take(slow).combine_chunks()
        ts, x, y = (own[c].to_numpy() for c in ("_ts", "x", "y"))
        labels = chain_labels(ts, x.astype(float), y.astype(float), radius)
        sizes[slow] = np.bincount(labels)[labels]
        seeds = _seeds_of(own["locs"].combine_chunks())
        if len(seeds):
            lists, which[slow] = queue_sets(labels, seeds)
    return pa.array(lists, pa.list_(pa.string())).take(pa.array(which)), pa.array(sizes, mask=sizes == 0)


def _queue_batches(speed_max: int, radius: float):
    def run(batches):
        for points in whole_instants(batches, "_ts"):
            queue, size = batch_queues(points, speed_max, radius)
            yield from (points.drop_columns("_ts").append_column("queue", queue).append_column("component_size", size)
                        .combine_chunks().to_batches())
    return run


def assign_queues(points: DataFrame, speed_max: int = QUEUE_SPEED, radius: float = QUEUE_RADIUS,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``queue`` (sorted distinct seeds of the point's component, ``[]``
    for fast or unseeded points) and ``component_size`` (NULL when fast).

    ``points`` needs ``t, x, y, gs, locs``; other columns pass through.
    """
    prepared = in_time_order(points.withColumn("_ts", F.unix_seconds("t")), "_ts", bucket_seconds)
    schema = T.StructType(points.schema.fields + [
        T.StructField("queue", T.ArrayType(T.StringType())),
        T.StructField("component_size", T.LongType())])
    return prepared.mapInArrow(_queue_batches(speed_max, radius), schema)


def runway_queues(tagged: DataFrame, speed_max: int = QUEUE_SPEED, radius: float = QUEUE_RADIUS,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Slow points only: ``t, f_id, queue, component_size``."""
    slow = tagged.filter(F.col("gs") <= speed_max).select("t", "f_id", "x", "y", "gs", "locs")
    return (assign_queues(slow, speed_max, radius, bucket_seconds)
            .select("t", "f_id", "queue", "component_size"))
