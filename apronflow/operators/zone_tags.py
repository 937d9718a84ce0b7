"""Tag positions with the zones that contain them.

The zone catalogue is a drawing of one airport, a few dozen rings, and does not
grow with traffic.  When its size is within a checked bound its rings are
shipped with the tasks: one vectorised function tags every position, with no
shuffle.  A larger catalogue takes the other way: zones are cut into
grid cells, joined to positions on the cell, and the hits are gathered back per
position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apronflow.functions.shipping import ship_by_value

from apronflow.functions.geometry import in_bbox, in_ring, ring_bbox, ring_edges

AIR_SPEED = 205          # ground speed of 100 kt in units of 0.25 m/s
MAX_BROADCAST_RINGS = 2000
MAX_BROADCAST_VERTICES = 200_000
GRID_CELL = 500.0        # metres, for the joined way
MASK_BITS = 62           # rings per bitmask column

ship_by_value(__name__)


def zone_shapes(zones: DataFrame) -> DataFrame:
    """``name, edges, xmin, xmax, ymin, ymax`` per ring."""
    return zones.select("name", ring_edges(F.col("ring")).alias("edges"), *ring_bbox(F.col("ring")))


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def with_air(locs: Column, gs: Column, air_speed: int = AIR_SPEED) -> Column:
    """Add the pseudo-zone ``air`` for fast targets to sorted ``locs``; NULL speed adds nothing."""
    return F.when(gs >= air_speed, F.sort_array(F.array_union(locs, F.array(F.lit("air"))))).otherwise(locs)


def small_catalogue(zones: DataFrame) -> list[tuple[str, list[tuple[float, float]]]] | None:
    """The catalogue's rings when within the checked bound, else None.

    One small read: at most ``MAX_BROADCAST_RINGS + 1`` rows are fetched.
    """
    rows = zones.select("name", "ring").limit(MAX_BROADCAST_RINGS + 1).collect()
    if len(rows) > MAX_BROADCAST_RINGS:
        return None
    rings = [(r["name"], [(p["x"], p["y"]) for p in r["ring"]]) for r in rows if r["ring"]]
    if sum(len(ring) for _, ring in rings) > MAX_BROADCAST_VERTICES:
        return None
    return rings


def is_axis_rectangle(ring: list[tuple[float, float]]) -> bool:
    """Four distinct corners joined only by horizontal and vertical edges."""
    if len(ring) != 4 or len(set(ring)) != 4:
        return False
    for i in range(4):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % 4]
        if not ((x1 == x2) != (y1 == y2)):
            return False
    return True


def rings_in_mask(rings: list[list[tuple[float, float]]], px: np.ndarray, py: np.ndarray) -> np.ndarray:
    """Bit ``k`` set when the point lies in ring ``k`` (even-odd rule or on an
    edge), vectorised over points and edges with cross products."""
    out = np.zeros(len(px), dtype=np.int64)
    for k, ring in enumerate(rings):
        r = np.asarray(ring, dtype=float)
        x1, y1 = r[:, 0], r[:, 1]
        x2, y2 = np.roll(x1, -1), np.roll(y1, -1)
        with np.errstate(invalid="ignore"):
            near = (px >= x1.min()) & (px <= x1.max()) & (py >= y1.min()) & (py <= y1.max())
        idx = np.flatnonzero(near)
        if len(idx) == 0:
            continue
        qx, qy = px[idx, None], py[idx, None]
        cross = (x2 - x1) * (qy - y1) - (y2 - y1) * (qx - x1)
        on = ((cross == 0) & (qx >= np.minimum(x1, x2)) & (qx <= np.maximum(x1, x2))
              & (qy >= np.minimum(y1, y2)) & (qy <= np.maximum(y1, y2)))
        crossing = ((y1 > qy) != (y2 > qy)) & (cross != 0) & ((cross > 0) == (y2 > y1))
        inside = on.any(axis=1) | (crossing.sum(axis=1) % 2 == 1)
        out[idx[inside]] |= np.int64(1) << np.int64(k)
    return out


def sets_within(rings: list[tuple[str, list[tuple[float, float]]]]):
    """A function of coordinates: the sets of sorted, distinct names of rings that occur, and which one holds for each point."""
    boxes = [(k, min(x), max(x), min(y), max(y)) for k, (_, ring) in enumerate(rings) if is_axis_rectangle(ring)
             for x, y in [zip(*ring)]]
    others = [k for k, (_, ring) in enumerate(rings) if not is_axis_rectangle(ring)]

    def sets(px: np.ndarray, py: np.ndarray) -> tuple[list[list[str]], np.ndarray]:
        hits = np.zeros((len(px), len(rings)), dtype=bool)
        for k, x0, x1, y0, y1 in boxes:
            hits[:, k] = (px >= x0) & (px <= x1) & (py >= y0) & (py <= y1)
        for at in range(0, len(others), MASK_BITS):
            chunk = others[at:at + MASK_BITS]
            mask = rings_in_mask([rings[k][1] for k in chunk], px, py)
            for bit, k in enumerate(chunk):
                hits[:, k] = (mask >> bit) & 1
        # Few sets of zones overlap, so each is spelled out once.
        packed = np.ascontiguousarray(np.packbits(hits, axis=1))
        _, first, which = np.unique(packed.view(f"V{packed.shape[1]}").ravel(), return_index=True, return_inverse=True)
        return [sorted({rings[k][0] for k in np.flatnonzero(hits[i])}) for i in first], which
    return sets


def as_floats(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(values.cast(pa.float64()).fill_null(np.nan))


def _names_within(rings: list[tuple[str, list[tuple[float, float]]]]):
    """The sorted, distinct names of the rings around each point of an Arrow batch."""
    sets = sets_within(rings)

    @F.arrow_udf("array<string>")
    def names(x: pa.Array, y: pa.Array) -> pa.Array:
        found, which = sets(as_floats(x), as_floats(y))
        return pa.array(found, pa.list_(pa.string())).take(pa.array(which))
    return names


def _tag_broadcast(points: DataFrame, rows: list[tuple[str, list[tuple[float, float]]]]) -> DataFrame:
    """Tag with the catalogue shipped with the tasks; its size has been checked.

    One vectorised function tests whole Arrow batches, so only two coordinates
    per row cross into Python and one list of names comes back.
    """
    return points.withColumn("_locs", _names_within(rows)("x", "y") if rows else _empty_strings())


def _tag_grid(points: DataFrame, shapes: DataFrame, keys: list[str], cell: float) -> DataFrame:
    cells = shapes.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("xmin") / cell), F.floor(F.col("xmax") / cell))).alias("cx"))
    cells = cells.select("*", F.explode(F.sequence(F.floor(F.col("ymin") / cell),
                                                   F.floor(F.col("ymax") / cell))).alias("cy"))
    pts = points.select(*keys, "x", "y",
                        F.floor(F.col("x") / cell).alias("cx"), F.floor(F.col("y") / cell).alias("cy"))
    z = cells.alias("z")
    p = pts.alias("p")
    hit = p.join(z, ["cx", "cy"]).filter(
        in_bbox(F.struct("z.xmin", "z.xmax", "z.ymin", "z.ymax"), F.col("p.x"), F.col("p.y"))
        & in_ring(F.col("z.edges"), F.col("p.x"), F.col("p.y")))
    found = hit.groupBy(*[F.col(f"p.{k}").alias(k) for k in keys]).agg(
        F.array_sort(F.collect_set("z.name")).alias("_locs"))
    return points.join(found, keys, "left").withColumn(
        "_locs", F.coalesce("_locs", _empty_strings()))


def tag_zones(points: DataFrame, zones: DataFrame, keys: tuple[str, ...] = ("t", "f_id"),
              air_speed: int = AIR_SPEED, force_grid: bool = False,
              cell: float = GRID_CELL) -> DataFrame:
    """Add ``locs``: sorted, distinct names of rings containing each point,
    plus ``air`` when ``gs >= air_speed``.  A point in no zone gets ``[]``."""
    rings = None if force_grid else small_catalogue(zones)
    if rings is not None:
        tagged = _tag_broadcast(points, rings)
    else:
        tagged = _tag_grid(points, zone_shapes(zones), list(keys), cell)
    return tagged.withColumn("locs", with_air(F.col("_locs"), F.col("gs"), air_speed)).drop("_locs")
