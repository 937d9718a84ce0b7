"""Planar geometry as Spark column expressions.

Rings are ``array<struct<x double, y double>>``, implicitly closed.  The
point-in-ring test uses the even-odd rule with cross products (no division)
plus an explicit on-edge test, so boundary points count as inside and concave
or keyhole rings work.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_edges(ring: Column) -> Column:
    """``array<struct<x1, y1, x2, y2>>``: edge i joins vertex i to vertex i+1,
    the last vertex back to the first."""
    n = F.size(ring)
    return F.transform(ring, lambda p, i: F.struct(
        p["x"].alias("x1"), p["y"].alias("y1"),
        F.get(ring, (i + 1) % n)["x"].alias("x2"),
        F.get(ring, (i + 1) % n)["y"].alias("y2")))


def ring_bbox(ring: Column) -> list[Column]:
    xs = F.transform(ring, lambda p: p["x"])
    ys = F.transform(ring, lambda p: p["y"])
    return [F.array_min(xs).alias("xmin"), F.array_max(xs).alias("xmax"),
            F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax")]


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def on_edge(e: Column, px: Column, py: Column) -> Column:
    return ((_cross(e, px, py) == 0)
            & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))


def crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """The edge crosses the horizontal ray from the point towards +x."""
    straddles = (e["y1"] > py) != (e["y2"] > py)
    c = _cross(e, px, py)
    return straddles & (c != 0) & ((c > 0) == (e["y2"] > e["y1"]))


def in_ring(edges: Column, px: Column, py: Column) -> Column:
    """Inside by the even-odd rule, or on an edge."""
    n_cross = F.size(F.filter(edges, lambda e: crosses_ray(e, px, py)))
    return F.exists(edges, lambda e: on_edge(e, px, py)) | (n_cross % 2 == 1)


def in_bbox(z: Column, px: Column, py: Column) -> Column:
    return (px >= z["xmin"]) & (px <= z["xmax"]) & (py >= z["ymin"]) & (py <= z["ymax"])
