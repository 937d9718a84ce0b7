"""Zone catalogue and airport drawing sources.

The catalogue arrives as JSON documents mapping a zone name to one ring or to
a list of rings.  Red zones (the stand areas) come from the closed polylines
of one layer of the airport drawing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apronflow.sources.tables import POINT

RING = T.ArrayType(POINT)


def _to_ring(coords):
    return F.transform(coords, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))


def load_zone_catalogue(zone_docs: DataFrame) -> DataFrame:
    """One row per ring: ``doc_name, name, ring_no, ring``.

    A value nested three deep is a list of rings; otherwise it is one ring
    (``ring_no`` 0).  Vertices keep file order; empty rings give no row.
    """
    entries = zone_docs.select(
        "doc_name",
        F.explode(F.from_json("body", T.MapType(T.StringType(), T.StringType()))).alias("name", "value"))
    many = F.col("value").rlike(r"^\s*\[\s*\[\s*\[")
    rings = F.when(many, F.from_json("value", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))) \
        .otherwise(F.array(F.from_json("value", T.ArrayType(T.ArrayType(T.DoubleType())))))
    out = entries.select("doc_name", "name", F.posexplode(rings).alias("ring_no", "coords"))
    return (out.filter(F.size("coords") > 0)
            .select("doc_name", "name", F.col("ring_no").cast("int"),
                    _to_ring(F.col("coords")).cast(RING).alias("ring")))


def _unique_entities(entities: DataFrame) -> DataFrame:
    """Rows equal in (layer, ordinal) are copies of one entity: keep one."""
    return entities.dropDuplicates(["layer", "ordinal"])


def polylines_to_zones(entities: DataFrame, layer: str = "STAND_AREAS",
                       prefix: str = "red_zone") -> DataFrame:
    """Closed polylines of one drawing layer become zones ``<prefix>_NN``.

    Entities of the layer with at least three points are numbered from 0 in
    ordinal order; vertices are rounded half-even to three decimals.
    """
    usable = (_unique_entities(entities)
              .filter((F.col("layer") == layer) & F.col("points").isNotNull()
                      & (F.size("points") >= 3)))
    k = F.row_number().over(Window.partitionBy("layer").orderBy("ordinal")) - 1
    ring = F.transform("points", lambda p: F.struct(F.bround(p["x"], 3).alias("x"),
                                                   F.bround(p["y"], 3).alias("y")))
    return usable.select(F.format_string("%s_%02d", F.lit(prefix), k).alias("name"),
                         ring.cast(RING).alias("ring"))


def polyline_segments(entities: DataFrame, closed: bool = False) -> DataFrame:
    """One row per pair of consecutive vertices of each drawing entity."""
    usable = _unique_entities(entities).filter(
        F.col("points").isNotNull() & (F.size("points") >= 2))
    n = F.size("points")
    n_seg = (n - 1) + (F.when(n >= 3, 1).otherwise(0) if closed else F.lit(0))
    segs = F.transform(F.sequence(F.lit(0), n_seg - 1), lambda i: F.struct(
        i.alias("seg_no"),
        F.get(F.col("points"), i)["x"].alias("x1"), F.get(F.col("points"), i)["y"].alias("y1"),
        F.get(F.col("points"), (i + 1) % n)["x"].alias("x2"),
        F.get(F.col("points"), (i + 1) % n)["y"].alias("y2")))
    return usable.select("layer", "ordinal", F.inline(segs)).select(
        "layer", "ordinal", F.col("seg_no").cast("int"), "x1", "y1", "x2", "y2")


def airport_zones(zone_docs: DataFrame, entities: DataFrame, layer: str = "STAND_AREAS",
                  prefix: str = "red_zone") -> DataFrame:
    """All zones used for tagging: catalogue rings plus drawn red zones."""
    catalogue = load_zone_catalogue(zone_docs).select("name", "ring")
    return catalogue.unionByName(polylines_to_zones(entities, layer, prefix))
