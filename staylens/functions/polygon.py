"""GeoJSON polygon parsing and planar point-in-polygon tests as expressions.

Coordinates are treated as plane coordinates (degrees). A polygon feature is
a list of parts, each a list of closed rings, each a list of ``[x, y]``
points. The tests use the even-odd rule over every edge given: a point is
inside when a ray from it towards +x crosses an odd number of edges and it
lies on none of them, so boundary points are outside and ring direction does
not matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGONS_TYPE = "array<array<array<array<double>>>>"
EDGE_TYPE = "struct<x1: double, y1: double, x2: double, y2: double>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_geometry(geometry: Column | str) -> Column:
    """GeoJSON geometry text as ``struct<geometry_type, polygons>``.

    A ``Polygon`` becomes a single part, so both types share one nesting.
    Unparseable text, or a type other than Polygon and MultiPolygon, gives
    null in both fields.
    """
    g = F.from_json(_col(geometry), "type string, coordinates string")
    coords = g["coordinates"]
    multi = F.from_json(coords, POLYGONS_TYPE)
    single = F.from_json(F.concat(F.lit("["), coords, F.lit("]")), POLYGONS_TYPE)
    polygons = (F.when(g["type"] == "MultiPolygon", multi)
                .when(g["type"] == "Polygon", single))
    return F.struct(F.when(polygons.isNotNull(), g["type"]).alias("geometry_type"),
                    polygons.alias("polygons"))


def ring_edges(ring: Column) -> Column:
    """Edges of one ring from each point to the next, wrapping to the first.

    On a closed ring the wrap edge has zero length, which neither crosses a
    ray nor holds any point other than a vertex that is already on the ring.
    Points with a missing coordinate yield no edge.
    """
    n = F.size(ring)
    edges = F.transform(ring, lambda p, i: F.struct(
        p[0].alias("x1"), p[1].alias("y1"),
        F.get(ring, (i + 1) % n)[0].alias("x2"), F.get(ring, (i + 1) % n)[1].alias("y2")))
    return F.filter(edges, lambda e: e["x1"].isNotNull() & e["y1"].isNotNull()
                    & e["x2"].isNotNull() & e["y2"].isNotNull())


def rings_edges(rings: Column) -> Column:
    """All edges of an array of rings, in one flat array."""
    return F.flatten(F.transform(rings, ring_edges))


def feature_edges(polygons: Column | str) -> Column:
    """All edges of every ring of every part of a feature."""
    return rings_edges(F.flatten(_col(polygons)))


def first_ring_edges(polygons: Column | str) -> Column:
    """Edges of the outer ring of the first part only."""
    return ring_edges(F.get(F.get(_col(polygons), 0), 0))


def _cross(e: Column, x: Column, y: Column) -> Column:
    # Sign of the cross product of the edge with the vector to the point.
    return (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])


def on_edge(e: Column, x: Column, y: Column) -> Column:
    """The point lies on the closed edge segment."""
    return ((_cross(e, x, y) == 0)
            & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
            & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"])))


def crosses_ray(e: Column, x: Column, y: Column) -> Column:
    """The ray from the point towards +x crosses the edge (half-open in y)."""
    return (((e["y1"] > y) != (e["y2"] > y))
            & ((_cross(e, x, y) > 0) == (e["y2"] > e["y1"])))


def strictly_inside(edges: Column | str, x: Column | str, y: Column | str) -> Column:
    """Even-odd containment over ``edges``; points on an edge are outside."""
    es, px, py = _col(edges), _col(x), _col(y)
    return (~F.exists(es, lambda e: on_edge(e, px, py))
            & (F.size(F.filter(es, lambda e: crosses_ray(e, px, py))) % 2 == 1))
