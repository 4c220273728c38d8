"""Great-circle distance and a grid on the unit sphere for distance joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6372.8

# Degrees to radians, the factor java.lang.Math.toRadians multiplies by.
DEG_TO_RAD = 0.017453292519943295


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                 lon2: Column | str) -> Column:
    """Great-circle distance in km by the haversine formula.

    ``2R asin(sqrt(a))`` with ``a = sin²(Δlat/2) + cos(lat1) cos(lat2) sin²(Δlon/2)``
    in radians. ``a`` is capped at 1, since rounding can push it just above
    and ``asin`` would give NaN. The cap is a ``when`` so that a null
    coordinate gives a null distance. Symmetric, and correct across
    longitude 180 because ``sin²`` has period π.
    """
    la1, lo1, la2, lo2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    half_dlat = F.sin((la2 - la1) * DEG_TO_RAD / 2)
    half_dlon = F.sin((lo2 - lo1) * DEG_TO_RAD / 2)
    a = (half_dlat * half_dlat
         + F.cos(la1 * DEG_TO_RAD) * F.cos(la2 * DEG_TO_RAD) * half_dlon * half_dlon)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def chord_side(km: float) -> float:
    """Side of grid cubes on the unit sphere for a join within ``km``.

    Two points at great-circle distance ``d`` are ``2 sin(d / 2R)`` apart in a
    straight line. Cubes slightly wider than that chord put every pair within
    ``km`` into the same or adjacent cubes, with no special case at the poles
    or at longitude 180.
    """
    half_angle = min(km / (2 * EARTH_RADIUS_KM), math.pi / 2)
    return 2 * math.sin(half_angle) * (1 + 1e-6) + 1e-12


def sphere_cell(lat: Column | str, lon: Column | str, side: float | Column) -> Column:
    """The grid cube ``struct<cx, cy, cz>`` holding a point on the unit sphere."""
    la, lo = _col(lat) * DEG_TO_RAD, _col(lon) * DEG_TO_RAD
    x, y, z = F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)
    return F.struct(F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"),
                    F.floor(z / side).alias("cz"))


def touched_cells(lat: Column | str, lon: Column | str, side: float, reach: float) -> Column:
    """The cubes of ``side`` that hold any point within the straight distance ``reach`` of a point.

    ``reach`` is at most half of ``side``. A point in the middle of its cube touches that one only.
    """
    la, lo = _col(lat) * DEG_TO_RAD, _col(lon) * DEG_TO_RAD

    def along(v: Column) -> Column:
        return F.array_distinct(F.array(F.floor((v - reach) / side), F.floor((v + reach) / side)))

    xs, ys, zs = along(F.cos(la) * F.cos(lo)), along(F.cos(la) * F.sin(lo)), along(F.sin(la))
    return F.flatten(F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: F.transform(
        zs, lambda z: F.struct(x.alias("cx"), y.alias("cy"), z.alias("cz")))))))


def neighbour_cells(cell: Column | str) -> Column:
    """The 27 cubes around and including ``cell``, as an array of the same struct."""
    c = _col(cell)
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return F.flatten(F.flatten(F.transform(steps, lambda dx: F.transform(
        steps, lambda dy: F.transform(steps, lambda dz: F.struct(
            (c["cx"] + dx).alias("cx"), (c["cy"] + dy).alias("cy"),
            (c["cz"] + dz).alias("cz")))))))
