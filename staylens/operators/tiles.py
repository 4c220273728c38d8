"""Listing counts and prices per tile of a web map, at every zoom level.

Listings are counted once, in the tiles of the finest level. A tile's number there,
shifted right by one bit per level, is that of the tile around it, so all coarser levels are
sums over tiles rather than over listings.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import price_value
from staylens.functions.geo import DEG_TO_RAD

# Web maps are square; they end at this latitude on both sides.
MAX_LATITUDE = 85.05


def tile_of(latitude: str, longitude: str, zoom: int) -> tuple[Column, Column]:
    """Column and row of the Web Mercator tile that holds a position."""
    angle = F.col(latitude) * DEG_TO_RAD
    across = (F.col(longitude) + 180) / 360
    down = (1 - F.ln(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2
    return F.floor(across * 2 ** zoom).cast("int"), F.floor(down * 2 ** zoom).cast("int")


def map_tiles(listings: DataFrame, max_zoom: int = 16) -> DataFrame:
    """``(zoom, x, y, listing_count, avg_price)`` of every tile with a listing, from zoom 0 to ``max_zoom``.

    Listings without a position, or with one off the map, are left out. ``avg_price`` is the mean of
    the prices that are numbers, null if a tile has none.
    """
    placed = listings.where(F.col("longitude").between(-180, 180) & (F.col("longitude") < 180)
                            & F.col("latitude").between(-MAX_LATITUDE, MAX_LATITUDE))
    x, y = tile_of("latitude", "longitude", max_zoom)
    price = price_value("price")
    finest = placed.groupBy(x.alias("fx"), y.alias("fy")).agg(
        F.count("*").alias("listings"), F.count(price).alias("priced"), F.sum(price).alias("prices"))
    levels = finest.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"))
    shifted = [F.expr(f"shiftright({c}, {max_zoom} - zoom)").alias(name) for c, name in (("fx", "x"), ("fy", "y"))]
    return levels.groupBy("zoom", *shifted).agg(
        F.sum("listings").alias("listing_count"),
        F.try_divide(F.sum("prices").cast("double"), F.sum("priced")).alias("avg_price"))
