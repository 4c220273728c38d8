"""Alternative listings: nearby, similarly priced, available listings of the
same room type, ranked by the amenities they share with an anchor listing.

For one anchor, the anchor is cut to a single row (``limit(1)``) and
broadcast, so every other listing is compared with it in place, with no
shuffle of the listings. For every anchor at once, listings are placed in
cubes of a grid on the unit sphere, a few search radii wide; each anchor visits
the cubes within its reach and looks only at candidates of its room type there.
A crowded cube is dealt into blocks of bounded size. Two blocks are compared as
matrices, and only each anchor's best candidates leave the comparison, so the
pairs of a city are never held, sorted or sent anywhere.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import amenity_set, haversine_km, price_value
from staylens.functions.geo import DEG_TO_RAD, EARTH_RADIUS_KM, chord_side, sphere_cell, touched_cells
from staylens.operators.availability import available_on
from staylens.operators.people import top_per_group

# Cubes in which anchors and candidates meet are this many search radii wide.
COARSER = 4
# About so many anchors meet so many candidates at once; they are compared in strips of anchors.
BLOCK, STRIP = 4000, 250
# Amenities counted in one matrix product.
COLUMNS = 1024


def _factor(pct_higher: float) -> Column:
    """``100 + pct`` as an exact decimal literal."""
    return F.lit(decimal.Decimal(str(100 + pct_higher)))


def listing_by_id(listings: DataFrame, listing_id: int) -> DataFrame:
    """Every listings row whose id equals ``listing_id``, columns unchanged."""
    return listings.where(F.col("id") == F.lit(listing_id))


def _anchor(listings: DataFrame, listing_id: int) -> DataFrame:
    """The anchor's fields under ``a_`` names, at most one row (safe to broadcast)."""
    return F.broadcast(listing_by_id(listings, listing_id).limit(1).select(
        F.col("id").alias("a_id"), F.col("room_type").alias("a_room_type"),
        price_value("price").alias("a_price"), F.col("latitude").alias("a_lat"),
        F.col("longitude").alias("a_lon"), amenity_set("amenities").alias("a_amenities")))


def comparable_listings(listings: DataFrame, listing_id: int, pct_higher: float) -> DataFrame:
    """``(id, room_type, price)``: other listings of the anchor's room type priced at most
    ``pct_higher`` percent above it, compared exactly in decimals; no lower bound."""
    anchor = _anchor(listings, listing_id)
    price = price_value("price")
    joined = listings.join(anchor, F.col("room_type") == F.col("a_room_type"))
    return (joined.where((F.col("id") != F.col("a_id"))
                         & (price * 100 <= F.col("a_price") * _factor(pct_higher)))
            .select("id", "room_type", price.alias("price")))


def listings_within_radius(listings: DataFrame, listing_id: int, km: float) -> DataFrame:
    """``(id, distance_km)`` of positioned listings within ``km`` of the anchor, itself at 0."""
    anchor = _anchor(listings, listing_id)
    dist = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("latitude"), F.col("longitude"))
    return (listings.crossJoin(anchor).select("id", dist.alias("distance_km"))
            .where(F.col("distance_km") <= F.lit(float(km))))


def _common(keep_empty: bool = False) -> Column:
    """Number of amenities shared with the anchor; ``keep_empty`` takes an empty list for one empty item."""
    sides = amenity_set("amenities"), F.col("a_amenities")
    if keep_empty:
        sides = [F.when(F.size(s) == 0, F.array(F.lit(""))).otherwise(s) for s in sides]
    return F.size(F.array_intersect(*sides))


def amenity_overlap(listings: DataFrame, listing_id: int, keep_empty: bool = False) -> DataFrame:
    """``(id, common_amenities)`` for every listing, the anchor included, zero kept.

    With ``keep_empty`` two empty lists have one item in common, as under the
    original splitting rule.
    """
    anchor = _anchor(listings, listing_id)
    common = _common(keep_empty)
    return listings.crossJoin(anchor).select("id", common.alias("common_amenities"))


def alternative_listings(listings: DataFrame, calendar: DataFrame, listing_id: int,
                         date: str | dt.date, pct_higher: float, km: float,
                         k: int, keep_empty: bool = False) -> DataFrame:
    """``(id, name, common_amenities, distance_km, price)``: the ``k`` best alternatives.

    Candidates have the anchor's room type, a price at most ``pct_higher``
    percent above the anchor's, lie within ``km`` and have a free calendar row
    on ``date`` (each such row gives one result row). They rank by shared
    amenities, then id. Empty when the anchor is unknown or lacks a price or
    position.
    """
    anchor = _anchor(listings, listing_id)
    price = price_value("price")
    dist = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("latitude"), F.col("longitude"))
    common = _common(keep_empty)
    candidates = (listings.join(anchor, F.col("room_type") == F.col("a_room_type"))
                  .select("id", "name", common.alias("common_amenities"),
                          dist.alias("distance_km"), price.alias("price"),
                          "a_id", "a_price")
                  .where((F.col("id") != F.col("a_id"))
                         & (F.col("price") * 100 <= F.col("a_price") * _factor(pct_higher))
                         & (F.col("distance_km") <= F.lit(float(km)))))
    free = available_on(calendar, date).select("listing_id")
    return (candidates.join(free, F.col("id") == F.col("listing_id"))
            .select("id", "name", "common_amenities", "distance_km", "price")
            .orderBy(F.desc("common_amenities"), F.asc("id")).limit(k))


def _on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    la, lo = lat * DEG_TO_RAD, lon * DEG_TO_RAD
    return np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], axis=1)


def _haversine(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """``staylens.functions.haversine_km`` on arrays."""
    a = (np.sin((lat2 - lat1) * DEG_TO_RAD / 2) ** 2
         + np.cos(lat1 * DEG_TO_RAD) * np.cos(lat2 * DEG_TO_RAD) * np.sin((lon2 - lon1) * DEG_TO_RAD / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1)))


class _Amenities:
    """Which listing (``row``) has which amenity (``code``), in order of listings."""

    def __init__(self, lists: pa.ChunkedArray, known: pa.Array):
        lists = lists.combine_chunks()
        code = pc.index_in(lists.flatten(), known)
        shared = code.is_valid().to_numpy(zero_copy_only=False)
        self.row = pc.list_parent_indices(lists).to_numpy()[shared]
        self.code = code.drop_null().to_numpy()

    def matrix(self, start: int, end: int, column: int) -> np.ndarray:
        """One row per listing from ``start`` to ``end``, one column per amenity from ``column`` on."""
        part = slice(*np.searchsorted(self.row, [start, end]))
        row, code = self.row[part] - start, self.code[part] - column
        here = (code >= 0) & (code < COLUMNS)
        out = np.zeros((end - start, COLUMNS), np.float32)
        out[row[here], code[here]] = 1
        return out


def _best_of_block(km: float, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that finds each anchor's ``k`` best among the candidates of one block."""
    reach = chord_side(km)
    fields = ["id", "price", "latitude", "longitude"]

    def best(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        points = [_on_sphere(t["latitude"].to_numpy(), t["longitude"].to_numpy()) for t in (anchors, candidates)]
        # In order of the axis along which the candidates lie furthest apart, those within reach of a strip are a slice.
        axis = int(np.argmax(np.ptp(points[1], axis=0))) if len(points[1]) else 0
        order = [np.argsort(p[:, axis], kind="stable") for p in points]
        anchors, candidates = (t.take(o) for t, o in zip((anchors, candidates), order))
        a, c = (p[o] for p, o in zip(points, order))
        known = pc.unique(candidates["amenities"].combine_chunks().flatten())
        known = known.filter(pc.is_in(known, pc.unique(anchors["amenities"].combine_chunks().flatten())))
        has_a, has_c = (_Amenities(t["amenities"], known) for t in (anchors, candidates))
        id_a, id_c, most, cents = (t[f].to_numpy() for t, f in (
            (anchors, "id"), (candidates, "id"), (anchors, "most_cents"), (candidates, "cents")))
        where_a, where_c = ([t[f].to_numpy() for f in ("latitude", "longitude")] for t in (anchors, candidates))
        place = np.argsort(np.argsort(id_c, kind="stable"))

        def strips() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for start in range(0, len(a), STRIP):
                end = min(start + STRIP, len(a))
                low, high = np.searchsorted(c[:, axis], [a[start, axis] - reach, a[end - 1, axis] + reach])
                if low == high:
                    continue
                apart = sum((a[start:end, None, i] - c[None, low:high, i]) ** 2 for i in range(3))
                fits = ((apart <= reach ** 2) & (cents[low:high] <= most[start:end, None])
                        & (id_c[low:high] != id_a[start:end, None]))
                # Straight distances settle all but the pairs at the very edge of the radius.
                i, j = np.nonzero(fits & (apart > (reach * (1 - 1e-5)) ** 2 - 1e-15))
                fits[i, j] = _haversine(*(v[start + i] for v in where_a), *(v[low + j] for v in where_c)) <= km
                common = np.zeros(fits.shape, np.float32)
                for column in range(0, len(known), COLUMNS):
                    common += has_a.matrix(start, end, column) @ has_c.matrix(low, high, column).T
                # Many shared amenities first, then small ids.
                score = np.where(fits, common.astype(np.int64) * len(c) + (len(c) - 1 - place[low:high]), -1)
                top = np.argpartition(-score, min(k, high - low) - 1, axis=1)[:, :k]
                i, j = np.nonzero(np.take_along_axis(score, top, 1) >= 0)
                j = top[i, j]
                yield start + i, low + j, common[i, j].astype(np.int32)

        found = [np.concatenate(x) for x in zip(*strips())] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.int32)]
        one, other = anchors.take(found[0]), candidates.take(found[1])
        return pa.table({"anchor_id": one["id"], "a_lat": one["latitude"], "a_lon": one["longitude"],
                         **{f: other[f] for f in fields}, "common_amenities": pa.array(found[2])})

    return best


def alternatives_for_all(listings: DataFrame, calendar: DataFrame, date: str | dt.date,
                         pct_higher: float, km: float, k: int) -> DataFrame:
    """``(anchor_id, id, common_amenities, distance_km, price, rank)`` for every anchor.

    Every listing with a price and a position is an anchor. Candidates are
    other listings of the same room type, priced at most ``pct_higher``
    percent above the anchor, within ``km``, with at least one free row on
    ``date`` (each candidate once). The ``k`` best per anchor are kept by
    shared amenities, then id, ranked from 1.

    Each candidate sits in one cube, each anchor visits every cube within its
    reach. Blocks of anchors meet blocks of candidates of the same cube and room type.
    """
    reach = chord_side(km)
    side = reach * COARSER
    tile = ["room_type", "cell"]
    base = listings.select(
        F.col("id").cast("long").alias("id"), "room_type", price_value("price").alias("price"), F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"), amenity_set("amenities").alias("amenities")).where(
        F.col("price").isNotNull() & F.col("room_type").isNotNull() & F.col("id").isNotNull()
        & ~F.isnan(F.col("latitude") + F.col("longitude")))
    free = available_on(calendar, date).select(F.col("listing_id").alias("id"))
    candidates = (base.join(free, "id", "left_semi").withColumn("cents", (F.col("price") * 100).cast("long"))
                  .withColumn("cell", sphere_cell("latitude", "longitude", side)))
    anchors = (base.withColumn("most_cents", F.floor(F.col("price") * _factor(pct_higher)).cast("long")).drop("price")
               .withColumn("cell", F.explode(touched_cells("latitude", "longitude", side, reach))))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*tile).agg(F.ceil(F.count("*") / BLOCK).alias(name))

    tiles = blocks(anchors, "a_blocks").join(blocks(candidates, "c_blocks"), tile)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows with their own block, once for each block of the other side."""
        mine, theirs = f"{own}_block", f"{other}_block"
        return (rows.join(tiles, tile)
                # Aliases tell the two sides apart, since both come from the same listings.
                .select(*[F.col(c).alias(c) for c in rows.columns],
                        F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).alias(mine),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(theirs))
                .groupBy(*tile, "a_block", "c_block"))

    price = base.schema["price"].dataType.simpleString()
    best = dealt(anchors, "a", "c").cogroup(dealt(candidates, "c", "a")).applyInArrow(
        _best_of_block(km, k), f"anchor_id long, a_lat double, a_lon double, id long, price {price}, "
                               "latitude double, longitude double, common_amenities int")
    scored = best.select("anchor_id", "id", "common_amenities",
                         haversine_km("a_lat", "a_lon", "latitude", "longitude").alias("distance_km"), "price")
    return top_per_group(scored, ["anchor_id"], [F.desc("common_amenities"), F.asc("id")], k, rank="rank")
