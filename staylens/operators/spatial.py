"""Neighbourhood assignment by point in polygon, and reports built on it.

The spatial join is an equi-join on a grid cell. Each boundary feature is
cut into the grid cells its parts' bounding boxes touch; per cell it keeps
only the edges that can matter to a point in that cell, and the features of
a cell are gathered into one array ordered by ``feature_idx``. Every listing
computes its cell and left-joins that array on the cell key, so the join
yields exactly one row per listing and the first feature whose edges hold
the point (even-odd rule, boundary outside) is its neighbourhood.

Grids come in a few levels, each ``LEVEL_FACTOR`` times coarser than the
last. A feature is stored at the finest level where its bounding box spans
at most ``MAX_CELLS_PER_AXIS`` cells each way, so a very large boundary does
not turn into a very large number of cells. A listing probes every level
with one equi-join each and tests the union of the candidates; adaptive
execution drops the joins of levels that hold no feature.

The cell table grows with the boundaries, never with the listings. Spark's
adaptive execution broadcasts it when its measured size is under the
broadcast threshold and otherwise runs a shuffle join whose skewed
partitions (a dense city centre cell) it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import amenity_set, price_value
from staylens.functions.polygon import (
    feature_edges,
    first_ring_edges,
    parse_geometry,
    strictly_inside,
)
from staylens.operators.market import mean

# Side of the finest grid cells, in degrees; coarser levels multiply it.
DEFAULT_CELL_DEG = 0.01
LEVEL_FACTOR = 16
GRID_LEVELS = 3
MAX_CELLS_PER_AXIS = 16


def level_sizes(cell: float = DEFAULT_CELL_DEG, levels: int = GRID_LEVELS) -> list[float]:
    """Cell side of each grid level, finest first."""
    return [cell * LEVEL_FACTOR ** i for i in range(levels)]


def neighbourhood_polygons(features: DataFrame) -> DataFrame:
    """Parse boundary features into ``(feature_idx, neighbourhood, neighbourhood_group,
    geometry_type, polygons)``; unparseable geometry gives nulls."""
    # A generator keeps its result, so the text is parsed once however often it is used.
    return features.select("feature_idx", "neighbourhood", "neighbourhood_group",
                           F.inline(F.array(parse_geometry("geometry"))))


def _bbox(points: Column) -> Column:
    xs = F.transform(points, lambda p: p[0])
    ys = F.transform(points, lambda p: p[1])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_max(xs).alias("xmax"),
                    F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax"))


def _cells_of_boxes(boxes: Column, size: Column) -> Column:
    """Distinct ``struct<cx, cy>`` cells of side ``size`` touched by any of the boxes."""
    def cells(b: Column) -> Column:
        xs = F.sequence(F.floor(b["xmin"] / size), F.floor(b["xmax"] / size))
        ys = F.sequence(F.floor(b["ymin"] / size), F.floor(b["ymax"] / size))
        return F.flatten(F.transform(xs, lambda cx: F.transform(
            ys, lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))
    valid = F.filter(boxes, lambda b: b["xmin"].isNotNull() & b["ymin"].isNotNull())
    return F.array_distinct(F.flatten(F.transform(valid, cells)))


def _level(boxes: Column, sizes: list[float]) -> Column:
    """The finest level whose cells cover the boxes' extent in few enough cells."""
    span = F.greatest(F.array_max(F.transform(boxes, lambda b: b["xmax"])) -
                      F.array_min(F.transform(boxes, lambda b: b["xmin"])),
                      F.array_max(F.transform(boxes, lambda b: b["ymax"])) -
                      F.array_min(F.transform(boxes, lambda b: b["ymin"])))
    level = F.lit(len(sizes) - 1)
    for i in reversed(range(len(sizes) - 1)):
        level = F.when(span <= sizes[i] * MAX_CELLS_PER_AXIS, F.lit(i)).otherwise(level)
    return level


def _features(polygons: DataFrame, cell: float, first_ring_only: bool,
              levels: int) -> DataFrame:
    """``(feature_idx, neighbourhood, edges, boxes, level)`` per parseable feature."""
    parsed = polygons.where(F.col("polygons").isNotNull())
    if first_ring_only:
        ring = F.get(F.get(F.col("polygons"), 0), 0)
        feats = parsed.select("feature_idx", "neighbourhood",
                              first_ring_edges("polygons").alias("edges"),
                              F.array(_bbox(ring)).alias("boxes"))
    else:
        feats = parsed.select("feature_idx", "neighbourhood",
                              feature_edges("polygons").alias("edges"),
                              F.transform("polygons", lambda part: _bbox(F.flatten(part)))
                              .alias("boxes"))
    return feats.withColumn("level", _level(F.col("boxes"), level_sizes(cell, levels)))


def boundary_cells(polygons: DataFrame, cell: float = DEFAULT_CELL_DEG,
                   first_ring_only: bool = False, levels: int = GRID_LEVELS) -> DataFrame:
    """Grid cells with the boundary features that may contain their points.

    Returns ``(level, cx, cy, cell_level, features)`` where ``features`` is an array of
    ``struct<feature_idx, neighbourhood, edges>`` sorted by ``feature_idx``.
    A cell keeps only edges that reach its horizontal band (widened by one
    cell each side against rounding) and lie partly at or right of its left
    side: a ray from a point in the cell towards +x can cross no other edge,
    and a point in the cell can lie on no other edge, so the test stays exact.
    With ``first_ring_only`` each feature is just the outer ring of its first
    part, as the original geometry reading had it.
    """
    sizes = level_sizes(cell, levels)
    feats = _features(polygons, cell, first_ring_only, levels)
    size = F.get(F.array(*[F.lit(v) for v in sizes]), F.col("level"))
    per_cell = feats.select("feature_idx", "neighbourhood", "edges", "level",
                            size.alias("size"),
                            F.explode(_cells_of_boxes(F.col("boxes"), size)).alias("c"))
    cx, cy, side = F.col("c.cx"), F.col("c.cy"), F.col("size")
    band_lo, band_hi, left = (cy - 1) * side, (cy + 2) * side, (cx - 1) * side
    local = F.filter("edges", lambda e: (F.greatest(e["y1"], e["y2"]) >= band_lo)
                     & (F.least(e["y1"], e["y2"]) <= band_hi)
                     & (F.greatest(e["x1"], e["x2"]) >= left))
    trimmed = (per_cell.select("level", cx.alias("cx"), cy.alias("cy"), "feature_idx",
                               "neighbourhood", local.alias("edges"))
               .where(F.size("edges") > 0))
    # The level is both part of the key and an aggregate output: callers pick
    # a level by the output column, which Spark cannot push below the
    # aggregation, so every level's join reuses one shuffle of the cells.
    return trimmed.groupBy("level", "cx", "cy").agg(
        F.max("level").alias("cell_level"),
        F.array_sort(F.collect_list(F.struct("feature_idx", "neighbourhood", "edges")))
        .alias("features"))


def assign_points(points: DataFrame, cells: DataFrame, x: str = "longitude",
                  y: str = "latitude", cell: float = DEFAULT_CELL_DEG,
                  levels: int = GRID_LEVELS, probe: list[int] | None = None) -> DataFrame:
    """Add ``neighbourhood`` and ``feature_idx`` of the first feature containing (x, y).

    One output row per input row: each probed level (all by default) is a
    left join on that level's unique cell key. Both are null for a null
    coordinate or a point in no feature.
    """
    joined = points
    found = []
    sizes = level_sizes(cell, levels)
    probed = list(range(levels)) if probe is None else list(probe)
    for i in probed:
        size = sizes[i]
        keys = [f"_cx{i}", f"_cy{i}"]
        joined = joined.withColumns({keys[0]: F.floor(F.col(x) / size),
                                     keys[1]: F.floor(F.col(y) / size)})
        level_cells = cells.where(F.col("cell_level") == i).select(
            F.col("cx").alias(keys[0]), F.col("cy").alias(keys[1]),
            F.col("features").alias(f"_f{i}"))
        joined = joined.join(level_cells, keys, "left").drop(*keys)
        found.append(F.col(f"_f{i}"))
    if not found:
        return points.withColumns({"neighbourhood": F.lit(None).cast("string"),
                                   "feature_idx": F.lit(None).cast("int")})
    candidates = F.array_sort(F.flatten(F.array_compact(F.array(*found))))
    px, py = F.col(x), F.col(y)
    hit = F.get(F.filter(candidates, lambda f: strictly_inside(f["edges"], px, py)), 0)
    return (joined.withColumns({"neighbourhood": hit["neighbourhood"],
                                "feature_idx": hit["feature_idx"]})
            .drop(*[f"_f{i}" for i in probed]))


def assign_neighbourhoods(listings: DataFrame, features: DataFrame,
                          cell: float = DEFAULT_CELL_DEG,
                          first_ring_only: bool = False,
                          levels: int = GRID_LEVELS) -> DataFrame:
    """Listings with the ``neighbourhood`` and ``feature_idx`` that strictly contain them.

    ``features`` is the raw boundary table (``feature_idx``, ``neighbourhood``,
    GeoJSON ``geometry`` text). Polygon and MultiPolygon geometries, holes and
    several parts are handled by the even-odd rule over all rings; on overlap
    the lowest ``feature_idx`` wins.
    """
    listings = listings.drop("neighbourhood", "feature_idx")
    cells = boundary_cells(neighbourhood_polygons(features), cell, first_ring_only, levels)
    return assign_points(listings, cells, "longitude", "latitude", cell, levels)


def agreement(assigned: DataFrame, reference: DataFrame) -> DataFrame:
    """``(total, matched, match_ratio)`` of assigned names against a reference map.

    Inner join on ``id``; repeated rows on either side multiply. A row
    matches when both names are non-null and exactly equal; the ratio is a
    fraction, null when nothing joins.
    """
    a = assigned.select("id", F.col("neighbourhood").alias("_assigned"))
    r = reference.select("id", F.col("neighbourhood").alias("_label"))
    counts = a.join(r, "id").agg(F.count("*").alias("total"),
                                 F.count_if(F.col("_assigned") == F.col("_label")).alias("matched"))
    return counts.withColumn("match_ratio",
                             F.try_divide(F.col("matched").cast("double"), F.col("total")))


label_agreement = agreement


def amenities_by_neighbourhood(assigned: DataFrame) -> DataFrame:
    """``(neighbourhood, amenities)``: sorted union of amenity sets per assigned name.

    Unassigned listings form the null group. Items are made distinct per
    (name, item) before they are gathered, so each name's array holds each
    amenity once however many listings offer it.
    """
    items = assigned.select("neighbourhood",
                            F.explode_outer(amenity_set("amenities")).alias("item"))
    distinct_items = items.distinct()
    return (distinct_items.groupBy("neighbourhood")
            .agg(F.array_sort(F.collect_list("item")).alias("amenities")))


def market_by_neighbourhood(assigned: DataFrame) -> DataFrame:
    """Listing count, mean price and mean review rate per assigned name."""
    return assigned.groupBy("neighbourhood").agg(
        F.count("*").alias("listing_count"),
        mean(price_value("price")).alias("avg_price"),
        F.avg("reviews_per_month").alias("avg_reviews_per_month"))


def occupancy_by_neighbourhood(assigned: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(neighbourhood, month, sold_nights, free_nights, occupancy)`` per assigned name.

    A night is a distinct (listing, date): sold when any row is ``f``, free
    when a ``t`` row and no ``f`` row. Nights are settled per listing first
    (one shuffle by listing), then summed per name and month; unassigned
    listings form the null group and calendar rows of unknown listings drop.
    """
    nights = (calendar.groupBy("listing_id", "date")
              .agg(F.max((F.col("available") == "f").cast("int")).alias("sold"),
                   F.max((F.col("available") == "t").cast("int")).alias("free"))
              .groupBy("listing_id", F.trunc("date", "month").alias("month"))
              .agg(F.count_if(F.col("sold") == 1).alias("sold_nights"),
                   F.count_if((F.col("free") == 1) & (F.coalesce("sold", F.lit(0)) == 0))
                   .alias("free_nights")))
    names = assigned.select(F.col("id").alias("listing_id"), "neighbourhood")
    per_name = (nights.join(names, "listing_id")
                .groupBy("neighbourhood", "month")
                .agg(F.sum("sold_nights").alias("sold_nights"),
                     F.sum("free_nights").alias("free_nights")))
    return per_name.withColumn("occupancy", F.try_divide(
        F.col("sold_nights").cast("double"), F.col("sold_nights") + F.col("free_nights")))
