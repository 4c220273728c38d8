"""Neighbourhood jobs: boundary parsing, point-in-polygon assignment and the
reports built on it.

The ``*_SQL`` constants state the same results by brute force (every listing
tested against every feature) for the test suite; the jobs themselves use the
grid-cell join in ``staylens.operators.spatial``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import spatial
from staylens.plans.market import PRICE_SQL
from staylens.plans.recommend import haversine_sql
from staylens.sources import RentalTables


def neighbourhood_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary features parsed into named, ordered polygon rows."""
    return spatial.neighbourhood_polygons(RentalTables(spark, data_dir).neighbourhoods)


def assigned_listings(spark: SparkSession, data_dir: str, first_ring_only: bool = False) -> DataFrame:
    """All listing columns plus the computed ``neighbourhood`` and ``feature_idx``."""
    t = RentalTables(spark, data_dir)
    return spatial.assign_neighbourhoods(t.listings, t.neighbourhoods,
                                         first_ring_only=first_ring_only)


def neighbourhood_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing with the first boundary feature that strictly contains it."""
    return assigned_listings(spark, data_dir).select(
        "id", "neighbourhood", "feature_idx", "city", "amenities")


def neighbourhood_assignment_first_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment using only each feature's first outer ring."""
    return assigned_listings(spark, data_dir, first_ring_only=True).select(
        "id", "neighbourhood", "feature_idx")


def neighbourhood_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled listings whose computed neighbourhood equals the label."""
    labels = RentalTables(spark, data_dir).neighbourhood_labels
    return spatial.agreement(assigned_listings(spark, data_dir), labels)


def membership_assignment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the supplied listing-to-neighbourhood map agrees with the computed one."""
    mapping = RentalTables(spark, data_dir).listing_neighbourhoods
    return spatial.agreement(assigned_listings(spark, data_dir), mapping)


def neighbourhood_amenities_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted union of amenities per assigned neighbourhood (null group included)."""
    return spatial.amenities_by_neighbourhood(assigned_listings(spark, data_dir))


def neighbourhood_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing count, mean price and review rate per assigned neighbourhood."""
    return spatial.market_by_neighbourhood(assigned_listings(spark, data_dir))


def neighbourhood_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold and free nights and occupancy per computed neighbourhood and month."""
    t = RentalTables(spark, data_dir)
    return spatial.occupancy_by_neighbourhood(assigned_listings(spark, data_dir), t.calendar)


def neighbourhood_label_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each positioned listing's neighbourhood predicted from its nearest labelled listing."""
    from staylens.operators.nearest import nearest_label
    t = RentalTables(spark, data_dir)
    return nearest_label(t.listings, t.neighbourhood_labels)


# Brute-force statement of the assignment: parse every feature, build its
# edges, and keep the lowest feature index whose edges hold the point.
_FEATURE_EDGES_SQL = """
parsed AS (
  SELECT feature_idx, neighbourhood,
    CASE json_extract_string(geometry, '$.type')
      WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
      WHEN 'Polygon' THEN [TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
    END AS polygons
  FROM neighbourhoods
), rings AS (
  SELECT feature_idx, neighbourhood, {rings} AS rings FROM parsed WHERE polygons IS NOT NULL
), edges AS (
  SELECT feature_idx, neighbourhood, flatten(list_transform(rings, lambda r:
    list_transform(range(len(r)), lambda i: {{'x1': r[i + 1][1], 'y1': r[i + 1][2],
      'x2': r[(i + 1) % len(r) + 1][1], 'y2': r[(i + 1) % len(r) + 1][2]}}))) AS edges
  FROM rings
), hits AS (
  SELECT l.id, min(e.feature_idx) AS feature_idx FROM listings l, edges e
  WHERE NOT coalesce(list_bool_or(list_transform(e.edges, lambda d:
      (d.x2 - d.x1) * (l.latitude - d.y1) - (d.y2 - d.y1) * (l.longitude - d.x1) = 0
      AND l.longitude BETWEEN least(d.x1, d.x2) AND greatest(d.x1, d.x2)
      AND l.latitude BETWEEN least(d.y1, d.y2) AND greatest(d.y1, d.y2))), false)
    AND len(list_filter(e.edges, lambda d: ((d.y1 > l.latitude) != (d.y2 > l.latitude))
      AND (((d.x2 - d.x1) * (l.latitude - d.y1) - (d.y2 - d.y1) * (l.longitude - d.x1) > 0)
           = (d.y2 > d.y1)))) % 2 = 1
  GROUP BY l.id
), assigned AS (
  SELECT l.*, e.neighbourhood AS assigned, h.feature_idx
  FROM listings l LEFT JOIN hits h ON l.id = h.id LEFT JOIN edges e ON e.feature_idx = h.feature_idx
)"""

ASSIGNED_SQL = _FEATURE_EDGES_SQL.format(rings="flatten(polygons)")
FIRST_RING_ASSIGNED_SQL = _FEATURE_EDGES_SQL.format(rings="[polygons[1][1]]")

NEIGHBOURHOOD_ASSIGNMENT_SQL = f"""WITH {ASSIGNED_SQL}
SELECT id, assigned AS neighbourhood, feature_idx, city, amenities FROM assigned
"""

NEIGHBOURHOOD_ASSIGNMENT_FIRST_RING_SQL = f"""WITH {FIRST_RING_ASSIGNED_SQL}
SELECT id, assigned AS neighbourhood, feature_idx FROM assigned
"""

NEIGHBOURHOOD_LABEL_AGREEMENT_SQL = f"""WITH {ASSIGNED_SQL}
SELECT count(*) AS total, count(*) FILTER (WHERE a.assigned = b.neighbourhood) AS matched,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE a.assigned = b.neighbourhood))::DOUBLE
    / count(*) END AS match_ratio
FROM assigned a JOIN neighbourhood_labels b ON a.id = b.id
"""

MEMBERSHIP_ASSIGNMENT_AGREEMENT_SQL = NEIGHBOURHOOD_LABEL_AGREEMENT_SQL.replace(
    "neighbourhood_labels", "listing_neighbourhoods")

NEIGHBOURHOOD_AMENITIES_EXPORT_SQL = f"""WITH {ASSIGNED_SQL}, items AS (
  SELECT assigned, unnest(list_filter(string_split(
    regexp_replace(coalesce(amenities, ''), '[{{}}"]', '', 'g'), ','), lambda s: s <> '')) AS item
  FROM assigned)
SELECT a.assigned AS neighbourhood,
  coalesce(list_sort(list_distinct(list(i.item))), []) AS amenities
FROM (SELECT DISTINCT assigned FROM assigned) a
LEFT JOIN items i ON a.assigned IS NOT DISTINCT FROM i.assigned
GROUP BY a.assigned
"""

NEIGHBOURHOOD_MARKET_REPORT_SQL = f"""WITH {ASSIGNED_SQL}
SELECT assigned AS neighbourhood, count(*) AS listing_count,
  sum({PRICE_SQL})::DOUBLE / count({PRICE_SQL}) AS avg_price,
  avg(reviews_per_month) AS avg_reviews_per_month
FROM assigned GROUP BY assigned
"""

NEIGHBOURHOOD_POLYGONS_SQL = """
SELECT feature_idx, neighbourhood, neighbourhood_group,
  CASE WHEN polygons IS NOT NULL THEN json_extract_string(geometry, '$.type') END AS geometry_type,
  polygons
FROM (SELECT *, CASE json_extract_string(geometry, '$.type')
      WHEN 'MultiPolygon' THEN TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
      WHEN 'Polygon' THEN [TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
    END AS polygons FROM neighbourhoods)
"""


NEIGHBOURHOOD_LABEL_KNN_SQL = f"""
WITH pos AS (SELECT id, latitude, longitude FROM listings
             WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
t AS (SELECT p.id AS tid, min(b.neighbourhood) AS label, any_value(p.latitude) AS tlat,
        any_value(p.longitude) AS tlon
      FROM neighbourhood_labels b JOIN pos p ON b.id = p.id
      WHERE b.neighbourhood IS NOT NULL GROUP BY p.id),
d AS (SELECT q.id, t.tid, t.label,
        {haversine_sql('q.latitude', 'q.longitude', 't.tlat', 't.tlon')} AS dist
      FROM pos q JOIN t ON q.id <> t.tid),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dist, tid) AS rn
                        FROM d) WHERE rn = 1)
SELECT pos.id, best.label AS predicted_neighbourhood, best.tid AS nearest_id, best.dist AS distance_km
FROM pos LEFT JOIN best ON pos.id = best.id
"""

NEIGHBOURHOOD_OCCUPANCY_SQL = f"""WITH {ASSIGNED_SQL},
nights AS (
  SELECT listing_id, date, bool_or(available = 'f') AS sold, bool_or(available = 't') AS free
  FROM calendar GROUP BY listing_id, date)
SELECT a.assigned AS neighbourhood, CAST(date_trunc('month', n.date) AS DATE) AS month,
  count(*) FILTER (WHERE n.sold) AS sold_nights,
  count(*) FILTER (WHERE n.free AND NOT coalesce(n.sold, false)) AS free_nights,
  CASE WHEN count(*) FILTER (WHERE n.sold OR (n.free AND NOT coalesce(n.sold, false))) > 0 THEN
    (count(*) FILTER (WHERE n.sold))::DOUBLE
    / count(*) FILTER (WHERE n.sold OR (n.free AND NOT coalesce(n.sold, false))) END AS occupancy
FROM nights n JOIN assigned a ON n.listing_id = a.id
GROUP BY a.assigned, CAST(date_trunc('month', n.date) AS DATE)
"""
