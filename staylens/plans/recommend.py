"""Alternative-listing jobs: the anchor lookup, its building blocks and the
ranked recommendations, for one anchor or for every listing at once.

The example parameters are those of the sample data: an anchor listing, a
date inside the calendar, a 20% price margin, a 3 km radius and ten results.
The ``*_SQL`` constants state the same results by brute force for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import recommend
from staylens.plans.market import PRICE_SQL
from staylens.sources import RentalTables

EXAMPLE_LISTING_ID = 1000000007
EXAMPLE_DATE = "2024-01-15"
EXAMPLE_PCT_HIGHER = 20
EXAMPLE_KM = 3.0
EXAMPLE_K = 10


def anchor_listing(spark: SparkSession, data_dir: str,
                   listing_id: int = EXAMPLE_LISTING_ID) -> DataFrame:
    """Look up one listing by id, all columns unchanged."""
    return recommend.listing_by_id(RentalTables(spark, data_dir).listings, listing_id)


def comparable_listings(spark: SparkSession, data_dir: str, listing_id: int = EXAMPLE_LISTING_ID,
                        pct_higher: float = EXAMPLE_PCT_HIGHER) -> DataFrame:
    """Other listings of the anchor's room type priced at most a percent above it."""
    return recommend.comparable_listings(RentalTables(spark, data_dir).listings, listing_id,
                                         pct_higher)


def listings_within_radius(spark: SparkSession, data_dir: str, listing_id: int = EXAMPLE_LISTING_ID,
                           km: float = EXAMPLE_KM) -> DataFrame:
    """Listings within a great-circle radius of an anchor listing."""
    return recommend.listings_within_radius(RentalTables(spark, data_dir).listings, listing_id, km)


def amenity_overlap(spark: SparkSession, data_dir: str,
                    listing_id: int = EXAMPLE_LISTING_ID) -> DataFrame:
    """Number of amenities each listing shares with an anchor listing."""
    return recommend.amenity_overlap(RentalTables(spark, data_dir).listings, listing_id)


def alternative_listings(spark: SparkSession, data_dir: str, listing_id: int = EXAMPLE_LISTING_ID,
                         date: str | dt.date = EXAMPLE_DATE, pct_higher: float = EXAMPLE_PCT_HIGHER,
                         km: float = EXAMPLE_KM, k: int = EXAMPLE_K) -> DataFrame:
    """Nearby, similarly priced, available listings ranked by shared amenities."""
    t = RentalTables(spark, data_dir)
    return recommend.alternative_listings(t.listings, t.calendar, listing_id, date, pct_higher,
                                          km, k)


def alternative_listings_all_anchors(spark: SparkSession, data_dir: str,
                                     date: str | dt.date = EXAMPLE_DATE,
                                     pct_higher: float = EXAMPLE_PCT_HIGHER,
                                     km: float = EXAMPLE_KM, k: int = EXAMPLE_K) -> DataFrame:
    """The best available alternatives for every listing on one date."""
    t = RentalTables(spark, data_dir)
    return recommend.alternatives_for_all(t.listings, t.calendar, date, pct_higher, km, k)


def parsed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric nightly price of every listing."""
    from staylens.functions import price_value
    return RentalTables(spark, data_dir).listings.select("id", price_value("price").alias("price"))


def amenity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amenity list of every listing as a sorted set of items."""
    from staylens.functions import amenity_set
    return RentalTables(spark, data_dir).listings.select(
        "id", amenity_set("amenities").alias("amenities"))


DEG = "0.017453292519943295::DOUBLE"
AMENITY_SET_SQL = """list_sort(list_distinct(list_filter(string_split(
  regexp_replace(coalesce({col}, ''), '[{{}}"]', '', 'g'), ','), lambda s: s <> '')))"""


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The distance formula of ``staylens.functions.haversine_km`` in SQL."""
    h1 = f"sin(({lat2} - {lat1}) * {DEG} / 2)"
    h2 = f"sin(({lon2} - {lon1}) * {DEG} / 2)"
    a = f"({h1} * {h1} + cos({lat1} * {DEG}) * cos({lat2} * {DEG}) * {h2} * {h2})"
    return f"2 * 6372.8 * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END))"


_PREPARED = f"""l AS (
  SELECT id, name, room_type, {PRICE_SQL} AS price, latitude, longitude,
    {AMENITY_SET_SQL.format(col='amenities')} AS am FROM listings),
a AS (SELECT * FROM l WHERE id = {EXAMPLE_LISTING_ID} LIMIT 1)"""

PARSED_PRICES_SQL = f"SELECT id, {PRICE_SQL} AS price FROM listings"
AMENITY_SETS_SQL = f"SELECT id, {AMENITY_SET_SQL.format(col='amenities')} AS amenities FROM listings"
ANCHOR_LISTING_SQL = f"SELECT * FROM listings WHERE id = {EXAMPLE_LISTING_ID}"

COMPARABLE_LISTINGS_SQL = f"""WITH {_PREPARED}
SELECT l.id, l.room_type, l.price FROM l, a
WHERE l.id <> a.id AND l.room_type = a.room_type
  AND l.price * 100 <= a.price * {100 + EXAMPLE_PCT_HIGHER}
"""

LISTINGS_WITHIN_RADIUS_SQL = f"""WITH {_PREPARED}
SELECT id, distance_km FROM (
  SELECT l.id, {haversine_sql('a.latitude', 'a.longitude', 'l.latitude', 'l.longitude')} AS distance_km
  FROM l, a) WHERE distance_km <= {EXAMPLE_KM}
"""

AMENITY_OVERLAP_SQL = f"""WITH {_PREPARED}
SELECT l.id, CAST(len(list_intersect(l.am, a.am)) AS INTEGER) AS common_amenities FROM l, a
"""

ALTERNATIVE_LISTINGS_SQL = f"""WITH {_PREPARED},
c AS (
  SELECT l.id, l.name, CAST(len(list_intersect(l.am, a.am)) AS INTEGER) AS common_amenities,
    {haversine_sql('a.latitude', 'a.longitude', 'l.latitude', 'l.longitude')} AS distance_km, l.price
  FROM l, a
  WHERE l.id <> a.id AND l.room_type = a.room_type
    AND l.price * 100 <= a.price * {100 + EXAMPLE_PCT_HIGHER})
SELECT c.* FROM c JOIN calendar cal ON cal.listing_id = c.id
WHERE distance_km <= {EXAMPLE_KM} AND cal.date = DATE '{EXAMPLE_DATE}' AND cal.available = 't'
ORDER BY common_amenities DESC, id LIMIT {EXAMPLE_K}
"""

ALTERNATIVE_LISTINGS_ALL_ANCHORS_SQL = f"""WITH {_PREPARED},
free AS (SELECT DISTINCT listing_id FROM calendar
         WHERE date = DATE '{EXAMPLE_DATE}' AND available = 't'),
pairs AS (
  SELECT a.id AS anchor_id, c.id, CAST(len(list_intersect(c.am, a.am)) AS INTEGER) AS common_amenities,
    {haversine_sql('a.latitude', 'a.longitude', 'c.latitude', 'c.longitude')} AS distance_km, c.price
  FROM l a JOIN l c ON a.room_type = c.room_type AND a.id <> c.id
  WHERE a.price IS NOT NULL AND a.latitude IS NOT NULL AND a.longitude IS NOT NULL
    AND c.price * 100 <= a.price * {100 + EXAMPLE_PCT_HIGHER}
    AND c.id IN (SELECT listing_id FROM free))
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY anchor_id ORDER BY common_amenities DESC, id)
    AS INTEGER) AS rank
  FROM pairs WHERE distance_km <= {EXAMPLE_KM}) WHERE rank <= {EXAMPLE_K}
"""
