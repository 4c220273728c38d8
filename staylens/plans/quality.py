"""Data-quality and typed-reading jobs.

The typed readers bind every column by its header name and convert types
with ``try_cast``; they accept the stored tables and tab-separated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import quality
from staylens.sources import (
    CALENDAR_SCHEMA,
    LABEL_SCHEMA,
    LISTING_SCHEMA,
    MAP_SCHEMA,
    REVIEW_SCHEMA,
    RentalTables,
    write_table,
)
from staylens.plans.market import PRICE_SQL


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings read into typed columns bound by name."""
    return RentalTables(spark, data_dir).listings


def typed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The availability calendar read into typed columns."""
    return RentalTables(spark, data_dir).calendar


def typed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews read into typed columns."""
    return RentalTables(spark, data_dir).reviews


def typed_neighbourhood_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled listing-to-neighbourhood test set."""
    return RentalTables(spark, data_dir).neighbourhood_labels


def typed_listing_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-column listing-to-neighbourhood map, columns named by position."""
    return RentalTables(spark, data_dir).listing_neighbourhoods


def invalid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose price, position or amenity list cannot be used, with the reasons."""
    return quality.invalid_listings(RentalTables(spark, data_dir).listings)


def write_clean_and_quarantine(spark: SparkSession, data_dir: str, clean_path: str,
                               quarantine_path: str) -> None:
    """Write valid listings to ``clean_path`` and rejected ones, with reasons, to
    ``quarantine_path`` (both Parquet, replacing earlier output)."""
    clean, rejected = quality.split_valid(RentalTables(spark, data_dir).listings)
    write_table(clean, clean_path)
    write_table(rejected, quarantine_path)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids referenced by calendar, reviews, labels or the map but unknown to listings."""
    t = RentalTables(spark, data_dir)
    return quality.orphan_references(t.listings, {
        "calendar": t.calendar.select("listing_id"),
        "reviews": t.reviews.select("listing_id"),
        "neighbourhood_labels": t.neighbourhood_labels.select("id"),
        "listing_neighbourhoods": t.listing_neighbourhoods.select("id"),
    })


TYPED_LISTINGS_SQL = f"SELECT {', '.join(LISTING_SCHEMA)} FROM listings"
TYPED_CALENDAR_SQL = f"SELECT {', '.join(CALENDAR_SCHEMA)} FROM calendar"
TYPED_REVIEWS_SQL = f"SELECT {', '.join(REVIEW_SCHEMA)} FROM reviews"
TYPED_NEIGHBOURHOOD_LABELS_SQL = f"SELECT {', '.join(LABEL_SCHEMA)} FROM neighbourhood_labels"
TYPED_LISTING_NEIGHBOURHOODS_SQL = f"SELECT {', '.join(MAP_SCHEMA)} FROM listing_neighbourhoods"

INVALID_LISTINGS_SQL = f"""
SELECT id, list_filter([
    CASE WHEN amenities IS NULL OR NOT (starts_with(amenities, '{{') AND ends_with(amenities, '}}'))
      THEN 'amenities' END,
    CASE WHEN latitude IS NULL OR longitude IS NULL OR latitude < -90 OR latitude > 90
      OR longitude < -180 OR longitude > 180 THEN 'position' END,
    CASE WHEN {PRICE_SQL} IS NULL THEN 'price' END], lambda r: r IS NOT NULL) AS reasons
FROM listings
WHERE amenities IS NULL OR NOT (starts_with(amenities, '{{') AND ends_with(amenities, '}}'))
  OR latitude IS NULL OR longitude IS NULL OR latitude < -90 OR latitude > 90
  OR longitude < -180 OR longitude > 180 OR {PRICE_SQL} IS NULL
"""

ORPHAN_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'calendar' AS table_name, listing_id FROM calendar
  UNION ALL SELECT 'reviews', listing_id FROM reviews
  UNION ALL SELECT 'neighbourhood_labels', id FROM neighbourhood_labels
  UNION ALL SELECT 'listing_neighbourhoods', id FROM listing_neighbourhoods)
SELECT table_name, listing_id, count(*) AS row_count FROM refs
WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL)
GROUP BY table_name, listing_id
"""
