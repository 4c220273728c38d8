"""Report jobs over repeated scrapes of the listings, and stays from the calendar.

Each job takes ``(spark, data_dir)``. The ``*_SQL`` constants state the same
reports in plain SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import duplicates, keywords
from staylens.operators import scrapes as ops
from staylens.plans.market import PRICE_SQL
from staylens.plans.recommend import haversine_sql
from staylens.session import scratch_path
from staylens.sources import RentalTables

STATES_SQL = """states AS (SELECT DISTINCT ON (id, scrape_date) * FROM listing_scrapes
                 ORDER BY id, scrape_date, capture_id DESC)"""


def host_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose price text changed from one scrape to the next."""
    return ops.price_changes(RentalTables(spark, data_dir).listing_scrapes)


HOST_PRICE_CHANGES_SQL = f"""
WITH {STATES_SQL}, seen AS (
  SELECT id, scrape_date, host_id, price, {PRICE_SQL} AS value,
         lag(scrape_date) OVER w AS previous_date, lag(price) OVER w AS old_price, lag({PRICE_SQL}) OVER w AS old_value
  FROM states WINDOW w AS (PARTITION BY id ORDER BY scrape_date))
SELECT id, scrape_date, host_id, previous_date, old_price, price AS new_price,
       CAST(value - old_value AS DOUBLE) AS price_change
FROM seen WHERE previous_date IS NOT NULL AND price IS DISTINCT FROM old_price
"""


def city_market_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's change in supply, prices and free nights between the first and last scrape."""
    return ops.city_changes(RentalTables(spark, data_dir).listing_scrapes)


CITY_MARKET_CHANGE_SQL = f"""
WITH {STATES_SQL}, valued AS (SELECT *, {PRICE_SQL} AS value FROM states),
old AS (SELECT * FROM valued WHERE scrape_date = (SELECT min(scrape_date) FROM listing_scrapes)),
new AS (SELECT * FROM valued WHERE scrape_date = (SELECT max(scrape_date) FROM listing_scrapes)),
pairs AS (SELECT CASE WHEN new.id IS NULL THEN old.city ELSE new.city END AS city, old.id AS old_id, new.id AS new_id,
                 old.value AS old_value, new.value AS new_value, old.availability_365 AS old_free, new.availability_365 AS new_free
          FROM old FULL JOIN new ON old.id = new.id)
SELECT city, count(*) FILTER (old_id IS NOT NULL AND new_id IS NOT NULL) AS kept_count,
       count(*) FILTER (old_id IS NULL) AS added_count, count(*) FILTER (new_id IS NULL) AS gone_count,
       CAST(sum(new_value) FILTER (old_value IS NOT NULL) AS DOUBLE)
         / nullif(CAST(sum(old_value) FILTER (new_value IS NOT NULL) AS DOUBLE), 0) AS price_ratio,
       avg(old_free) FILTER (new_free IS NOT NULL) AS old_free_nights,
       avg(new_free) FILTER (old_free IS NOT NULL) AS new_free_nights
FROM pairs GROUP BY city
"""


def booked_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays rebuilt from consecutive booked nights of each listing."""
    return ops.booked_stays(RentalTables(spark, data_dir).calendar)


BOOKED_STAYS_SQL = """
WITH nights AS (SELECT DISTINCT listing_id, date FROM calendar WHERE available = 'f'),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date) AS INTEGER) AS run FROM nights)
SELECT listing_id, min(date) AS check_in, max(date) + 1 AS check_out, count(*) AS nights FROM runs GROUP BY listing_id, run
"""


def new_listing_keywords(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Best words of newly scraped listings, scored with word weights stored from the known ones."""
    tables = RentalTables(spark, data_dir)
    weights = scratch_path(spark, "word_weights")
    keywords.document_frequency(tables.listings).write.parquet(weights)
    new = ops.new_descriptions(tables.listing_scrapes, tables.listings)
    return ops.keywords_from_weights(new, spark.read.parquet(weights), k)


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of listing ids that offer the same home, by position and description."""
    return duplicates.duplicate_groups(duplicates.newest_homes(RentalTables(spark, data_dir).listing_scrapes))


DUPLICATE_LISTINGS_SQL = f"""
WITH RECURSIVE newest AS (
  SELECT DISTINCT ON (id) id, latitude, longitude, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    replace(lower(description), ',', ' '), '[^-a-z ]', '', 'g'), ' +', ' ', 'g'), '-+', '-', 'g'), '^-', ''), '-$', '') AS text
  FROM listing_scrapes ORDER BY id, scrape_date DESC, capture_id DESC),
homes AS (SELECT *, list_distinct(list_filter(string_split(text, ' '), lambda w: w <> '')) AS words FROM newest
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND text IS NOT NULL),
links AS (
  SELECT a.id AS a, b.id AS b FROM homes a JOIN homes b ON a.id <> b.id AND abs(a.latitude - b.latitude) < 0.01
  WHERE {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 0.2
    AND len(a.words) > 0 AND len(b.words) > 0
    AND 100 * len(list_intersect(a.words, b.words)) >= 80 * len(list_distinct(list_concat(a.words, b.words)))),
reached AS (SELECT a AS id, a AS other FROM links UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""
