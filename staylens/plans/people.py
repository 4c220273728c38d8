"""Host, guest and calendar report jobs.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
``*_SQL`` constants state the same result in plain SQL for the test suite.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import availability, people
from staylens.plans.market import PRICE_SQL
from staylens.sources import RentalTables

# The date the example free-night reports look at.
EXAMPLE_DATE = "2024-01-15"


def booked_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows marked not available: sold or blocked nights."""
    return people.booked_nights(RentalTables(spark, data_dir).calendar)


BOOKED_NIGHTS_SQL = "SELECT listing_id, date, available FROM calendar WHERE available = 'f'"


def host_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked income of every host in every city."""
    t = RentalTables(spark, data_dir)
    return people.host_income(t.listings, t.calendar)


HOST_INCOME_SQL = f"""
SELECT l.city, l.host_id, CAST(sum({PRICE_SQL}) AS DOUBLE) AS income
FROM calendar c JOIN listings l ON c.listing_id = l.id
WHERE c.available = 'f' GROUP BY l.city, l.host_id
"""


def top_hosts_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three hosts with the highest booked income in each city."""
    t = RentalTables(spark, data_dir)
    return people.top_hosts_by_income(t.listings, t.calendar, k=3)


TOP_HOSTS_BY_INCOME_SQL = f"""
SELECT city, host_id, income FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY income DESC NULLS LAST,
                                                        host_id ASC NULLS FIRST) AS rn
  FROM ({HOST_INCOME_SQL})) WHERE rn <= 3
"""


def reviews_with_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with its listing's city and parsed price."""
    t = RentalTables(spark, data_dir)
    return people.reviews_with_listings(t.reviews, t.listings)


REVIEWS_WITH_LISTINGS_SQL = f"""
SELECT r.id AS review_id, r.listing_id, r.reviewer_id, r.reviewer_name, l.city, {PRICE_SQL} AS price
FROM reviews r JOIN listings l ON r.listing_id = l.id
"""


def top_guests_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three guests who wrote the most reviews in each city."""
    t = RentalTables(spark, data_dir)
    return people.top_guests(t.listings, t.reviews, k=3)


TOP_GUESTS_BY_CITY_SQL = """
SELECT city, reviewer_id, review_count FROM (
  SELECT l.city, r.reviewer_id, count(*) AS review_count,
    row_number() OVER (PARTITION BY l.city ORDER BY count(*) DESC, r.reviewer_id ASC NULLS FIRST) AS rn
  FROM reviews r JOIN listings l ON r.listing_id = l.id GROUP BY l.city, r.reviewer_id)
WHERE rn <= 3
"""


def top_spending_guest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guest whose reviewed stays cost the most, one night per review."""
    t = RentalTables(spark, data_dir)
    return people.top_spending_guest(t.listings, t.reviews, k=1)


TOP_SPENDING_GUEST_SQL = f"""
SELECT r.reviewer_id, r.reviewer_name, CAST(sum({PRICE_SQL}) AS DOUBLE) AS total_price
FROM reviews r JOIN listings l ON r.listing_id = l.id
GROUP BY r.reviewer_id, r.reviewer_name
ORDER BY total_price DESC NULLS LAST, r.reviewer_id ASC NULLS FIRST, r.reviewer_name ASC NULLS FIRST
LIMIT 1
"""


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-host listings, cities, mean price, sold nights and income."""
    t = RentalTables(spark, data_dir)
    return people.host_portfolio(t.listings, t.calendar)


HOST_PORTFOLIO_SQL = f"""
WITH sold AS (SELECT listing_id, count(*) AS nights FROM calendar WHERE available = 'f' GROUP BY 1),
l AS (SELECT id, host_id, city, {PRICE_SQL} AS price FROM listings)
SELECT host_id, count(*) AS listing_count, count(DISTINCT city) AS city_count,
  sum(price)::DOUBLE / count(price) AS avg_price,
  CAST(coalesce(sum(nights), 0) AS BIGINT) AS sold_nights,
  coalesce(CAST(sum(price * nights) AS DOUBLE), 0) AS income
FROM l LEFT JOIN sold ON l.id = sold.listing_id GROUP BY host_id
"""


def guest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-guest reviews, reviewed listings, cities and stay cost."""
    t = RentalTables(spark, data_dir)
    return people.guest_activity(t.reviews, t.listings)


GUEST_ACTIVITY_SQL = f"""
SELECT r.reviewer_id, count(*) AS review_count, count(DISTINCT r.listing_id) AS listing_count,
  count(DISTINCT l.city) AS city_count,
  coalesce(CAST(sum({PRICE_SQL}) AS DOUBLE), 0) AS total_price,
  min(r.date) AS first_date, max(r.date) AS last_date
FROM reviews r LEFT JOIN listings l ON r.listing_id = l.id GROUP BY r.reviewer_id
"""


def listing_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, distinct guests and first and last review date per listing."""
    return people.listing_review_summary(RentalTables(spark, data_dir).reviews)


LISTING_REVIEW_SUMMARY_SQL = """
SELECT listing_id, count(DISTINCT id) AS review_count, count(DISTINCT reviewer_id) AS guest_count,
  min(date) AS first_date, max(date) AS last_date
FROM reviews GROUP BY listing_id
"""


def approx_distinct_reviewers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based number of distinct guests who reviewed listings in each city."""
    t = RentalTables(spark, data_dir)
    return people.approx_distinct_reviewers_by_city(t.reviews, t.listings)


DISTINCT_REVIEWERS_BY_CITY_SQL = """
SELECT l.city, count(DISTINCT r.reviewer_id) AS reviewer_count
FROM reviews r JOIN listings l ON r.listing_id = l.id GROUP BY l.city
"""


def reviewer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests whose id appears with more than one spelling of their name."""
    return people.reviewer_name_variants(RentalTables(spark, data_dir).reviews)


REVIEWER_NAME_VARIANTS_SQL = """
SELECT reviewer_id, list_sort(list_distinct(list(reviewer_name))) AS names, count(*) AS review_count
FROM reviews GROUP BY reviewer_id HAVING count(DISTINCT reviewer_name) >= 2
"""


def available_on_date(spark: SparkSession, data_dir: str, date: str | dt.date = EXAMPLE_DATE) -> DataFrame:
    """Calendar rows that are free on one date."""
    return availability.available_on(RentalTables(spark, data_dir).calendar, date)


AVAILABLE_ON_DATE_SQL = f"""
SELECT listing_id, date, available FROM calendar
WHERE date = DATE '{EXAMPLE_DATE}' AND available = 't'
"""


def available_listings(spark: SparkSession, data_dir: str, date: str | dt.date = EXAMPLE_DATE) -> DataFrame:
    """Listings that the calendar marks free on a date."""
    t = RentalTables(spark, data_dir)
    return availability.available_listings(t.listings, t.calendar, date)


AVAILABLE_LISTINGS_SQL = f"""
SELECT l.id, l.name FROM listings l JOIN calendar c ON c.listing_id = l.id
WHERE c.date = DATE '{EXAMPLE_DATE}' AND c.available = 't'
"""


def listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listing sold and free nights and the occupancy share."""
    return availability.listing_occupancy(RentalTables(spark, data_dir).calendar)


LISTING_OCCUPANCY_SQL = """
WITH nights AS (
  SELECT listing_id, date, bool_or(available = 'f') AS sold, bool_or(available = 't') AS free
  FROM calendar GROUP BY listing_id, date)
SELECT listing_id, count(*) FILTER (WHERE sold) AS sold_nights,
  count(*) FILTER (WHERE free AND NOT coalesce(sold, false)) AS free_nights,
  CASE WHEN count(*) FILTER (WHERE sold OR (free AND NOT coalesce(sold, false))) > 0 THEN
    (count(*) FILTER (WHERE sold))::DOUBLE
    / count(*) FILTER (WHERE sold OR (free AND NOT coalesce(sold, false))) END AS occupancy
FROM nights GROUP BY listing_id
"""


def calendar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing days marked both free and not free."""
    return availability.calendar_conflicts(RentalTables(spark, data_dir).calendar)


CALENDAR_CONFLICTS_SQL = """
SELECT listing_id, date, count(*) FILTER (WHERE available = 't') AS free_rows,
  count(*) FILTER (WHERE available = 'f') AS sold_rows
FROM calendar GROUP BY listing_id, date
HAVING count(*) FILTER (WHERE available = 't') > 0 AND count(*) FILTER (WHERE available = 'f') > 0
"""


def daily_availability_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and sold listing-nights per city and day."""
    t = RentalTables(spark, data_dir)
    return availability.daily_availability_by_city(t.calendar, t.listings)


DAILY_AVAILABILITY_BY_CITY_SQL = """
SELECT l.city, c.date, count(*) FILTER (WHERE c.available = 't') AS free_rows,
  count(*) FILTER (WHERE c.available = 'f') AS sold_rows
FROM calendar c JOIN listings l ON c.listing_id = l.id GROUP BY l.city, c.date
"""
