"""Streaming jobs of ``(spark, data_dir)``: each streams a stored table to the
end (``availableNow``), then returns the result table it maintained.

Output and checkpoint folders are created under the session's checkpoint
folder (``spark.checkpoint.dir``), one fresh folder per run. A deployment
that runs continuously calls the ``start_*`` functions of
``staylens.streaming.incremental`` with its own folders and trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.session import scratch_path
from staylens.sources import REVIEW_SCHEMA, CALENDAR_SCHEMA, RentalTables, bind_columns
from staylens.sources.tables import SCRAPE_SCHEMA
from staylens.streaming import history
from staylens.streaming import incremental as inc
from staylens.streaming.incremental import HOST_INCOME_SCHEMA, MONTHLY_COUNTS_SCHEMA, TOP_GUESTS_SCHEMA


def _reviews_stream(spark: SparkSession, tables: RentalTables) -> DataFrame:
    return bind_columns(inc.read_stream(spark, tables.path("reviews")), REVIEW_SCHEMA)


def reviews_stream_top_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most active reviewers per city, kept current as reviews arrive."""
    t = RentalTables(spark, data_dir)
    root = scratch_path(spark, "reviews_stream_top_guests")
    query = inc.start_top_guests(_reviews_stream(spark, t), t.listings, f"{root}/top",
                                 f"{root}/checkpoint")
    query.awaitTermination()
    return inc.read_latest_batch(spark, f"{root}/top", TOP_GUESTS_SCHEMA)


def calendar_stream_host_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked income per city and host, kept current as calendar rows arrive."""
    t = RentalTables(spark, data_dir)
    root = scratch_path(spark, "calendar_stream_host_income")
    calendar = bind_columns(inc.read_stream(spark, t.path("calendar")), CALENDAR_SCHEMA)
    query = inc.start_host_income(calendar, t.listings, f"{root}/income", f"{root}/checkpoint")
    query.awaitTermination()
    return inc.read_upsert_log(spark, f"{root}/income", ["city", "host_id"], HOST_INCOME_SCHEMA)


def reviews_stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per listing and month, re-sent reviews dropped, late reviews counted."""
    t = RentalTables(spark, data_dir)
    root = scratch_path(spark, "reviews_stream_monthly_counts")
    query = inc.start_monthly_review_counts(_reviews_stream(spark, t), f"{root}/counts",
                                            f"{root}/checkpoint")
    query.awaitTermination()
    return inc.read_upsert_log(spark, f"{root}/counts", ["listing_id", "month"],
                               MONTHLY_COUNTS_SCHEMA)


def reviews_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review stream landed in a table with each review exactly once."""
    t = RentalTables(spark, data_dir)
    root = scratch_path(spark, "reviews_stream_dedup")
    query = inc.start_review_landing(_reviews_stream(spark, t), f"{root}/reviews",
                                     f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/reviews")


def scrapes_stream_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's versions with the dates they held, kept current as scrapes arrive."""
    t = RentalTables(spark, data_dir)
    root = scratch_path(spark, "scrapes_stream_listing_history")
    scrapes = bind_columns(inc.read_stream(spark, t.path("listing_scrapes")), SCRAPE_SCHEMA)
    history.start_listing_history(scrapes, f"{root}/history", f"{root}/checkpoint").awaitTermination()
    return history.read_listing_history(spark, f"{root}/history")


_TRACKED = ", ".join(history.TRACKED)
LISTING_HISTORY_SQL = f"""
WITH states AS (SELECT DISTINCT ON (id, scrape_date) id, scrape_date, {_TRACKED}, struct_pack({', '.join(f'{c} := {c}' for c in history.TRACKED)}) AS content
                FROM listing_scrapes ORDER BY id, scrape_date, capture_id DESC),
marked AS (SELECT *, CASE WHEN lag(content) OVER w IS NOT DISTINCT FROM content AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS new
           FROM states WINDOW w AS (PARTITION BY id ORDER BY scrape_date)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY scrape_date) AS version FROM marked),
spans AS (SELECT *, max(scrape_date) OVER (PARTITION BY id, version) AS last_seen FROM numbered)
SELECT id, scrape_date AS valid_from, lead(scrape_date) OVER (PARTITION BY id ORDER BY scrape_date) AS valid_to, last_seen, {_TRACKED}
FROM spans WHERE new = 1
"""

REVIEWS_MONTHLY_COUNTS_SQL = """
SELECT listing_id, CAST(date_trunc('month', date) AS DATE) AS month, count(DISTINCT id) AS review_count
FROM reviews GROUP BY listing_id, CAST(date_trunc('month', date) AS DATE)
"""

REVIEWS_DEDUP_SQL = """
SELECT DISTINCT listing_id, id, date, reviewer_id, reviewer_name, comments FROM reviews
"""
