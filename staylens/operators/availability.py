"""Calendar operators: free nights on a date, occupancy, conflicts, daily supply."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def available_on(calendar: DataFrame, date: str | dt.date) -> DataFrame:
    """Calendar rows free (``t``) on ``date``, repeats kept.

    Both conditions are plain comparisons with literals, so they reach the
    Parquet scan as pushed filters and prune row groups by date.
    """
    day = F.lit(date).cast("date") if isinstance(date, str) else F.lit(date)
    return calendar.where((F.col("date") == day) & (F.col("available") == "t"))


def available_listings(listings: DataFrame, calendar: DataFrame, date: str | dt.date) -> DataFrame:
    """``(id, name)`` per free calendar row on ``date``; listings without one are absent."""
    free = available_on(calendar, date).select("listing_id")
    return listings.select("id", "name").join(free, F.col("id") == F.col("listing_id")).select("id", "name")


def listing_occupancy(calendar: DataFrame) -> DataFrame:
    """Per listing: sold nights, free nights and the sold share.

    A night is a distinct (listing, date). It is sold when any of its rows is
    ``f`` and free when it has a ``t`` row and no ``f`` row. The calendar is
    shuffled once by listing; both aggregations reuse that partitioning.
    """
    nights = (calendar.repartition("listing_id")
              .groupBy("listing_id", "date")
              .agg(F.max((F.col("available") == "f").cast("int")).alias("sold"),
                   F.max((F.col("available") == "t").cast("int")).alias("free")))
    per_listing = nights.groupBy("listing_id").agg(
        F.count_if(F.col("sold") == 1).alias("sold_nights"),
        F.count_if((F.col("free") == 1) & (F.coalesce(F.col("sold"), F.lit(0)) == 0))
        .alias("free_nights"))
    return per_listing.withColumn(
        "occupancy", F.try_divide(F.col("sold_nights").cast("double"),
                                  F.col("sold_nights") + F.col("free_nights")))


def calendar_conflicts(calendar: DataFrame) -> DataFrame:
    """Listing days marked both ``t`` and ``f``, with the row count of each flag."""
    return (calendar.groupBy("listing_id", "date")
            .agg(F.count_if(F.col("available") == "t").alias("free_rows"),
                 F.count_if(F.col("available") == "f").alias("sold_rows"))
            .where((F.col("free_rows") > 0) & (F.col("sold_rows") > 0)))


def daily_availability_by_city(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """``(city, date, free_rows, sold_rows)`` over calendar rows of known listings.

    Rows are counted per (listing, date) first, so each listing reaches the
    join with at most one row per day however many rows it has.
    """
    per_day = calendar.groupBy("listing_id", "date").agg(
        F.count_if(F.col("available") == "t").alias("free_rows"),
        F.count_if(F.col("available") == "f").alias("sold_rows"))
    l = listings.select(F.col("id").alias("_lid"), "city")
    joined = per_day.join(l, F.col("listing_id") == F.col("_lid"))
    return joined.groupBy("city", "date").agg(
        F.sum("free_rows").alias("free_rows"), F.sum("sold_rows").alias("sold_rows"))
