"""Reports over repeated scrapes of the listings, and stays rebuilt from the calendar.

A listing's state on a scrape date is its row of that date with the largest
capture id. States are found by one aggregation, so copies and repeated captures
are reduced before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import price_value
from staylens.operators import keywords

STATE = ("host_id", "city", "price", "availability_365", "description")


def listing_states(scrapes: DataFrame, *columns: str) -> DataFrame:
    """``(id, scrape_date, columns...)``: each listing's state on each scrape date."""
    state = F.max_by(F.struct(*(columns or STATE)), "capture_id").alias("s")
    return scrapes.groupBy("id", "scrape_date").agg(state).select("id", "scrape_date", "s.*")


def price_changes(scrapes: DataFrame) -> DataFrame:
    """One row per state whose price text differs from the same listing's previous state.

    ``price_change`` is the difference of the two prices, null when either isn't a number.
    """
    earlier = Window.partitionBy("id").orderBy("scrape_date")
    states = listing_states(scrapes, "host_id", "price").select(
        "*", F.lag("scrape_date").over(earlier).alias("previous_date"), F.lag("price").over(earlier).alias("old_price"))
    return (states.where(F.col("previous_date").isNotNull() & ~F.col("price").eqNullSafe(F.col("old_price")))
            .select("id", "scrape_date", "host_id", "previous_date", "old_price", F.col("price").alias("new_price"),
                    (price_value("price") - price_value("old_price")).cast("double").alias("price_change")))


def city_changes(scrapes: DataFrame) -> DataFrame:
    """Per city, how supply, prices and free nights changed from the first scrape to the last.

    A listing counts in the city of its last state. Ratio and means are taken
    over listings present at both dates with both values.
    """
    dates = scrapes.agg(F.min("scrape_date").alias("first"), F.max("scrape_date").alias("last"))
    # Only rows of the two dates are reduced to states and shuffled.
    ends = F.broadcast(dates.select(F.explode(F.array_distinct(F.array("first", "last"))).alias("scrape_date")))
    states = (listing_states(scrapes.join(ends, "scrape_date", "left_semi"), "city", "price", "availability_365")
              .crossJoin(F.broadcast(dates)))
    row = F.struct("city", price_value("price").alias("price"), F.col("availability_365").alias("free"))
    pairs = states.groupBy("id").agg(F.max(F.when(F.col("scrape_date") == F.col("first"), row)).alias("old"),
                                     F.max(F.when(F.col("scrape_date") == F.col("last"), row)).alias("new"))
    old, new = F.col("old"), F.col("new")
    kept = old.isNotNull() & new.isNotNull()
    priced = kept & old["price"].isNotNull() & new["price"].isNotNull()
    counted = kept & old["free"].isNotNull() & new["free"].isNotNull()
    return (pairs.where(old.isNotNull() | new.isNotNull())
            .groupBy(F.when(new.isNotNull(), new["city"]).otherwise(old["city"]).alias("city"))
            .agg(F.count_if(kept).alias("kept_count"), F.count_if(old.isNull()).alias("added_count"),
                 F.count_if(new.isNull()).alias("gone_count"),
                 F.try_divide(F.sum(F.when(priced, new["price"])).cast("double"),
                              F.sum(F.when(priced, old["price"])).cast("double")).alias("price_ratio"),
                 F.avg(F.when(counted, old["free"])).alias("old_free_nights"),
                 F.avg(F.when(counted, new["free"])).alias("new_free_nights")))


def booked_stays(calendar: DataFrame) -> DataFrame:
    """``(listing_id, check_in, check_out, nights)``: longest runs of booked nights.

    A night is booked when any of its rows says so. Bookings that follow each
    other without a gap can't be told apart and form one stay.
    """
    nights = calendar.where(F.col("available") == "f").select("listing_id", "date").distinct()
    place = F.row_number().over(Window.partitionBy("listing_id").orderBy("date"))
    runs = nights.withColumn("run", F.date_sub("date", place)).groupBy("listing_id", "run").agg(
        F.min("date").alias("check_in"), F.date_add(F.max("date"), 1).alias("check_out"), F.count("*").alias("nights"))
    return runs.drop("run")


def new_descriptions(scrapes: DataFrame, listings: DataFrame) -> DataFrame:
    """``(id, description)`` of scraped listings unknown to ``listings``, from their newest row."""
    newest = F.max_by(F.struct("description"), F.struct("scrape_date", "capture_id")).alias("s")
    return (scrapes.join(listings.select("id"), "id", "left_anti").groupBy("id").agg(newest)
            .select("id", "s.description"))


def keywords_from_weights(descriptions: DataFrame, weights: DataFrame, k: int = 100) -> DataFrame:
    """``(id, word, tfidf, rank)`` of described rows, scored with stored word weights.

    ``weights`` is a stored result of ``keywords.document_frequency``. A word
    without a weight gives no row but counts in the number of words.
    """
    counts = keywords.term_counts(keywords.described(descriptions))
    return keywords.score_terms(counts, weights, k)
