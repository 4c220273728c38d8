"""Host and guest reports: income, top hosts and guests, per-person summaries.

Reviews meet listings through ``join_facts_to_dimension``: the reviews of a listing
that holds a large share of them are dealt over many tasks, so no hot listing pins one task. Calendar rows are
first reduced to one row per listing (sold nights), which bounds every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import price_value
from staylens.operators.market import count_distinct_with_null, mean
from staylens.operators.skew import join_facts_to_dimension


def booked_nights(calendar: DataFrame) -> DataFrame:
    """Calendar rows marked ``f`` (sold or blocked), repeats kept, no date bound."""
    return calendar.where(F.col("available") == "f")


def sold_nights_per_listing(calendar: DataFrame) -> DataFrame:
    """``(listing_id, nights)``: ``f`` rows per listing, repeats counted."""
    return booked_nights(calendar).groupBy("listing_id").agg(F.count("*").alias("nights"))


def host_income(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(city, host_id, income)``: price summed over every sold night.

    Every ``f`` row is a night sold at the listing's price. Nights are
    counted per listing before the join, so the join sees one row per
    listing instead of one per night. Hosts without a sold night are absent;
    income is null when none of the sold nights has a price.
    """
    sold = sold_nights_per_listing(calendar)
    hosts = listings.select("id", "city", "host_id", price_value("price").alias("price"))
    joined = hosts.join(sold, hosts["id"] == sold["listing_id"])
    return (joined.groupBy("city", "host_id")
            .agg(F.sum(F.col("price") * F.col("nights")).cast("double").alias("income")))


def top_per_group(df: DataFrame, group: list[str], order: list, k: int,
                  rank: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` (ties broken by ``order``).

    ``row_number() <= k`` lets Spark keep only ``k`` rows per group in each
    task before the shuffle, so a large group reaches one task as a few rows.
    With ``rank`` the row number (from 1) is kept under that name.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    name = rank or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank else out.drop(name)


def top_hosts_by_income(listings: DataFrame, calendar: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hosts with the highest income in each city, ties by host id."""
    return top_per_group(host_income(listings, calendar), ["city"],
                         [F.desc_nulls_last("income"), F.asc_nulls_first("host_id")], k)


def reviews_with_listings(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Each review with its listing's city and parsed price; orphans drop out."""
    l = listings.select(F.col("id").alias("_lid"), "city", price_value("price").alias("price"))
    r = reviews.select(F.col("id").alias("review_id"), "listing_id", "reviewer_id",
                       "reviewer_name")
    return (join_facts_to_dimension(r, l, "listing_id", "_lid")
            .select("review_id", "listing_id", "reviewer_id", "reviewer_name", "city", "price"))


def top_guests(listings: DataFrame, reviews: DataFrame, k: int = 3) -> DataFrame:
    """``(city, reviewer_id, review_count)``: the ``k`` busiest reviewers per city."""
    l = listings.select(F.col("id").alias("_lid"), "city")
    joined = join_facts_to_dimension(reviews.select("listing_id", "reviewer_id"), l,
                                     "listing_id", "_lid")
    counts = joined.groupBy("city", "reviewer_id").agg(F.count("*").alias("review_count"))
    return top_per_group(counts, ["city"],
                         [F.desc("review_count"), F.asc_nulls_first("reviewer_id")], k)


def top_spending_guest(listings: DataFrame, reviews: DataFrame, k: int = 1) -> DataFrame:
    """Guests whose reviewed stays cost the most, one night per review.

    Groups by id and name together, so one id with two spellings is two
    groups. Ties by id, then name, nulls first.
    """
    l = listings.select(F.col("id").alias("_lid"), price_value("price").alias("price"))
    joined = join_facts_to_dimension(
        reviews.select("listing_id", "reviewer_id", "reviewer_name"), l, "listing_id", "_lid")
    totals = (joined.groupBy("reviewer_id", "reviewer_name")
              .agg(F.sum("price").cast("double").alias("total_price")))
    return totals.orderBy(F.desc_nulls_last("total_price"), F.asc_nulls_first("reviewer_id"),
                          F.asc_nulls_first("reviewer_name")).limit(k)


def host_portfolio(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per host: listings, distinct cities, mean price, sold nights and income."""
    sold = sold_nights_per_listing(calendar)
    l = listings.select("id", "host_id", "city", price_value("price").alias("price"))
    joined = l.join(sold, l["id"] == sold["listing_id"], "left")
    return joined.groupBy("host_id").agg(
        F.count("*").alias("listing_count"),
        F.count_distinct("city").alias("city_count"),
        mean("price").alias("avg_price"),
        F.coalesce(F.sum("nights"), F.lit(0)).cast("bigint").alias("sold_nights"),
        F.coalesce(F.sum(F.col("price") * F.col("nights")).cast("double"), F.lit(0.0))
        .alias("income"),
    )


def guest_activity(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Per guest: reviews, distinct listings and cities, stay cost, first and last date.

    Reviews are first reduced to one row per (guest, listing) with their
    count and dates, so the join to listings and the distinct-city count
    run on pairs rather than on every review. Listing ids are unique, so
    each pair joins at most one listing and counts as one listing.
    """
    pairs = reviews.groupBy("reviewer_id", "listing_id").agg(
        F.count("*").alias("n"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    l = listings.select(F.col("id").alias("_lid"), "city", price_value("price").alias("price"))
    joined = join_facts_to_dimension(pairs, l, "listing_id", "_lid", "left", counted=reviews)
    return joined.groupBy("reviewer_id").agg(
        F.sum("n").alias("review_count"),
        F.count("*").alias("listing_count"),
        F.count_distinct("city").alias("city_count"),
        F.coalesce(F.sum(F.col("price") * F.col("n")).cast("double"), F.lit(0.0))
        .alias("total_price"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def listing_review_summary(reviews: DataFrame) -> DataFrame:
    """Per listing id in reviews: distinct reviews and guests, first and last date.

    Reviews are first reduced per (listing, guest): copies of a review share
    both, so distinct review ids per pair add up to the listing's distinct
    reviews and the pairs with a guest count the guests. A listing holding a
    large share of the reviews is thus spread over its guests before its
    final sum.
    """
    pairs = reviews.groupBy("listing_id", "reviewer_id").agg(
        F.count_distinct("id").alias("n"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    return pairs.groupBy("listing_id").agg(
        F.sum("n").alias("review_count"),
        F.count("reviewer_id").alias("guest_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def approx_distinct_reviewers_by_city(reviews: DataFrame, listings: DataFrame,
                                      lg_config_k: int = 14) -> DataFrame:
    """``(city, reviewer_count)``: distinct reviewers per city from HLL sketches.

    Tasks merge sketches, so a busy city sends one sketch per task through
    the shuffle. Small counts are exact; large ones are within about 1%.
    """
    l = listings.select(F.col("id").alias("_lid"), "city")
    joined = join_facts_to_dimension(reviews.select("listing_id", "reviewer_id"), l,
                                     "listing_id", "_lid")
    return (joined.groupBy("city")
            .agg(F.hll_sketch_agg("reviewer_id", lg_config_k).alias("s"))
            .select("city", F.coalesce(F.hll_sketch_estimate("s"), F.lit(0))
                    .cast("bigint").alias("reviewer_count")))


def reviewer_name_variants(reviews: DataFrame) -> DataFrame:
    """Reviewer ids seen with two or more distinct names, with the sorted names."""
    return (reviews.groupBy("reviewer_id")
            .agg(F.array_sort(F.collect_set("reviewer_name")).alias("names"),
                 F.count("*").alias("review_count"))
            .where(F.size("names") >= 2)
            .select("reviewer_id", "names", "review_count"))


__all__ = [
    "approx_distinct_reviewers_by_city", "booked_nights", "count_distinct_with_null",
    "guest_activity", "host_income", "host_portfolio", "listing_review_summary",
    "reviewer_name_variants", "reviews_with_listings", "sold_nights_per_listing",
    "top_guests", "top_hosts_by_income", "top_per_group", "top_spending_guest",
]
