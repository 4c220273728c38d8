"""Homes that are offered under several listing ids.

Two listings are linked when they lie close together and their descriptions share most words;
a group is everything that links connect. To find the links without comparing all pairs:

1. Listings with the same words in the same small cube of space are one spot. Its
   members are linked for certain, so a home under thousands of ids is compared once.
2. Spots meet only if they lie in the same larger cube and share a word of their
   prefix: words are ordered from long to short, and of two sets that are similar
   enough, the first few words have one in common.
3. Most pairs of spots are near enough, or too far, wherever in them the listings lie.
   Only for pairs in between, and not yet connected through others, are single listings compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import clean_text, haversine_km, text_words
from staylens.functions.geo import chord_side, sphere_cell, touched_cells
from staylens.operators.groups import components, stored

# Cubes that hold one spot are this many times smaller than the search radius, those in which spots meet larger.
FINER, COARSER = 16, 4


def newest_homes(scrapes: DataFrame) -> DataFrame:
    """``(id, lat, lon, words)`` of each id's newest row, where it has a position and words.

    ``words`` are distinct, long ones first.
    """
    row = F.struct("latitude", "longitude", "description")
    newest = scrapes.groupBy("id").agg(F.max_by(row, F.struct("scrape_date", "capture_id")).alias("r"))
    ordered = F.transform(F.array_sort(F.transform(F.array_distinct(text_words(clean_text("r.description"))), lambda w: F.struct(
        (-F.length(w)).alias("shortness"), w.alias("word")))), lambda s: s["word"])
    return (newest.where(F.col("r.latitude").isNotNull() & F.col("r.longitude").isNotNull())
            .select("id", F.col("r.latitude").alias("lat"), F.col("r.longitude").alias("lon"), ordered.alias("words"))
            .where(F.size("words") > 0))


def _prefix(words: str, percent: int) -> Column:
    """The words of which two sets with ``percent`` of their words in common share at least one."""
    n = F.size(words)
    return F.slice(words, 1, (n - F.floor((n * percent + 99) / 100) + 1).cast("int"))


def _similar_spots(spots: DataFrame, km: float, slack: float, percent: int) -> DataFrame:
    """``(a, b, apart)``: pairs of spots with similar words that may hold listings within ``km``."""
    reach = km + slack
    side = chord_side(reach) * COARSER
    keys = spots.select("spot", "lat", "lon", F.size("words").alias("n"), F.explode(_prefix("words", percent)).alias("word"))
    home = keys.select(F.col("spot").alias("a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), F.col("n").alias("n_a"),
                       "word", sphere_cell("lat", "lon", side).alias("cell"))
    visiting = keys.select(F.col("spot").alias("b"), "lat", "lon", "n", "word",
                           F.explode(touched_cells("lat", "lon", side, chord_side(reach))).alias("cell"))
    near = (home.join(visiting, ["cell", "word"])
            .where((F.col("a") < F.col("b")) & (100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a")))
            .select("a", "b", haversine_km("lat_a", "lon_a", "lat", "lon").alias("apart"))
            .where(F.col("apart") <= reach).distinct())
    sets = spots.select("spot", "words")
    shared = F.size(F.array_intersect("words_a", "words"))
    return (near.join(sets.toDF("a", "words_a"), "a").join(sets.withColumnRenamed("spot", "b"), "b")
            .where(100 * shared >= percent * (F.size("words_a") + F.size("words") - shared)).select("a", "b", "apart"))


def duplicate_groups(homes: DataFrame, km: float = 0.2, percent: int = 80) -> DataFrame:
    """``(id, group_id, group_size)`` for every home of ``newest_homes`` that is linked to another.

    Linked homes are at most ``km`` apart and share ``percent`` of the distinct words found in
    either. ``group_id`` is the smallest id of the group, ``group_size`` its number of ids.
    """
    side = chord_side(km) / FINER
    placed = homes.withColumn("cube", sphere_cell("lat", "lon", side))
    by_spot = placed.groupBy("cube", "words").agg(
        F.min(F.struct("id", "lat", "lon")).alias("first"), F.count("*").alias("members"))
    spots = stored(by_spot.select("cube", "words", F.col("first.id").alias("spot"), "first.lat", "first.lon", "members"))
    listings = stored(placed.join(spots.select("cube", "words", "spot"), ["cube", "words"]).select("id", "spot", "lat", "lon"))

    # Longest way between two points of a small cube, in km, and a little more than rounding takes.
    slack = 2 * km / FINER * 3 ** 0.5 * 1.001
    pairs = stored(_similar_spots(spots, km, slack, percent))
    certain = pairs.where(F.col("apart") <= km - slack).select("a", "b")
    joined = components(certain)
    open_pairs = (pairs.where(F.col("apart") > km - slack)
                  .join(joined.toDF("a", "group_a"), "a", "left").join(joined.toDF("b", "group_b"), "b", "left")
                  .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))
    points = listings.select("spot", "lat", "lon").distinct()
    close = (open_pairs.join(points.toDF("a", "lat_a", "lon_a"), "a").join(points.withColumnRenamed("spot", "b"), "b")
             .where(haversine_km("lat_a", "lon_a", "lat", "lon") <= km).select("a", "b").distinct())
    links = joined.toDF("a", "b").unionByName(close)
    groups = components(links).toDF("spot", "group")
    found = spots.select("spot", "members").join(groups, "spot", "left").select(
        "spot", "members", F.coalesce("group", "spot").alias("group_id"))
    sizes = found.groupBy("group_id").agg(F.sum("members").alias("group_size")).where(F.col("group_size") > 1)
    return (listings.join(found.join(sizes, "group_id").select("spot", "group_id", "group_size"), "spot")
            .select("id", "group_id", "group_size"))
