"""Data-quality checks: unusable listings and references to unknown listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import price_value


def invalid_reasons(listings: DataFrame) -> Column:
    """Sorted reasons a listing cannot be used, as an array (empty when valid).

    ``amenities``: null, or not wrapped in ``{`` and ``}``. ``position``: a
    null coordinate or one outside -90..90 / -180..180. ``price``: the price
    text without ``$`` and ``,`` is null or not a number.
    """
    lat, lon, am = F.col("latitude"), F.col("longitude"), F.col("amenities")
    bad_amenities = am.isNull() | ~(am.startswith("{") & am.endswith("}"))
    bad_position = (lat.isNull() | lon.isNull() | (lat < -90) | (lat > 90)
                    | (lon < -180) | (lon > 180))
    bad_price = price_value("price").isNull()
    return F.array_compact(F.array(F.when(bad_amenities, F.lit("amenities")),
                                   F.when(bad_position, F.lit("position")),
                                   F.when(bad_price, F.lit("price"))))


def split_valid(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: valid listings, and the others with their ``reasons``."""
    tagged = listings.withColumn("reasons", invalid_reasons(listings))
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantine = tagged.where(F.size("reasons") > 0)
    return clean, quarantine


def invalid_listings(listings: DataFrame) -> DataFrame:
    """``(id, reasons)`` for every listing with at least one reason, repeats kept."""
    return split_valid(listings)[1].select("id", "reasons")


def orphan_references(listings: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, listing_id, row_count)`` of ids that match no listing.

    ``references`` maps a table name to a one-column DataFrame of listing
    ids. Rows are counted per (table, id) before the anti-join, so a listing
    id referenced millions of times reaches the join as one row.
    """
    parts = [df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("listing_id"))
             for name, df in references.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = (union.where(F.col("listing_id").isNotNull())
              .groupBy("table_name", "listing_id").agg(F.count("*").alias("row_count")))
    known = listings.select(F.col("id").alias("listing_id"))
    return counts.join(known, "listing_id", "left_anti").select("table_name", "listing_id",
                                                               "row_count")
