"""Suggested prices: accuracy, and no influence of a listing's own price."""

import math
import statistics

import pytest
from pyspark.sql import functions as F
from staylens.operators.pricing import suggested_prices


def test_own_price_has_no_influence(spark, odd_dir):
    listings = spark.read.parquet(f"{odd_dir}/listings.parquet").dropDuplicates(["id"])
    before = {r.id: r.suggested_price for r in suggested_prices(listings).collect()}
    assert len(before) == listings.count() and min(before.values()) > 0
    for listing in sorted(before)[:3]:
        for price in ("$1.00", "$9,999,999.00", "n/a", None):
            changed = listings.withColumn("price", F.when(F.col("id") == listing, F.lit(price)).otherwise(F.col("price")))
            after = suggested_prices(changed).where(F.col("id") == listing).first().suggested_price
            assert after == pytest.approx(before[listing], rel=1e-9)


def test_without_other_prices(spark):
    """Made-up listings of which only one has a usable price."""
    rows = [(1, "Private room", None, "$100.00"), (2, "Private room", "Delft", "$0.00"), (3, "Hotel room", "Delft", None)]
    got = suggested_prices(spark.createDataFrame(rows, "id long, room_type string, city string, price string"))
    assert {r.id: r.suggested_price and round(r.suggested_price, 6) for r in got.collect()} == {1: None, 2: 100.0, 3: 100.0}
