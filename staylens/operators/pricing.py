"""Nightly prices suggested from what other listings charge.

The suggestion is a geometric mean: of the listings of the same room type in the same city,
drawn towards that of the room type everywhere, which in turn is drawn towards that of all listings. The
fewer listings a group has, the more it follows the larger one. Every mean comes
from sums less the listing's own part, so its own price has no say in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import price_value

# A larger group counts as much as this many listings of the smaller one.
PRIOR = 10.0


def suggested_prices(listings: DataFrame) -> DataFrame:
    """``(id, suggested_price)`` for every listing, whether its own price can be used or not.

    Prices that aren't above 0 teach nothing. The suggestion is null only when no other
    listing has one that is. Cities are compared without case and outer spaces; a missing city
    is a city of its own.
    """
    price = price_value("price")
    rows = listings.select("id", F.coalesce("room_type", F.lit("")).alias("room"),
                           F.lower(F.trim(F.coalesce("city", F.lit("")))).alias("town"),
                           F.when(price > 0, F.ln(price.cast("double"))).alias("own"))
    # Groups are summed once; larger groups are sums of smaller ones.
    towns = rows.groupBy("room", "town").agg(F.coalesce(F.sum("own"), F.lit(0.0)).alias("sum_town"), F.count("own").alias("n_town"))
    rooms = towns.groupBy("room").agg(F.sum("sum_town").alias("sum_room"), F.sum("n_town").alias("n_room"))
    everywhere = rooms.agg(F.sum("sum_room").alias("sum_all"), F.sum("n_room").alias("n_all"))
    sums = towns.join(rooms, "room").crossJoin(F.broadcast(everywhere))

    own, counted = F.coalesce("own", F.lit(0.0)), F.col("own").isNotNull().cast("int")

    def drawn(level: str, towards: Column) -> Column:
        return (F.col(f"sum_{level}") - own + PRIOR * towards) / (F.col(f"n_{level}") - counted + PRIOR)

    others = F.col("n_all") - counted
    overall = F.when(others > 0, (F.col("sum_all") - own) / others)
    return rows.join(sums, ["room", "town"]).select("id", F.exp(drawn("town", drawn("room", overall))).alias("suggested_price"))
