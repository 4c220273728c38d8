"""Nearest labelled listing: predict a listing's neighbourhood from the label of
the closest other labelled listing.

The search is exact and runs on nested grids over the unit sphere, each level's cubes
half as wide as the last one's. A listing whose cube holds two labelled listings has one other
than itself within the cube's diagonal, so its nearest one lies in the 27 cubes around
it on the next coarser level. Taking the finest such cube, each listing meets
about as many labels in a crowded city as in the country.

The pairs are looked at twice: first for the smallest distance of each listing, which takes one
number per listing in memory, then for the label at that distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import haversine_km
from staylens.functions.geo import neighbour_cells, sphere_cell
from staylens.operators.people import top_per_group

# The first level's cube holds half the sphere each way, the last one's is about 12 m wide.
LEVELS = 21
POINT = ["qid", "qlat", "qlon"]


def _side(level: int) -> float:
    return 2.0 ** (1 - level)


def _cells(lat: str, lon: str) -> Column:
    """The cube of a point on every level, as ``array<struct<level, cell>>``."""
    return F.array(*[F.struct(F.lit(n).alias("level"), sphere_cell(lat, lon, _side(n)).alias("cell")) for n in range(LEVELS)])


def _on_surface(cell: str, side: Column) -> Column:
    """Whether a cube reaches the unit sphere's surface; no other cube holds a point."""
    axes = [F.col(cell)[c] for c in ("cx", "cy", "cz")]
    near = sum((F.greatest(c, -c - 1, F.lit(0)) * side) ** 2 for c in axes)
    far = sum((F.greatest(c + 1, -c) * side) ** 2 for c in axes)
    return (near <= 1 + 1e-9) & (far >= 1 - 1e-9)


def _searches(listings: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The positioned listings, the cubes that each of them searches, and the labelled listings by cube."""
    positioned = listings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    labelled = (labels.where(F.col("neighbourhood").isNotNull()).groupBy("id").agg(F.min("neighbourhood").alias("label"))
                .join(positioned.select("id", "latitude", "longitude"), "id"))
    # Where several share a position, only the two smallest ids can be anyone's nearest.
    training = top_per_group(labelled, ["latitude", "longitude"], [F.asc("id")], 2).select(
        F.col("id").alias("tid"), "label", F.col("latitude").alias("tlat"), F.col("longitude").alias("tlon"))
    placed = training.select("*", F.explode(_cells("tlat", "tlon")).alias("at")).select("tid", "label", "tlat", "tlon", "at.*")
    shared = placed.groupBy("level", "cell").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("level", "cell")

    queries = positioned.select(F.col("id").alias("qid"), F.col("latitude").alias("qlat"), F.col("longitude").alias("qlon"))
    cubes = queries.select("*", F.explode(_cells("qlat", "qlon")).alias("at")).select("qid", "qlat", "qlon", "at.*")
    finest = cubes.join(shared, ["level", "cell"]).groupBy(*POINT).agg(F.max("level").alias("found"))
    # Without any such cube there are a few labels at most around the globe, all within the first level's 27 cubes.
    level = F.greatest(F.coalesce("found", F.lit(0)) - 1, F.lit(0))
    side = F.pow(F.lit(2.0), 1 - F.col("level"))
    searched = (queries.join(finest, POINT, "left").withColumn("level", level)
                .withColumn("cell", sphere_cell("qlat", "qlon", side))
                .select(*POINT, "level", F.explode(neighbour_cells("cell")).alias("cell")).where(_on_surface("cell", side)))
    return queries, searched, placed


def _met(searched: DataFrame, placed: DataFrame) -> DataFrame:
    """Each listing with the labelled listings in the cubes that it searches, and the distance ``d``."""
    return (searched.join(placed, ["level", "cell"]).where(F.col("tid") != F.col("qid"))
            .withColumn("d", haversine_km("qlat", "qlon", "tlat", "tlon")))


def pairs_to_compare(listings: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The positioned listings, and each of them with the labelled listings among which its nearest is."""
    queries, searched, placed = _searches(listings, labels)
    return queries, _met(searched, placed)


def nearest_label(listings: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, predicted_neighbourhood, nearest_id, distance_km)`` per positioned listing.

    Training rows are labelled listings (non-null label) with both
    coordinates; a listing with several labels uses the smallest. The
    nearest training listing other than the listing itself wins, ties by
    smaller id. All three outputs are null when no other training row exists.
    """
    queries, searched, placed = _searches(listings, labels)
    # The minimum of a number is kept in a hash table; that of a struct would sort all pairs.
    least = _met(searched, placed).groupBy(*POINT).agg(F.min("d").alias("least"))
    # A little more than the smallest distance, in case it is rounded differently the second time.
    nearest = _met(searched.join(least, POINT), placed).where(F.col("d") <= F.col("least") * (1 + 1e-12))
    best = nearest.groupBy(*POINT).agg(F.min(F.struct("d", "tid", "label")).alias("b"))
    return (queries.join(best, POINT, "left")
            .select(F.col("qid").alias("id"), F.col("b.label").alias("predicted_neighbourhood"),
                    F.col("b.tid").alias("nearest_id"), F.col("b.d").alias("distance_km")))
