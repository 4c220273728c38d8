"""Connected components of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder so that later steps reread them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Large star: hang every larger neighbour of a node on the smallest id around that node."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    around = both.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("high", "least").alias("least"))
    return (both.join(around, F.col("high") == F.col("node")).filter("low > high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _flatten(links: DataFrame) -> DataFrame:
    """Small star: hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "node")
    lower = (links.join(least, F.col("high") == F.col("node")).filter("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return lower.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one other node that hangs on none."""
    ends = links.select(F.col("high").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("root")).unionByName(
        links.select(F.col("low").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("root")))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("root").alias("root")).filter(
        "up > 1 or (up = 1 and root = 1)").isEmpty()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (id, component) for every id that links join to a smaller one.

    ``component`` is the smallest id reachable by links. Ids that are the
    smallest of their component, or have no link, get no row. Links may repeat,
    run either way or join an id to itself; links with a null end are ignored.
    Every step aggregates before it shuffles, so a hub with many links costs no
    single task all of them, and is written to the shared checkpoint folder.
    """
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    while not _settled(links):
        links = stored(_flatten(_toward_minimum(links)))
    return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
