"""A dated history of every listing, kept current as scrapes arrive in any order.

The history table has one row per listing with all its versions. A version also
keeps the dates and capture ids it was seen under, so that a late row can split it, extend
it or replace one day of it without the scrapes themselves being read again. A batch
rewrites only the listings it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.sources.tables import LISTING_SCHEMA
from staylens.streaming import incremental as inc

# A change in any of these starts a new version; the review rate moves all the time and doesn't.
TRACKED = {c: t for c, t in LISTING_SCHEMA.items() if c not in ("id", "reviews_per_month")}
_CONTENT = "struct<" + ", ".join(f"{c}: {t}" for c, t in TRACKED.items()) + ">"
HISTORY_SCHEMA = ("id bigint, versions array<struct<valid_from: date, valid_to: date, last_seen: date, "
                  f"content: {_CONTENT}, seen: array<struct<scrape_date: date, capture_id: bigint>>>>")


def _versions(states: DataFrame) -> DataFrame:
    """One row of ``HISTORY_SCHEMA`` per listing from ``(id, scrape_date, capture_id, content)``.

    Of several captures on a day the largest capture id counts.
    """
    days = states.groupBy("id", "scrape_date").agg(F.max_by(F.struct("capture_id", "content"), "capture_id").alias("s"))
    by_date = Window.partitionBy("id").orderBy("scrape_date")
    new = ~F.col("s.content").eqNullSafe(F.lag("s.content").over(by_date)) | (F.row_number().over(by_date) == 1)
    numbered = (days.withColumn("new", new.cast("int")).withColumn("version", F.sum("new").over(by_date))
                .groupBy("id", "version")
                .agg(F.min("scrape_date").alias("valid_from"), F.max("scrape_date").alias("last_seen"),
                     F.min_by("s.content", "scrape_date").alias("content"),
                     F.array_sort(F.collect_list(F.struct("scrape_date", "s.capture_id"))).alias("seen")))
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    version = F.struct("valid_from", until.alias("valid_to"), "last_seen", "content", "seen")
    return (numbered.select("id", version.alias("v")).groupBy("id")
            .agg(F.array_sort(F.collect_list("v")).alias("versions")))


def start_listing_history(scrapes: DataFrame, table_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Merge arriving scrape rows into the history table at ``table_path``.

    Any order of arrival gives the same table; rows sent again change nothing. A query
    that is started again with the same ``checkpoint`` goes on where it stopped.
    """
    content = F.struct(*[F.col(c).cast(t).alias(c) for c, t in TRACKED.items()]).alias("content")

    def merge(arrived: DataFrame, batch_id: int) -> None:
        spark = arrived.sparkSession
        new = arrived.select("id", "scrape_date", "capture_id", content)
        known = inc.read_upsert_log(spark, table_path, ["id"], HISTORY_SCHEMA, before=batch_id)
        known = (known.join(new.select("id").distinct(), "id", "left_semi")
                 .select("id", F.explode("versions").alias("v"))
                 .select("id", F.explode("v.seen").alias("s"), "v.content").select("id", "s.*", "content"))
        inc.write_upserts(_versions(known.unionByName(new)), table_path, batch_id, ["id"], HISTORY_SCHEMA)

    return inc.start_batches(scrapes, checkpoint, trigger, merge)


def read_listing_history(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per version: id, valid_from, valid_to (null while it lasts), last_seen and the tracked columns."""
    rows = inc.read_upsert_log(spark, table_path, ["id"], HISTORY_SCHEMA).select("id", F.explode("versions").alias("v"))
    return rows.select("id", "v.valid_from", "v.valid_to", "v.last_seen", "v.content.*")
