"""Incremental review and calendar reports on Structured Streaming.

Each starter takes a streaming DataFrame (rows arriving over time), output
and checkpoint folders, and returns the running ``StreamingQuery``. Progress
and operator state live in the checkpoint folder, so a stopped query resumes
where it left off without counting a row twice or missing one. Sinks are
idempotent per micro-batch: a batch that is run again after a failure
rewrites exactly the files of its own batch id.

Result tables written by ``foreachBatch`` are upsert logs: every batch
appends the rows whose value changed, under ``batch_id=<n>``, and
``read_upsert_log`` returns the latest value of each key. Writing only the
changed rows keeps the cost of a batch proportional to the batch, not to
the table. Every ``FOLD_EVERY`` batches the log is folded into one table under
``folded/``, so that a reader meets that table and a few batches at most,
however long the query has run. Older folders are left for the owner to delete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.functions import price_value
from staylens.operators.people import top_per_group
from staylens.operators.skew import join_stream_to_dimension
from staylens.sources import paths
from staylens.sources.tables import TEXT_OPTIONS, is_text, read_raw


TOP_GUESTS_SCHEMA = "city string, reviewer_id bigint, review_count bigint"
HOST_INCOME_SCHEMA = "city string, host_id bigint, income double"
MONTHLY_COUNTS_SCHEMA = "listing_id bigint, month date, review_count bigint"
FOLD_EVERY = 10


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """The finished ``batch_id=<n>`` sub-folders of ``path``, ascending.

    A batch that is still being written has no ``_SUCCESS`` file and isn't listed.
    """
    return sorted(int(n.split("=", 1)[1]) for n in paths.child_names(spark, path)
                  if n.startswith("batch_id=") and paths.exists(spark, f"{path}/{n}/_SUCCESS"))


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a folder (or one file) as they appear: Parquet, or
    tab-separated text where the path ends like a text file.

    The schema is taken from the files present when the stream is defined.
    """
    text = is_text(path)
    reader = spark.readStream.schema(read_raw(spark, path).schema)
    reader = reader.format("csv").options(**TEXT_OPTIONS) if text else reader.format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if paths.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, output_mode: str,
           batch: Callable[[DataFrame, int], None] | None = None,
           path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if batch is not None:
        return writer.foreachBatch(batch).start()
    return writer.format("parquet").start(path)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_upsert_log(spark: SparkSession, path: str, keys: list[str], schema: str, before: int | None = None) -> DataFrame:
    """The current table of an upsert log: the latest row of each key (empty if none yet).

    Grouping puts null keys in one group, so a null city is a key of its own. With
    ``before`` only batches below that number count.
    """
    folded = [n for n in batch_ids(spark, f"{path}/folded") if before is None or n < before][-1:]
    later = [n for n in batch_ids(spark, path) if (not folded or n > folded[0]) and (before is None or n < before)]
    parts = [(n, f"{path}/folded/batch_id={n}") for n in folded] + [(n, f"{path}/batch_id={n}") for n in later]
    if not parts:
        return spark.createDataFrame([], schema)
    log = None
    for n, folder in parts:
        rows = spark.read.schema(schema).parquet(folder).withColumn("_batch", F.lit(n))
        log = rows if log is None else log.unionByName(rows)
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def write_upserts(changed: DataFrame, path: str, batch_id: int, keys: list[str], schema: str) -> None:
    """Add a batch's changed rows to an upsert log, and fold the log when its turn has come."""
    _write_batch(changed, path, batch_id)
    if (batch_id + 1) % FOLD_EVERY == 0:
        _write_batch(read_upsert_log(changed.sparkSession, path, keys, schema, before=batch_id + 1), f"{path}/folded", batch_id)


def _upsert_log_batch(path: str, keys: list[str], schema: str) -> Callable[[DataFrame, int], None]:
    def write(changed: DataFrame, batch_id: int) -> None:
        write_upserts(changed, path, batch_id, keys, schema)
    return write


def start_batches(df: DataFrame, checkpoint: str, trigger: dict | None,
                  batch: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Hand each micro-batch of arriving rows to ``batch`` together with its number."""
    return _start(df, checkpoint, trigger, "append", batch)


def start_host_income(calendar: DataFrame, listings: DataFrame, table_path: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``(city, host_id, income)`` current as calendar rows arrive.

    Sold nights (``available = 'f'``, repeats counting again) join the fixed
    listings; the running sum per (city, host) is state, and each batch
    upserts the changed sums into the log at ``table_path``.
    """
    hosts = listings.select(F.col("id").alias("_lid"), "city", "host_id",
                            price_value("price").alias("price"))
    sold = calendar.where(F.col("available") == "f").select("listing_id", "date")
    income = (join_stream_to_dimension(sold, hosts, "listing_id", "_lid", ["date"])
              .groupBy("city", "host_id")
              .agg(F.sum("price").cast("double").alias("income")))
    return _start(income, checkpoint, trigger, "update",
                  _upsert_log_batch(table_path, ["city", "host_id"], HOST_INCOME_SCHEMA))


def start_monthly_review_counts(reviews: DataFrame, table_path: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Keep ``(listing_id, month, review_count)`` current as reviews arrive.

    A review sent again (same id) is dropped by keyed state on the id. No
    watermark is set, so a late review still counts in its own month.
    """
    counts = (reviews.dropDuplicates(["id"])
              .groupBy("listing_id", F.trunc("date", "month").alias("month"))
              .agg(F.count("*").alias("review_count")))
    return _start(counts, checkpoint, trigger, "update",
                  _upsert_log_batch(table_path, ["listing_id", "month"], MONTHLY_COUNTS_SCHEMA))


def start_review_landing(reviews: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append each review to ``table_path`` once, whatever is sent again.

    Keyed state on the review id drops repeats; rows without an id are kept
    once per distinct row. The Parquet file sink records committed files in
    its own log, so a batch retried after a failure is not written twice.
    """
    columns = reviews.columns
    keyed = reviews.withColumn(
        "_row", F.when(F.col("id").isNull(), F.to_json(F.struct(*columns))))
    unique = keyed.dropDuplicates(["id", "_row"]).drop("_row")
    return _start(unique, checkpoint, trigger, "append", path=table_path)


def start_top_guests(reviews: DataFrame, listings: DataFrame, table_path: str,
                     checkpoint: str, k: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Publish the ``k`` most active reviewers per city after every batch.

    Review counts per (city, reviewer) are state. Counts only grow, so a
    reviewer outside the top ``k`` whose count did not change cannot enter
    it: each batch ranks the previous top rows together with the changed
    counts and writes the new top table under ``batch_id=<n>``.
    """
    cities = listings.select(F.col("id").alias("_lid"), "city")
    counts = (join_stream_to_dimension(reviews.select("listing_id", "reviewer_id"), cities, "listing_id", "_lid",
                                       ["reviewer_id"])
              .groupBy("city", "reviewer_id").agg(F.count("*").alias("review_count")))
    keys = ["city", "reviewer_id"]

    def publish(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        earlier = [b for b in batch_ids(spark, table_path) if b < batch_id]
        candidates = changed
        if earlier:
            previous = spark.read.parquet(f"{table_path}/batch_id={earlier[-1]}")
            # Null-safe anti-join: a null city is a group of its own.
            cond = [previous[c].eqNullSafe(changed[c]) for c in keys]
            candidates = previous.join(changed, cond, "left_anti").unionByName(changed)
        top = top_per_group(candidates, ["city"],
                            [F.desc("review_count"), F.asc_nulls_first("reviewer_id")], k)
        _write_batch(top, table_path, batch_id)

    return _start(counts, checkpoint, trigger, "update", publish)


def read_latest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table written by the most recent finished batch under ``path`` (empty if none yet)."""
    ids = batch_ids(spark, path)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={ids[-1]}")
