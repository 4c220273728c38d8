"""Streaming jobs: the final tables equal the batch reports, also when the
input arrives as many files, in several runs that stop and resume."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from staylens.plans import people
from staylens.sources import REVIEW_SCHEMA, CALENDAR_SCHEMA, bind_columns, write_delimited
from staylens.sources.tables import SCRAPE_SCHEMA
from staylens.streaming import history
from staylens.streaming import incremental as inc
from staylens.streaming import jobs
from tests.conftest import assert_same_rows, rows_of_spark

CASES = [
    (jobs.reviews_stream_top_guests, people.TOP_GUESTS_BY_CITY_SQL),
    (jobs.calendar_stream_host_income, people.HOST_INCOME_SQL),
    (jobs.reviews_stream_monthly_counts, jobs.REVIEWS_MONTHLY_COUNTS_SQL),
    (jobs.reviews_stream_dedup, jobs.REVIEWS_DEDUP_SQL),
    (jobs.scrapes_stream_listing_history, jobs.LISTING_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_final_table_matches_batch_sql(spark, check_sql, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    check_sql(job(spark, path), sql, path)


def _split(spark, table, folder, parts):
    """Write ``table`` as ``parts`` files in ``folder``, rows keeping file order."""
    files = []
    n = table.count()
    indexed = table.withColumn("_i", F.monotonically_increasing_id())
    ordered = indexed.orderBy("_i").collect()
    step = -(-n // parts)
    for p in range(parts):
        chunk = [r[:-1] for r in ordered[p * step:(p + 1) * step]]
        if chunk:
            out = f"{folder}/part-{p:03d}"
            spark.createDataFrame(chunk, table.schema).coalesce(1).write.parquet(out)
            files.append(out)
    return files


def test_resume_after_stop_counts_each_row_once(spark, odd_dir, tmp_path):
    """Two runs over a growing folder, sharing one checkpoint, give the batch result."""
    reviews = spark.read.parquet(f"{odd_dir}/reviews.parquet")
    listings = spark.read.parquet(f"{odd_dir}/listings.parquet")
    staging = str(tmp_path / "staging")
    parts = _split(spark, reviews, staging, 6)
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "top"), str(tmp_path / "ckpt")
    dedup_out, dedup_ckpt = str(tmp_path / "dedup"), str(tmp_path / "dedup_ckpt")
    counts_out, counts_ckpt = str(tmp_path / "counts"), str(tmp_path / "counts_ckpt")

    def run():
        stream = bind_columns(inc.read_stream(spark, str(landing), max_files_per_trigger=1),
                              REVIEW_SCHEMA)
        for q in [inc.start_top_guests(stream, listings, out, ckpt),
                  inc.start_review_landing(stream, dedup_out, dedup_ckpt),
                  inc.start_monthly_review_counts(stream, counts_out, counts_ckpt)]:
            q.awaitTermination()

    for i, part in enumerate(parts):
        # Each part folder holds one data file; copy it in under a unique name.
        data = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        shutil.copy(f"{part}/{data}", landing / f"{i:03d}.parquet")
        if i in (2, len(parts) - 1):
            run()

    assert len(inc.batch_ids(spark, out)) == len(parts)
    expected_top = people.top_guests_by_city(spark, odd_dir)
    got_top = inc.read_latest_batch(spark, out, jobs.TOP_GUESTS_SCHEMA)
    assert_same_rows(rows_of_spark(got_top), rows_of_spark(expected_top))
    landed = spark.read.parquet(dedup_out)
    assert landed.count() == reviews.distinct().count() == landed.distinct().count()
    counts = inc.read_upsert_log(spark, counts_out, ["listing_id", "month"],
                                 jobs.MONTHLY_COUNTS_SCHEMA)
    expected = (reviews.dropDuplicates(["id"])
                .groupBy("listing_id", F.trunc("date", "month").alias("month")).count())
    assert_same_rows(rows_of_spark(counts), rows_of_spark(expected))


def test_host_income_stream_over_many_files(spark, sf_dir, tmp_path):
    calendar = spark.read.parquet(f"{sf_dir}/calendar.parquet")
    listings = spark.read.parquet(f"{sf_dir}/listings.parquet")
    folder = str(tmp_path / "calendar")
    calendar.repartition(5).write.parquet(folder)
    stream = bind_columns(inc.read_stream(spark, folder, max_files_per_trigger=2), CALENDAR_SCHEMA)
    inc.start_host_income(stream, listings, str(tmp_path / "t"), str(tmp_path / "c")).awaitTermination()
    got = inc.read_upsert_log(spark, str(tmp_path / "t"), ["city", "host_id"], jobs.HOST_INCOME_SCHEMA)
    assert len(inc.batch_ids(spark, str(tmp_path / "t"))) >= 3
    assert_same_rows(rows_of_spark(got), rows_of_spark(people.host_income(spark, sf_dir)))


def test_unfinished_batch_is_not_published(spark, tmp_path):
    """A half-written batch leaves the finished one in place."""
    table = str(tmp_path / "t")
    spark.createDataFrame([("Alder", 1, 5)], jobs.TOP_GUESTS_SCHEMA).write.parquet(f"{table}/batch_id=0")
    os.makedirs(f"{table}/batch_id=1/_temporary")
    assert inc.read_latest_batch(spark, table, jobs.TOP_GUESTS_SCHEMA).count() == 1
    assert inc.read_upsert_log(spark, table, ["city", "reviewer_id"], jobs.TOP_GUESTS_SCHEMA).count() == 1


def test_stream_of_tab_separated_text(spark, odd_dir, tmp_path):
    reviews = spark.read.parquet(f"{odd_dir}/reviews.parquet")
    write_delimited(reviews.select([F.col(c).cast("string") for c in reviews.columns]), str(tmp_path / "reviews.tsv"), sep="\t")
    landed = jobs.reviews_stream_dedup(spark, str(tmp_path))
    assert_same_rows(rows_of_spark(landed), rows_of_spark(reviews.distinct()))


def test_listing_history_from_tab_separated_text(spark, odd_dir, tmp_path):
    scrapes = spark.read.parquet(f"{odd_dir}/listing_scrapes.parquet").drop("description").withColumn("description", F.lit("same"))
    write_delimited(scrapes.select([F.col(c).cast("string") for c in scrapes.columns]), str(tmp_path / "listing_scrapes.tsv"), sep="\t")
    scrapes.write.parquet(str(tmp_path / "stored" / "listing_scrapes.parquet"))
    text, stored = (jobs.scrapes_stream_listing_history(spark, str(d)) for d in (tmp_path, tmp_path / "stored"))
    assert_same_rows(rows_of_spark(text), rows_of_spark(stored))


def test_listing_history_in_any_order_and_after_a_stop(spark, tmp_path):
    """Made-up scrapes of two listings, newest first and one at a time, with a stop after each."""
    def row(capture, day, listing, price, name="Loft"):
        return (capture, f"2024-0{day}-01", listing, name, 7, "Ann", "Delft", "Private room", price, None, 1, 52.0, 4.4, "{TV}", "a\\b")

    columns = ["capture_id", "scrape_date", "id", "name", "host_id", "host_name", "city", "room_type", "price",
               "reviews_per_month", "beds", "latitude", "longitude", "amenities", "description", "availability_365"]
    scrapes = [row(1, 1, 1, "$10"), row(2, 2, 1, "$10"), row(3, 3, 1, "$12"), row(4, 3, 1, "$11"), row(5, 4, 1, "$10"),
               row(6, 2, 2, None), row(7, 4, 2, None), row(8, 5, 1, "$10")]
    want = [(1, "2024-01-01", "2024-03-01", "2024-02-01", "$10"), (1, "2024-03-01", "2024-04-01", "2024-03-01", "$11"),
            (1, "2024-04-01", None, "2024-05-01", "$10"), (2, "2024-02-01", None, "2024-04-01", None)]
    for name, order in {"forward": scrapes, "backward": scrapes[::-1], "mixed": scrapes[::2] + scrapes[1::2] + scrapes[:3]}.items():
        landing = tmp_path / name
        landing.mkdir()
        table, checkpoint = str(tmp_path / f"{name}-table"), str(tmp_path / f"{name}-checkpoint")
        schema = ", ".join(f"{c} {SCRAPE_SCHEMA[c]}" for c in columns)
        for i, s in enumerate(order):
            typed = spark.createDataFrame([[None if v is None else str(v) for v in (*s, 9)]], ", ".join(f"{c} string" for c in columns))
            bind_columns(typed, SCRAPE_SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
            if i % 3 == 0 or i == len(order) - 1:
                stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(landing))
                history.start_listing_history(stream, table, checkpoint).awaitTermination()
        got = history.read_listing_history(spark, table).select("id", "valid_from", "valid_to", "last_seen", "price")
        assert_same_rows(rows_of_spark(got), want)
        # The folded table stands in for the batches before it.
        assert len(inc.batch_ids(spark, f"{table}/folded")) == (1 if len(order) > 9 else 0)
