"""Typed readers, quarantine and orphan checks; readers also round-trip
tab-separated text written from the stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylens.operators import quality as q
from staylens.plans import quality
from staylens.sources import (
    read_calendar,
    read_listing_neighbourhoods,
    read_listings,
    read_reviews,
    write_delimited,
)
from tests.conftest import rows_of_spark

CASES = [
    (quality.typed_listings, quality.TYPED_LISTINGS_SQL),
    (quality.typed_calendar, quality.TYPED_CALENDAR_SQL),
    (quality.typed_reviews, quality.TYPED_REVIEWS_SQL),
    (quality.typed_neighbourhood_labels, quality.TYPED_NEIGHBOURHOOD_LABELS_SQL),
    (quality.typed_listing_neighbourhoods, quality.TYPED_LISTING_NEIGHBOURHOODS_SQL),
    (quality.invalid_listings, quality.INVALID_LISTINGS_SQL),
    (quality.orphan_references, quality.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, check_sql, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    check_sql(job(spark, path), sql, path)


def test_text_round_trip(spark, odd_dir, tmp_path):
    """Tables written as tab-separated text read back equal to the stored ones."""
    for name, reader in [("listings", read_listings), ("calendar", read_calendar),
                         ("reviews", read_reviews)]:
        stored = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        text = stored.select([F.col(c).cast("string") for c in stored.columns])
        out = str(tmp_path / f"{name}.tsv")
        write_delimited(text, out, sep="\t")
        back = reader(spark, out)
        assert sorted(rows_of_spark(back), key=str) == sorted(rows_of_spark(stored), key=str)


def test_readers_bind_by_name_and_keep_extra_columns(spark, tmp_path):
    path = tmp_path / "calendar.tsv"
    # Made-up calendar text with reordered and extra columns and a bad date.
    path.write_text("a.note\tavailable\tdate\tlisting_id\nx\tt\t2024-01-05\t7\ny\tf\tnot a date\tz\n")
    rows = read_calendar(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [(7, dt.date(2024, 1, 5), "t", "x"),
                                        (None, None, "f", "y")]
    with pytest.raises(ValueError):
        read_listings(spark, str(path))


def test_map_columns_named_by_position(spark, tmp_path):
    path = tmp_path / "map.tsv"
    path.write_text("listing.id\tarea\n1\tWest\n2\tO'Hara\n")
    rows = read_listing_neighbourhoods(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [(1, "West"), (2, "O'Hara")]


def test_quarantine_split_keeps_every_row(spark, odd_dir):
    listings = spark.read.parquet(f"{odd_dir}/listings.parquet")
    clean, rejected = q.split_valid(listings)
    assert clean.count() + rejected.count() == listings.count()


def test_jobs_read_tab_separated_folders(spark, odd_dir, tmp_path):
    """A folder of .tsv tables gives the same report as the Parquet folder."""
    from staylens.plans import people
    for name in ("listings", "calendar"):
        stored = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        text = stored.select([F.col(c).cast("string") for c in stored.columns])
        write_delimited(text, str(tmp_path / f"{name}.tsv"), sep="\t")
    got = rows_of_spark(people.host_income(spark, str(tmp_path)))
    expected = rows_of_spark(people.host_income(spark, odd_dir))
    assert sorted(got, key=str) == sorted(expected, key=str)
