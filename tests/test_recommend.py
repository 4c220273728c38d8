"""Alternative listings against brute-force SQL, plus boundary cases for
price, radius and amenities on hand-made listings."""

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from staylens.functions import amenity_set, haversine_km, price_value
from staylens.operators import recommend as rec
from staylens.plans import recommend

CASES = [
    (recommend.anchor_listing, recommend.ANCHOR_LISTING_SQL),
    (recommend.parsed_prices, recommend.PARSED_PRICES_SQL),
    (recommend.amenity_sets, recommend.AMENITY_SETS_SQL),
    (recommend.comparable_listings, recommend.COMPARABLE_LISTINGS_SQL),
    (recommend.listings_within_radius, recommend.LISTINGS_WITHIN_RADIUS_SQL),
    (recommend.amenity_overlap, recommend.AMENITY_OVERLAP_SQL),
    (recommend.alternative_listings, recommend.ALTERNATIVE_LISTINGS_SQL),
    (recommend.alternative_listings_all_anchors, recommend.ALTERNATIVE_LISTINGS_ALL_ANCHORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, check_sql, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    check_sql(job(spark, path), sql, path)


LISTING_COLS = "id long, name string, room_type string, price string, latitude double, " \
               "longitude double, amenities string"
# Made-up listings around one anchor (id 1).
LISTINGS = [
    (1, "Loft", "Entire home", "$100.00", 40.010, -74.010, '{TV,"Cable TV",Wifi}'),
    (2, "Studio", "Entire home", "$105.00", 40.012, -74.010, "{TV,Wifi}"),
    (3, "Villa", "Entire home", "$1,200.00", 40.010, -73.990, "{TV,Pool}"),
    (4, "Nook", "Private room", "$50.00", 40.010, -74.000, "{}"),
    (5, "Flat", "Entire home", "$90.00", 40.015, -74.015, "{Wifi}"),
    (6, "Cabin", "Entire home", "$105.01", 40.011, -74.010, "{TV,TV, TV,tv}"),
    (7, "Junk", "Entire home", "n/a", 40.011, -74.010, None),
    (8, "Nowhere", "Entire home", "$10.00", None, -74.010, "{Wifi}"),
]
CALENDAR = [(i, "2024-01-05", "t") for i in range(1, 9)] + [(2, "2024-01-05", "t")]


def _tables(spark):
    listings = spark.createDataFrame(LISTINGS, LISTING_COLS)
    calendar = spark.createDataFrame(CALENDAR, "listing_id long, date string, available string") \
        .withColumn("date", F.col("date").cast("date"))
    return listings, calendar


def test_price_ceiling_is_exact_and_repeats_repeat(spark):
    listings, calendar = _tables(spark)
    out = rec.alternative_listings(listings, calendar, 1, "2024-01-05", 5, 2.0, 10).collect()
    # 105.00 is exactly 5% above 100.00 and stays; 105.01 is one cent over.
    assert [(r.id, r.common_amenities) for r in out] == [(2, 2), (2, 2), (5, 1)]
    assert out[0].distance_km == pytest.approx(0.222453, abs=1e-6)


def test_unknown_anchor_gives_no_rows(spark):
    listings, calendar = _tables(spark)
    assert rec.alternative_listings(listings, calendar, 99, "2024-01-05", 5, 2.0, 10).count() == 0
    assert rec.amenity_overlap(listings, 99).count() == 0
    assert rec.alternative_listings(listings, calendar, 7, "2024-01-05", 5, 2.0, 10).count() == 0


def test_amenity_sets_keep_case_and_spaces(spark):
    listings, _ = _tables(spark)
    sets = {r.id: r.a for r in listings.select("id", amenity_set("amenities").alias("a")).collect()}
    assert sets[6] == [" TV", "TV", "tv"] and sets[4] == [] and sets[7] == []


def test_prices(spark):
    df = spark.createDataFrame([("$1,200.00",), ("",), ("n/a",), ("$",), ("TBD",), (None,), ("$0.00",)],
                               "p string")
    got = [r.v for r in df.select(price_value("p").alias("v")).collect()]
    assert [None if v is None else float(v) for v in got] == [1200.0, None, None, None, None, None, 0.0]


def test_distances(spark):
    df = spark.createDataFrame([(40.0, -74.0, 40.0, -74.0), (0.0, 0.0, 1.0, 0.0),
                                (0.0, 0.0, 0.0, 180.0), (10.0, 179.9, 10.0, -179.9),
                                (None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    got = [r.x for r in df.select(haversine_km("a", "b", "c", "d").alias("x")).collect()]
    assert got[0] == 0 and got[1] == pytest.approx(111.226343, abs=1e-6)
    assert got[2] == pytest.approx(math.pi * 6372.8, rel=1e-9)
    assert got[3] == pytest.approx(21.9, rel=0.01) and got[4] is None
    swapped = df.select(haversine_km("c", "d", "a", "b").alias("x")).collect()
    assert [r.x for r in swapped][:4] == pytest.approx(got[:4])


@pytest.mark.parametrize("km", [0.1, 1.0, 3.0, 50.0])
def test_all_anchors_equals_one_anchor_at_a_time(spark, km):
    """The sphere-grid join finds exactly the candidates a per-anchor scan finds."""
    listings, calendar = _tables(spark)
    every = rec.alternatives_for_all(listings, calendar, "2024-01-05", 20, km, 3).collect()
    got = sorted((r.anchor_id, r.id, r.rank) for r in every)
    expected = []
    for anchor in [1, 2, 3, 4, 5, 6]:
        single = rec.alternative_listings(listings, calendar.dropDuplicates(), anchor,
                                          "2024-01-05", 20, km, 3).collect()
        expected += [(anchor, r.id, i + 1) for i, r in enumerate(single)]
    assert got == sorted(expected)


def test_wider_radius_never_removes_candidates(spark):
    listings, _ = _tables(spark)
    near = {r.id for r in rec.listings_within_radius(listings, 1, 0.5).collect()}
    far = {r.id for r in rec.listings_within_radius(listings, 1, 5.0).collect()}
    assert near <= far and 1 in near and 8 not in far


def test_a_crowded_place_is_compared_in_blocks(spark, monkeypatch):
    """Made-up listings that fill several blocks and have more amenities than one matrix has columns."""
    monkeypatch.setattr(rec, "BLOCK", 100)
    rng = np.random.default_rng(3)
    rows = [(int(i), "x", "Entire home", f"${rng.integers(50, 150)}.00", 52 + rng.normal() * 0.02, 4.9 + rng.normal() * 0.03,
             "{" + ",".join(f"a{v}" for v in {*rng.integers(0, 12, 6), *rng.integers(0, 3000, 15)}) + "}") for i in rng.permutation(400)]
    listings = spark.createDataFrame(rows, LISTING_COLS)
    calendar = spark.createDataFrame([(i, dt.date(2024, 1, 5), "t") for i in range(0, 400, 2)], "listing_id long, date date, available string")
    got = {(r.anchor_id, r.rank): (r.id, r.common_amenities) for r in
           rec.alternatives_for_all(listings, calendar, "2024-01-05", 20, 3.0, 5).collect()}

    lat, lon = np.array([r[4:6] for r in rows]).T
    sets, price = [set(r[6][1:-1].split(",")) for r in rows], [int(r[3][1:-3]) for r in rows]
    expected = {}
    for i, row in enumerate(rows):
        near = np.flatnonzero(rec._haversine(lat[i], lon[i], lat, lon) <= 3.0)
        found = sorted((-len(sets[i] & sets[j]), rows[j][0]) for j in near
                       if j != i and rows[j][0] % 2 == 0 and price[j] * 100 <= price[i] * 120)
        expected |= {(row[0], rank): (other, -n) for rank, (n, other) in enumerate(found[:5], 1)}
    assert got == expected


def test_only_the_best_leave_a_block():
    """However many candidates an anchor meets, no more than ``k`` of them are passed on."""
    n = 1000
    block = pa.table({"id": np.arange(n), "price": np.ones(n), "latitude": np.full(n, 52.0), "longitude": np.full(n, 4.9),
                      "cents": np.ones(n, int), "most_cents": np.ones(n, int), "amenities": pa.array([["TV"]] * n)})
    best = rec._best_of_block(3.0, 10)(block, block)
    assert best.num_rows == 10 * n
    assert set(best.filter(pc.equal(best["anchor_id"], 500))["id"].to_pylist()) == set(range(10))
