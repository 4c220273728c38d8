"""Every operator on one small hand-built example with known answers.

Six made-up listings in two cities, a two-day calendar, seven reviews (one of
an unknown listing), two square neighbourhoods sharing an edge, four labels.
"""

import datetime as dt

import pytest

from staylens.operators import availability, people, recommend, spatial

LISTINGS = [
    (1, "Loft", 10, "Ann", "Alder", "Entire home", "$100.00", 1.4, 2, 40.010, -74.010,
     '{TV,"Cable TV",Wifi}', "Sunny loft, sunny deck."),
    (2, "Studio", 10, "Ann", "Alder", "Entire home", "$105.00", 0.7, 1, 40.012, -74.010,
     "{TV,Wifi}", "Quiet loft"),
    (3, "Villa", 11, "Bo", "Alder", "Entire home", "$1,200.00", None, 4, 40.010, -73.990,
     "{TV,Pool}", "2 quiet--rooms"),
    (4, "Nook", 12, "Cy", "Alder", "Private room", "$50.00", 2.1, 1, 40.010, -74.000, "{}", None),
    (5, "Flat", 13, "Di", "Alder", "Entire home", "$90.00", 0.7, None, 40.015, -74.015,
     "{Wifi}", "Café\nview"),
    (6, "Cabin", 14, "Ed", "Birch", "Private room", "$80.00", None, 1, 47.000, -122.000,
     "{Wifi}", "123"),
]
LISTING_SCHEMA = ("id long, name string, host_id long, host_name string, city string, "
                  "room_type string, price string, reviews_per_month double, beds int, "
                  "latitude double, longitude double, amenities string, description string")
CALENDAR = ([(i, dt.date(2024, 1, 5), "f" if i in (1, 4) else "t") for i in range(1, 7)]
            + [(i, dt.date(2024, 1, 6), "f") for i in (1, 2, 3, 5)])
REVIEWS = [(1, 100, "Pat"), (2, 100, "Pat"), (3, 101, "Sam"), (4, 102, "Lee"), (5, 103, "Kim"),
           (6, 100, "Pat"), (99, 104, "Max")]
WEST = "[[-74.02, 40.0], [-74.0, 40.0], [-74.0, 40.02], [-74.02, 40.02], [-74.02, 40.0]]"
EAST = "[[-74.0, 40.0], [-73.98, 40.0], [-73.98, 40.02], [-74.0, 40.02], [-74.0, 40.0]]"
FEATURES = [(0, "West", None, '{"type": "MultiPolygon", "coordinates": [[' + WEST + "]]}"),
            (1, "East", None, '{"type": "MultiPolygon", "coordinates": [[' + EAST + "]]}")]
LABELS = [(1, "West"), (2, "West"), (3, "West"), (4, "East")]


@pytest.fixture(scope="module")
def t(spark):
    class Tables:
        listings = spark.createDataFrame(LISTINGS, LISTING_SCHEMA)
        calendar = spark.createDataFrame(CALENDAR, "listing_id long, date date, available string")
        reviews = spark.createDataFrame(
            [(lid, i, dt.date(2024, 1, 1), rid, name, "ok") for i, (lid, rid, name)
             in enumerate(REVIEWS)],
            "listing_id long, id long, date date, reviewer_id long, reviewer_name string, "
            "comments string")
        features = spark.createDataFrame(FEATURES, "feature_idx int, neighbourhood string, "
                                                   "neighbourhood_group string, geometry string")
        labels = spark.createDataFrame(LABELS, "id long, neighbourhood string")
    return Tables


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_guests(t):
    assert rows(people.top_guests(t.listings, t.reviews), "city", "reviewer_id", "review_count") == [
        ("Alder", 100, 2), ("Alder", 101, 1), ("Alder", 102, 1), ("Birch", 100, 1)]
    top = people.top_spending_guest(t.listings, t.reviews).collect()
    assert [(r.reviewer_id, r.reviewer_name, r.total_price) for r in top] == [(101, "Sam", 1200.0)]


def test_neighbourhoods(t):
    assigned = spatial.assign_neighbourhoods(t.listings, t.features)
    assert rows(assigned, "id", "neighbourhood") == [
        (1, "West"), (2, "West"), (3, "East"), (4, None), (5, "West"), (6, None)]
    agreement = spatial.label_agreement(assigned, t.labels).first()
    assert (agreement.total, agreement.matched, agreement.match_ratio) == (4, 2, 0.5)
    roll_up = {r.neighbourhood: r.amenities
               for r in spatial.amenities_by_neighbourhood(assigned).collect()}
    assert roll_up == {"West": ["Cable TV", "TV", "Wifi"], "East": ["Pool", "TV"], None: ["Wifi"]}


def test_distances_and_recommendation(t):
    near = dict(rows(recommend.listings_within_radius(t.listings, 1, 2.0), "id", "distance_km"))
    assert near[1] == 0
    assert [near[i] for i in (2, 5, 3)] == pytest.approx([0.222453, 0.700507, 1.703837], abs=1e-6)
    assert 6 not in near
    alt = recommend.alternative_listings(t.listings, t.calendar, 1, "2024-01-05", 5, 2.0, 10)
    assert [(r.id, r.common_amenities) for r in alt.collect()] == [(2, 2), (5, 1)]


def test_occupancy(t):
    occ = {r.listing_id: (r.sold_nights, r.free_nights)
           for r in availability.listing_occupancy(t.calendar).collect()}
    assert occ == {1: (2, 0), 2: (1, 1), 3: (1, 1), 4: (1, 0), 5: (1, 1), 6: (0, 1)}
