"""Neighbourhood assignment and its reports against a brute-force SQL
statement that tests every listing against every boundary feature."""

import pytest
from pyspark.sql import functions as F

from staylens.functions.polygon import feature_edges, strictly_inside
from staylens.operators import spatial
from staylens.plans import neighbourhoods as nb

CASES = [
    (nb.neighbourhood_polygons, nb.NEIGHBOURHOOD_POLYGONS_SQL),
    (nb.neighbourhood_assignment, nb.NEIGHBOURHOOD_ASSIGNMENT_SQL),
    (nb.neighbourhood_assignment_first_ring, nb.NEIGHBOURHOOD_ASSIGNMENT_FIRST_RING_SQL),
    (nb.neighbourhood_label_agreement, nb.NEIGHBOURHOOD_LABEL_AGREEMENT_SQL),
    (nb.membership_assignment_agreement, nb.MEMBERSHIP_ASSIGNMENT_AGREEMENT_SQL),
    (nb.neighbourhood_amenities_export, nb.NEIGHBOURHOOD_AMENITIES_EXPORT_SQL),
    (nb.neighbourhood_market_report, nb.NEIGHBOURHOOD_MARKET_REPORT_SQL),
    (nb.neighbourhood_label_knn, nb.NEIGHBOURHOOD_LABEL_KNN_SQL),
    (nb.neighbourhood_occupancy, nb.NEIGHBOURHOOD_OCCUPANCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, check_sql, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    check_sql(job(spark, path), sql, path)


SQUARE = "[[-74.02, 40.0], [-74.0, 40.0], [-74.0, 40.02], [-74.02, 40.02], [-74.02, 40.0]]"
# Made-up boundaries: West and East share the edge at longitude -74.0; North
# is a Polygon with a hole; Twin has two detached parts; Over overlaps West.
FEATURES = [
    (0, "West", None, '{"type": "MultiPolygon", "coordinates": [[' + SQUARE + ']]}'),
    (1, "East", "B", '{"type": "MultiPolygon", "coordinates": [[[[-74.0, 40.0], [-73.98, 40.0], '
                     '[-73.98, 40.02], [-74.0, 40.02], [-74.0, 40.0]]]]}'),
    (2, "North", None, '{"type": "Polygon", "coordinates": [[[-74.02, 40.1], [-73.98, 40.1], '
                       '[-73.98, 40.14], [-74.02, 40.14], [-74.02, 40.1]], [[-74.01, 40.11], '
                       '[-73.99, 40.11], [-73.99, 40.13], [-74.01, 40.13], [-74.01, 40.11]]]}'),
    (3, "Twin", None, '{"type": "MultiPolygon", "coordinates": [[[[10, 10], [10.01, 10], [10.01, 10.01], '
                      '[10, 10.01], [10, 10]]], [[[20, 20], [20, 20.01], [20.01, 20.01], [20.01, 20], '
                      '[20, 20]]]]}'),
    (4, "Over", None, '{"type": "MultiPolygon", "coordinates": [[[[-74.03, 40.005], [-74.01, 40.005], '
                      '[-74.01, 40.015], [-74.03, 40.015], [-74.03, 40.005]]]]}'),
    (5, "Bad", None, "not json"),
]
POINTS = [
    (1, 40.01, -74.01, "West", 0),      # inside West and Over: the lower index wins
    (2, 40.01, -73.99, "East", 1),
    (3, 40.01, -74.0, None, None),      # on the shared edge
    (4, 40.0, -74.01, None, None),      # on the bottom edge
    (5, 40.02, -74.02, None, None),     # on a vertex
    (6, 40.105, -74.0, "North", 2),     # in the ring around the hole
    (7, 40.12, -74.0, None, None),      # in the hole
    (8, 20.005, 20.005, "Twin", 3),         # second part
    (9, 10.005, 10.005, "Twin", 3),
    (10, None, -74.01, None, None),
    (11, 40.01, None, None, None),
    (12, 50.0, 50.0, None, None),
    (13, 40.01, -74.025, "Over", 4),
    (14, 40.01, -74.0, None, None),     # repeated position, repeated row below
    (14, 40.01, -74.0, None, None),
]


def _features(spark):
    return spark.createDataFrame(FEATURES, "feature_idx int, neighbourhood string, "
                                           "neighbourhood_group string, geometry string")


def _points(spark):
    return spark.createDataFrame([p[:3] for p in POINTS], "id long, latitude double, longitude double")


@pytest.mark.parametrize("cell", [0.002, 0.01, 0.5, 7.0])
def test_edge_cases_at_any_cell_size(spark, cell):
    out = spatial.assign_neighbourhoods(_points(spark), _features(spark), cell=cell)
    got = sorted((r.id, r.neighbourhood, r.feature_idx) for r in out.collect())
    assert got == sorted((p[0], p[3], p[4]) for p in POINTS)


def test_matches_test_against_every_feature(spark):
    """The grid join equals testing each point against all features directly."""
    polys = spatial.neighbourhood_polygons(_features(spark)).where("polygons IS NOT NULL")
    edges = polys.select("feature_idx", feature_edges("polygons").alias("edges"))
    brute = (_points(spark).crossJoin(edges)
             .where(strictly_inside("edges", "longitude", "latitude"))
             .groupBy("id").agg(F.min("feature_idx").alias("f")))
    expected = {r.id: r.f for r in brute.collect()}
    got = spatial.assign_neighbourhoods(_points(spark), _features(spark), cell=0.003).collect()
    assert {r.id: r.feature_idx for r in got if r.feature_idx is not None} == expected


def test_ring_direction_does_not_matter(spark):
    reversed_square = SQUARE.replace("[[", "[").replace("]]", "]")
    pts = reversed_square.strip("[]").split("], [")
    ring = "[[" + "], [".join(reversed(pts)) + "]]"
    feats = spark.createDataFrame(
        [(0, "West", None, '{"type": "Polygon", "coordinates": [' + ring + ']}')],
        "feature_idx int, neighbourhood string, neighbourhood_group string, geometry string")
    out = spatial.assign_neighbourhoods(_points(spark), feats).where("id = 1").collect()
    assert out[0].neighbourhood == "West"


def test_first_ring_ignores_holes_and_parts(spark):
    out = spatial.assign_neighbourhoods(_points(spark), _features(spark), first_ring_only=True)
    got = {r.id: r.neighbourhood for r in out.collect()}
    assert got[7] == "North" and got[8] is None and got[9] == "Twin"


def test_unparseable_geometry_gives_nulls(spark):
    rows = spatial.neighbourhood_polygons(_features(spark)).where("feature_idx = 5").collect()
    assert rows[0].geometry_type is None and rows[0].polygons is None


def _haversine(lat1, lon1, lat2, lon2):
    import math
    r = 0.017453292519943295
    a = (math.sin((lat2 - lat1) * r / 2) ** 2
         + math.cos(lat1 * r) * math.cos(lat2 * r) * math.sin((lon2 - lon1) * r / 2) ** 2)
    return 2 * 6372.8 * math.asin(math.sqrt(min(a, 1.0)))


def test_nearest_label_far_points_and_ties(spark):
    from staylens.operators.nearest import nearest_label
    listings = spark.createDataFrame([
        (1, 40.0, -74.0), (2, 40.0, -74.001), (3, 40.0, -73.999),  # 2 and 3 tie for 1
        (4, -33.9, 151.2),            # thousands of km from every label
        (5, None, -74.0),              # no position: no row
        (6, 40.0, -74.0),              # same spot as labelled 1
    ], "id long, latitude double, longitude double")
    labels = spark.createDataFrame([(1, "A"), (2, "B"), (2, "A2"), (3, "C"), (5, "X"), (9, "Z"),
                                    (3, None)], "id long, neighbourhood string")
    got = {r.id: (r.predicted_neighbourhood, r.nearest_id) for r in
           nearest_label(listings, labels).collect()}
    far = min((_haversine(-33.9, 151.2, 40.0, lon), tid, lab)
              for tid, lon, lab in [(1, -74.0, "A"), (2, -74.001, "A2"), (3, -73.999, "C")])
    assert got == {1: ("A2", 2), 2: ("A", 1), 3: ("A", 1), 4: (far[2], far[1]), 6: ("A", 1)}
    lone = nearest_label(listings, labels.where("id = 1")).collect()
    assert {r.id: r.nearest_id for r in lone}[1] is None


def test_large_feature_uses_a_coarse_level(spark):
    """A boundary 60 degrees wide is stored in few cells and still assigns exactly."""
    big = ('{"type": "Polygon", "coordinates": [[[-100, -30], [-40, -30], [-40, 30], '
           '[-70, 0], [-100, 30], [-100, -30]]]}')
    feats = spark.createDataFrame([(0, "Big", None, big)], "feature_idx int, neighbourhood string, "
                                                          "neighbourhood_group string, geometry string")
    cells = spatial.boundary_cells(spatial.neighbourhood_polygons(feats))
    assert cells.count() < 2000
    pts = spark.createDataFrame([(1, 0.0, -90.0), (2, 20.0, -70.0), (3, -30.0, -70.0),
                                 (4, 10.0, -45.0), (5, 0.0, -70.0)],
                                "id long, latitude double, longitude double")
    got = {r.id: r.feature_idx for r in spatial.assign_neighbourhoods(pts, feats).collect()}
    # 2 sits in the notch, 3 on the bottom edge, 5 on the notch's vertex.
    assert got == {1: 0, 2: None, 3: None, 4: 0, 5: None}


def test_nearest_label_compares_as_much_in_dense_areas(spark):
    """Four times the made-up listings in one square: each still meets about as many labels."""
    import numpy as np

    from staylens.operators.nearest import pairs_to_compare

    def met(n):
        places = np.random.default_rng(3).uniform(0, 0.05, (n, 2)).tolist()
        listings = spark.createDataFrame([(i, 52 + a, 5 + b) for i, (a, b) in enumerate(places)], "id long, latitude double, longitude double")
        return pairs_to_compare(listings, listings.selectExpr("id", "'x' AS neighbourhood"))[1].count() / n

    few = met(400)
    assert met(1600) < 1.5 * few and few < 150


def test_smallest_distances_are_found_without_sorting_pairs(spark, capsys):
    from staylens.operators.nearest import nearest_label

    listings = spark.createDataFrame([(i, 52.0, 4.9 + i / 1000) for i in range(5)], "id long, latitude double, longitude double")
    found = nearest_label(listings, listings.selectExpr("id", "'x' AS neighbourhood"))
    # Both neighbours of a listing are about equally far; the plan keeps one number per listing.
    assert {r.id: abs(r.nearest_id - r.id) for r in found.collect()} == dict.fromkeys(range(5), 1)
    found.explain()
    assert any("HashAggregate" in line and "partial_min(d" in line for line in capsys.readouterr().out.splitlines())
