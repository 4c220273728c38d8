"""Properties that must hold for any input: checked on generated points and
on the sample tables split into different numbers of partitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylens.operators import spatial
from staylens.plans import people
from tests.conftest import rows_of_spark

# Made-up boundaries: a concave square with a notch and a square with a hole.
NOTCHED = ('{"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [1, 1], [0, 2], '
           '[0, 0]]]}')
HOLED = ('{"type": "Polygon", "coordinates": [[[3, 0], [5, 0], [5, 2], [3, 2], [3, 0]], '
         '[[3.5, 0.5], [4.5, 0.5], [4.5, 1.5], [3.5, 1.5], [3.5, 0.5]]]}')
REVERSED = ('{"type": "Polygon", "coordinates": [[[0, 0], [0, 2], [1, 1], [2, 2], [2, 0], '
            '[0, 0]]]}')

coordinate = st.one_of(st.floats(-0.5, 5.5, allow_nan=False),
                       st.sampled_from([0.0, 1.0, 2.0, 3.0, 3.5, 4.5, 5.0]), st.none())
points = st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=25)


def _assign(spark, pts, geometry_a, cell):
    df = spark.createDataFrame([(i, y, x) for i, (x, y) in enumerate(pts)],
                               "id long, latitude double, longitude double")
    feats = spark.createDataFrame([(0, "a", None, geometry_a), (1, "b", None, HOLED)],
                                  "feature_idx int, neighbourhood string, "
                                  "neighbourhood_group string, geometry string")
    return sorted((r.id, r.feature_idx) for r in
                  spatial.assign_neighbourhoods(df, feats, cell=cell).collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(pts=points)
def test_assignment_ignores_cell_size_and_ring_direction(spark, pts):
    fine = _assign(spark, pts, NOTCHED, 0.3)
    assert len(fine) == len(pts)
    assert fine == _assign(spark, pts, NOTCHED, 2.5)
    assert fine == _assign(spark, pts, REVERSED, 0.7)


def test_results_do_not_depend_on_partitioning(spark, sf_dir, tmp_path):
    for parts in (1, 7):
        for name in ("listings", "calendar", "reviews"):
            (spark.read.parquet(f"{sf_dir}/{name}.parquet").repartition(parts)
             .write.mode("overwrite").parquet(str(tmp_path / f"p{parts}" / f"{name}.parquet")))
    one = rows_of_spark(people.guest_activity(spark, str(tmp_path / "p1")))
    seven = rows_of_spark(people.guest_activity(spark, str(tmp_path / "p7")))
    assert sorted(one, key=str) == sorted(seven, key=str)
    one = rows_of_spark(people.host_portfolio(spark, str(tmp_path / "p1")))
    seven = rows_of_spark(people.host_portfolio(spark, str(tmp_path / "p7")))
    assert sorted(one, key=str) == sorted(seven, key=str)
