"""Market reports against the same reports stated in SQL, on the sample
tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest
from staylens.operators.tiles import map_tiles


def test_map_tiles_at_the_edges(spark):
    """Made-up positions: corners of the map, beyond it, and none."""
    rows = [(-180.0, 85.05, "$1"), (179.999999, -85.05, "$2"), (180.0, 0.0, "$4"), (0.0, 85.06, "$8"), (None, 0.0, "$16"), (0.0, 0.0, "?")]
    tiles = map_tiles(spark.createDataFrame(rows, "longitude double, latitude double, price string"), 1).collect()
    assert sorted(map(tuple, tiles)) == [(0, 0, 0, 3, 1.5), (1, 0, 0, 1, 1.0), (1, 1, 1, 2, 2.0)]
