"""The hot-key-aware join returns exactly the rows of a plain join."""

import pytest
from pyspark.sql import functions as F

from staylens.operators.skew import hot_keys, join_facts_to_dimension, join_stream_to_dimension
from tests.conftest import rows_of_spark


@pytest.fixture(params=["broadcast", "split"])
def join_path(spark, request):
    """Run each test once with a broadcastable dimension and once with broadcasting off."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if request.param == "split":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_same_rows_as_plain_join(spark, join_path):
    # Made-up facts: key 1 holds most rows, key 9 has no dimension row, one key is null.
    facts = spark.createDataFrame([(1, i) for i in range(60)] + [(2, 0), (3, 1), (9, 2), (None, 3)],
                                  "k long, v long")
    dims = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "dk long, name string")
    for how in ("inner", "left"):
        got = join_facts_to_dimension(facts, dims, "k", "dk", how, max_hot_keys=4)
        plain = facts.join(dims, F.col("k") == F.col("dk"), how)
        assert sorted(rows_of_spark(got), key=str) == sorted(rows_of_spark(plain), key=str)


def test_hot_keys_are_bounded(spark):
    facts = spark.createDataFrame([(i % 7,) for i in range(700)] + [(0,)] * 300, "k long")
    assert sorted(r.k for r in hot_keys(facts, "k", 3).collect()) == [0]
    assert hot_keys(facts, "k", 100).count() <= 100


def test_hot_keys_are_dealt_over_tasks(spark, join_path):
    """A made-up key with 900 of 1000 rows is cut into pieces of a twentieth of them, and no row is lost or repeated."""
    facts = spark.createDataFrame([(1, i) for i in range(900)] + [(i, i) for i in range(2, 102)], "k long, v long")
    assert [(r.k, r.pieces) for r in hot_keys(facts, "k", 20).collect()] == [(1, 18)]
    dims = spark.createDataFrame([(i, str(i)) for i in range(102)], "dk long, name string")
    for arriving in (join_facts_to_dimension(facts, dims, "k", "dk", max_hot_keys=20),
                     join_stream_to_dimension(facts, dims, "k", "dk", ["v"], copies=4)):
        assert arriving.columns == ["k", "v", "dk", "name"] and arriving.where("name = k").count() == 1000
