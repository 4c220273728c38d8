"""Reports stay exact when one listing holds a third of all reviews and
calendar rows, with broadcasts switched off so every join shuffles and the
hot listing lands in one join partition."""

import re

import pytest
from pyspark.sql import functions as F

from staylens.plans import people

TABLES = ["listings", "calendar", "reviews", "neighbourhoods", "neighbourhood_labels",
          "listing_neighbourhoods"]


@pytest.fixture(scope="module")
def skewed_dir(spark, sf_dir, tmp_path_factory):
    """A copy of the sample where every third review and calendar row is moved
    to one listing (a made-up hot key)."""
    out = tmp_path_factory.mktemp("skewed")
    hot = spark.read.parquet(f"{sf_dir}/listings.parquet").agg(F.min("id")).first()[0]
    for name in TABLES:
        df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        if name in ("reviews", "calendar"):
            key = "listing_id"
            df = df.withColumn(key, F.when(F.xxhash64(*df.columns) % 3 == 0, F.lit(hot))
                               .otherwise(F.col(key)))
        df.write.parquet(str(out / f"{name}.parquet"))
    return str(out)


@pytest.fixture
def shuffle_joins(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_guest_activity_reads_reviews_in_full_once(spark, skewed_dir, shuffle_joins):
    plan = people.guest_activity(spark, skewed_dir)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\].*reviews\.parquet", plan)
    columns = sorted(sorted(re.sub(r"#\d+L?", "", c) for c in s.split(",")) for s in scans)
    assert [c for c in columns if c != ["listing_id"]] == [["date", "listing_id", "reviewer_id"]]
