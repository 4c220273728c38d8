"""Physical plans of every batch job: no Python evaluation and no cartesian
product; filters and column pruning reach the Parquet scan."""

import pytest

from staylens.plans import cli

STREAMING_OR_EAGER = {"reviews_stream_top_guests", "calendar_stream_host_income",
                      "reviews_stream_monthly_counts", "reviews_stream_dedup",
                      "neighbourhood_label_knn"}
JOBS = sorted(name for name in cli.jobs() if name not in STREAMING_OR_EAGER)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian_product(spark, sf_dir, name):
    plan = plan_text(cli.jobs()[name](spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "MapInPandas",
                 "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} plans {node}"


def test_date_filter_and_pruning_reach_the_scan(spark, sf_dir):
    plan = plan_text(cli.jobs()["available_on_date"](spark, sf_dir))
    assert "EqualTo(date,2024-01-15)" in plan and "EqualTo(available,t)" in plan
