"""Physical plan checks: no Python UDFs, pruned scans, broadcast dimensions."""

from __future__ import annotations

import re

import pytest

from railyard.plans import modeling, reports
from railyard.session import checkpoint_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["route_summary", "platform_daily", "delay_records", "recommendations",
                                  "demand_heatmap", "occupancy_histogram", "with_route", "expected_demand",
                                  "route_history", "approx_demand_percentile"])
def test_no_python_in_report_plans(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.class_occupancy(spark, sf001))
    read = re.search(r"ReadSchema: struct<(.*?)>", plan)[1]
    assert {c.split(":")[0] for c in read.split(",")} == {"coach_class", "occupancy_pct"}


def test_dimension_is_broadcast(spark, sf001):
    plan = _plan(reports.with_route(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_date_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.filter_dates(spark, sf001, "2024-01-01", "2024-01-31"))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(date,2024-01-01\)", plan)


def test_coach_scoring_is_a_column_expression(spark, sf001):
    plan = _plan(modeling.bulk_recommend(spark, sf001))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_only_local_sessions_make_a_checkpoint_folder():
    assert checkpoint_root("/shared/named", None, "yarn") == "/shared/named"
    assert checkpoint_root(None, "/shared/current", "yarn") == "/shared/current"
    assert "railyard-ckpt-" in checkpoint_root(None, None, "local[4]")
    for master in ("yarn", "spark://host:7077", "local-cluster[3,2,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(None, None, master)
