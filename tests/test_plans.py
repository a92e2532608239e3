"""Plan checks: reports stay JVM-side, filters reach the scan, top-N uses group limits."""

import re

import pytest

from pacework.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("name", [
    "rolling_load", "load_daily", "weekly_summary", "weekly_intensity", "running_trends", "cycling_trends",
    "best_power_curve", "wellness_daily", "export_daily", "source_presence", "effective_targets",
])
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_trailing_window_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.weekly_summary(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(start_time_local), GreaterThanOrEqual(start_time_local" in plan


def _payloads(spark, data_root):
    from pacework.plans.context import JobContext

    return JobContext(spark, f"{data_root}/sf0.001").table("payloads")


def test_archive_picks_newest_with_group_limit(spark, data_root):
    from pacework.sources.archive import raw_archive

    assert "WindowGroupLimit" in _plan(raw_archive(_payloads(spark, data_root)))


def test_column_pruning_on_samples(spark, data_root):
    plan = _plan(jobs.best_power_curve(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "activity_samples" in line and "ReadSchema" in line]
    assert scan and "stride_len_cm" not in scan[0]


@pytest.mark.parametrize("name", ["recent_activities", "running_trends", "detail_backlog"])
def test_top_n_uses_group_limit(spark, data_root, name):
    assert "WindowGroupLimit" in _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))


def _planned_curves(samples):
    from pacework.operators.signals import power_curve

    curves = power_curve(samples)
    return curves, curves._jdf.queryExecution().executedPlan().toString()


def _steady_rides(spark):
    """Two rides at 100 W, sampled once a minute."""
    return spark.range(80).selectExpr("id % 2 AS activity_id", "7 + id % 2 AS athlete_id", "30D * (id - id % 2) AS elapsed_s", "100D AS power_w")


def test_power_curve_sorts_samples_once_and_lists_no_seconds(spark):
    curves, plan = _planned_curves(_steady_rides(spark))
    assert plan.count("Sort [") == 1 and "sequence(" not in plan and "Generate explode" not in plan
    assert {r["max_avg_power_w"] for r in curves.collect()} == {100.0}


def test_power_curve_deals_out_samples_that_lie_by_activity(spark):
    curves, plan = _planned_curves(_steady_rides(spark).repartition("activity_id"))
    assert re.search(r"hashpartitioning\(activity_id#\d+L, athlete_id#\d+L", plan)
    assert curves.count() == 18
