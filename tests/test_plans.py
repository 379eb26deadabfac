"""Physical plans have the shape that keeps the jobs fast on large inputs."""

from __future__ import annotations

import inspect

import pytest

from epistats import jobs

STORING = {"clean_daily_feed", "country_day_totals", "run_models_and_tests"}
NAMES = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in STORING
)
MODELS = ["country_profile", "country_weekly", "country_monthly", "monthly_country_grain"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", NAMES)
def test_no_row_at_a_time_python(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", MODELS)
def test_models_stay_in_the_jvm(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["weekly_top_k", "monthly_top_k", "county_hotspots_14day", "area_latest_report"])
def test_group_limits_run_before_the_shuffle(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["country_monthly", "monthly_country_grain", "unmatched_countries"])
def test_reference_sides_are_broadcast(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, folder):
    weekly = _plan(jobs.country_weekly(spark, folder))
    assert "Province_State" not in weekly.split("ReadSchema:")[1].split("\n")[0]
    first = _plan(jobs.county_first_case(spark, folder))
    assert "GreaterThan(Confirmed,0)" in first
    violations = _plan(jobs.active_identity_violations(spark, folder))
    assert "IsNotNull(Active)" in violations


def test_monthly_ranking_is_split_by_ranges(spark, folder):
    plan = _plan(jobs.country_monthly(spark, folder))
    assert "hashpartitioning(Month_date" in plan
    keys = [part.split(")")[0] for part in plan.split("hashpartitioning(Month_date")[1:]]
    assert all("," in k.rsplit(",", 1)[0] for k in keys), keys


def test_python_workers_need_no_package_on_their_path(data_root, scratch):
    import os
    import subprocess
    import sys
    from pathlib import Path

    code = f"""
import sys
sys.path.insert(0, {str(Path(jobs.__file__).resolve().parents[1])!r})
from pyspark.sql import SparkSession
from epistats import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("rows", jobs.doubling_time(spark, {data_root + "/sf0.001"!r}).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=scratch, env=env, capture_output=True, text=True, timeout=300)
    assert "rows " in done.stdout, done.stderr[-2000:]


@pytest.mark.parametrize("name", ["county_hotspots_14day", "unassigned_share_by_state", "county_geo_grid", "county_first_case", "county_profile"])
def test_raw_county_rows_are_hashed_not_sorted(spark, folder, name):
    """Going up from each scan, the first aggregate is a hash aggregate."""
    lines = _plan(getattr(jobs, name)(spark, folder)).splitlines()
    for at, line in enumerate(lines):
        if "FileScan" in line and "UID" in line and "Date" in line:
            above = [x for x in lines[:at] if "Aggregate" in x]
            assert "HashAggregate" in above[-1], above[-1]
