"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import math

import pytest

from epistats import jobs
from tests.support import duck_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_counties_within_five_percent(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = {r["Province_State"]: r["counties_estimate"] for r in jobs.approx_distinct_counties_by_state(spark, folder).collect()}
    _, exact = duck_rows(folder, "SELECT Province_State, COUNT(DISTINCT UID) FROM county_daily GROUP BY 1")
    assert len(got) == len(exact)
    for state, n in exact:
        assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_new_case_quantiles_rank_error(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = jobs.approx_new_cases_quantiles(spark, folder).collect()
    _, values = duck_rows(folder, "SELECT WHO_Region, New_cases FROM daily_country")
    groups: dict = {}
    for region, v in values:
        groups.setdefault(region, []).append(v)
    assert {r["WHO_Region"] for r in rows} == set(groups)
    for r in rows:
        ordered = sorted(groups[r["WHO_Region"]])
        n = len(ordered)
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            target = math.ceil(q * n)
            value = r[col]
            lo = sum(1 for x in ordered if x < value) + 1
            hi = sum(1 for x in ordered if x <= value)
            assert value in ordered
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["WHO_Region"], col, value, target, lo, hi)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_heavy_countries_bounds(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = {r["Country"]: r["rows_estimate"] for r in jobs.approx_heavy_countries(spark, folder).collect()}
    _, exact = duck_rows(folder, "SELECT Country_region, COUNT(*) FROM daily_country GROUP BY 1")
    n = sum(c for _, c in exact)
    counts = dict(exact)
    for country, c in counts.items():
        if c >= 0.01 * n:
            assert country in got
        if c < 0.009 * n:
            assert country not in got
    for country, est in got.items():
        assert abs(est - counts[country]) <= 0.001 * n
