"""Hand-worked results over two small feeds that are made up for these tests.

The rows hold what is easily misread: an exact repeat, a correction, a day without
reports, a week that begins on Sunday, a tie, a name with a stray blank, missing
values, unplaced areas and names that only look like unassigned ones.
"""

from __future__ import annotations

import datetime as dt

import pytest

from epistats.plans import county, quality, trends
from epistats.schemas import COUNTY_DAILY, DAILY_COUNTRY


def _march(day: int) -> dt.date:
    return dt.date(2020, 3, day)  # the 1st, 8th and 15th are Sundays


NORTH = (_march(7), "Alpha", "North 1", 60, 1, 0, 59, 60, 1, 0, "East")
SOUTH = (_march(7), "Alpha", "South 2", 40, None, 0, None, 40, None, 0, "East")
CORRECTED = (_march(9), "Alpha", "North 1", 55, 2, 0, 50, -5, 1, 0, "east")
LATEST = (_march(15), "Alpha", "North 1", 155, 2, 0, 153, 100, 0, 0, "East")
BLANK = (_march(8), "Alpha ", None, 0, None, None, None, 0, None, None, None)
BLANK_LATEST = (_march(16), "Alpha ", None, 99, 3, 0, 96, 99, 3, 0, None)
DAILY = [LATEST, NORTH, SOUTH, CORRECTED, BLANK, BLANK_LATEST, NORTH]

TRENDS = {
    "rolling_7day_new_cases": [
        ("Alpha", _march(7 + i), new, week, week / 7)
        for i, (new, week) in enumerate([(100, 100), (0, 100), (-5, 95), (0, 95), (0, 95), (0, 95), (0, 95), (0, -5), (100, 95)])
    ]
    + [("Alpha ", _march(day), 99 * (day == 16), 99 * (day == 16), 99 * (day == 16) / 7) for day in range(8, 17)],
    "week_over_week_change": [
        ("Alpha", _march(1), 100, None, None),
        ("Alpha", _march(8), -5, 100, -105.0),
        ("Alpha", _march(15), 100, -5, -2100.0),
        ("Alpha ", _march(8), 0, None, None),
        ("Alpha ", _march(15), 99, 0, None),
    ],
    "peak_day_per_country": [("Alpha", _march(7), 100), ("Alpha ", _march(16), 99)],
    "first_case_dates": [("Alpha", _march(7), _march(7)), ("Alpha ", _march(16), None)],
    "epidemic_curve_alignment": [("Alpha", _march(7), 0, 100), ("Alpha", _march(9), 2, 55), ("Alpha", _march(15), 8, 155)],
    "area_latest_report": [LATEST, SOUTH, BLANK_LATEST],
    "death_ratio_by_country": [("Alpha", 195, 2, 100 * 2 / 195), ("Alpha ", 99, 3, 100 * 3 / 99)],
    "weekly_region_totals": [
        (_march(1), "East", 1, 100, 1, 0),
        (_march(8), "east", 1, -5, 1, 0),
        (_march(8), None, 1, 0, None, None),
        (_march(15), "East", 1, 100, 0, 0),
        (_march(15), None, 1, 99, 3, 0),
    ],
}
CHECKS = {
    "daily_exact_repeats": [(*NORTH, 2)],
    "active_identity_violations": [(*CORRECTED, -3)],
    "region_label_conflicts": [("Alpha", "East", 4), ("Alpha", "east", 1)],
}


def _county(uid: int, name: str | None, state: str, lat: float, lon: float, day: int, confirmed: int, deaths: int) -> tuple:
    return (uid, "US", "USA", 840, None, name, state, "US", lat, lon, f"{name}, {state}, US", _march(day), confirmed, deaths)


COUNTY = [
    _county(1, "Adams", "Ohio", 39.5, -83.2, 16, 20, 1),
    _county(1, "Adams", "Ohio", 39.5, -83.2, 7, 10, 0),
    _county(1, "Adams", "Ohio", 39.5, -83.2, 7, 10, 0),
    _county(1, "Adams", "Ohio", 39.5, -83.2, 9, 4, 1),
    _county(2, "Unassigned", "Ohio", 0.0, 0.0, 8, 6, 0),
    _county(3, None, "Ohio", 39.9, -83.9, 7, 0, 0),
    _county(3, None, "Ohio", 39.9, -83.9, 10, 0, 0),
    _county(4, "Out of OH", "Iowa", 0.0, 0.0, 8, 0, 0),
    _county(5, "out of town", "Iowa", -0.5, 0.5, 8, 5, 0),
]
COUNTIES = {
    "county_new_from_cumulative": [
        (1, _march(7), 10, 0, 10, 0),
        (1, _march(9), 4, 1, -6, 1),
        (1, _march(16), 20, 1, 16, 0),
        (2, _march(8), 6, 0, 6, 0),
        (3, _march(7), 0, 0, 0, 0),
        (3, _march(10), 0, 0, 0, 0),
        (4, _march(8), 0, 0, 0, 0),
        (5, _march(8), 5, 0, 5, 0),
    ],
    "county_first_case": [(1, "Ohio", _march(7)), (2, "Ohio", _march(8)), (5, "Iowa", _march(8))],
    "state_daily_rollup": [
        ("Ohio", _march(7), 2, 10, 0),
        ("Ohio", _march(8), 1, 6, 0),
        ("Ohio", _march(9), 1, 4, 1),
        ("Ohio", _march(10), 1, 0, 0),
        ("Ohio", _march(16), 1, 20, 1),
        ("Iowa", _march(8), 2, 5, 0),
    ],
    "unassigned_share_by_state": [("Ohio", 26, 6, 6 / 26), ("Iowa", 5, 0, 0.0)],
    "county_geo_grid": [(39, -84, 2, 20, 1), (-1, 0, 1, 5, 0)],
    "state_weekly_ranking": [
        (_march(1), "Ohio", 10, 0, 1),
        (_march(8), "Iowa", 5, 0, 1),
        (_march(8), "Ohio", 0, 1, 2),
        (_march(15), "Ohio", 16, 0, 1),
    ],
}


def _same(df, expected) -> None:
    assert sorted(map(repr, (tuple(r) for r in df.collect()))) == sorted(map(repr, expected))


@pytest.mark.parametrize("name", TRENDS)
def test_trends(spark, name):
    _same(getattr(trends, name)(spark.createDataFrame(DAILY, DAILY_COUNTRY)), TRENDS[name])


@pytest.mark.parametrize("name", CHECKS)
def test_checks(spark, name):
    _same(getattr(quality, name)(spark.createDataFrame(DAILY, DAILY_COUNTRY)), CHECKS[name])


@pytest.mark.parametrize("name", COUNTIES)
def test_county_jobs(spark, name):
    _same(getattr(county, name)(spark.createDataFrame(COUNTY, COUNTY_DAILY)), COUNTIES[name])


def test_names_without_an_exact_match(spark):
    snapshot = spark.createDataFrame([("ALPHA",), ("Bravo",)], "Country_region string")
    daily = spark.createDataFrame([*DAILY, (_march(1), "Bravo", *[None] * 9), (_march(1), "Bravos", *[None] * 9)], DAILY_COUNTRY)
    _same(quality.unmatched_countries(daily, snapshot), [("Alpha", 5, True), ("Alpha ", 2, True), ("Bravos", 1, False)])


def test_cleaned_feed(spark):
    """The commonest spelling and label stand for all; an area's reports of a day become one, rows without an area stay apart."""
    found = quality.clean_daily_feed(spark.createDataFrame([*DAILY, (*NORTH[:3], 61, *NORTH[4:])], DAILY_COUNTRY))
    rows = [(*NORTH[:3], 61, *NORTH[4:]), SOUTH, (*CORRECTED[:-1], "East"), LATEST, (BLANK[0], "Alpha", *BLANK[2:-1], "East"), (BLANK_LATEST[0], "Alpha", *BLANK_LATEST[2:-1], "East")]
    _same(found, rows)
