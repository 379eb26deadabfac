"""Hand-worked cases for the models, the ratio and the reports.

These rows are invented for the tests. They sit on the band edges, carry
NULL keys and populations, split a country over two rows and two regions,
and cross week, month and year boundaries, so mistakes that a naive query
and a naive reference SQL would share (Monday weeks, double-precision
ratios, a NULL population counted as 'Medium') show up here.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from epistats.functions import population_band, safe_ratio, week_start
from epistats.plans import checks, models, reports
from epistats.schemas import DAILY_COUNTRY

SNAPSHOT_SCHEMA = (
    "Country_region string, Continent string, WHO_Region string, Population long, TotalCases long, "
    "NewCases long, TotalDeaths long, NewDeaths long, TotalRecovered long, NewRecovered long, ActiveCases long"
)
SNAPSHOT_ROWS = [
    ("Alpha", "Asia", "R1", 100000001, 5000, 10, 100, 1, 3000, 5, 1900),
    ("Bravo", "Europe", "R2", 100000000, 20000, None, 400, None, 9000, None, 10600),
    ("Cedar", "Europe", "R2", 600000, 300, 4, 6, None, 200, None, 94),
    ("Cedar", "Europe", "R2", 400000, 200, None, 4, None, 100, None, 96),
    ("Delta", "Africa", "R3", 999999, 40000, 0, 80, 0, 39000, 0, 920),
    ("Echo", None, None, None, 700, None, 10, None, 650, None, 40),
    ("Fjord", "Oceania", "R4", 0, 5, None, 0, None, 5, None, 0),
    ("Gulf", "Asia", "R1", 210000, 1, None, 0, None, 0, None, 1),
    ("Gulf", "Europe", "R2", 200000, 1, None, 0, None, 0, None, 1),
]

D = dt.date
DAILY_ROWS = [
    (D(2020, 1, 25), "Alpha", None, 100, 1, 0, 99, 100, 1, 0, "East"),
    (D(2020, 1, 26), "Alpha", None, 400, 2, 10, 388, 300, 1, 10, "East"),
    (D(2020, 1, 27), "Alpha", None, 1000, 5, 20, 975, 600, 3, 10, "East"),
    (D(2020, 2, 1), "Alpha", None, 2000, 10, 50, 1940, 1000, 5, 30, "East"),
    (D(2020, 1, 26), "Bravo", None, 3400, 30, 100, 3270, 3400, 30, 100, "West"),
    (D(2020, 1, 26), "Echo", None, 10, 0, 0, 10, 10, 0, 0, "West"),
    (D(2020, 1, 27), "Echo", None, 8, 0, None, 8, -2, 0, None, "West"),
    (D(2020, 1, 27), "Gulf", None, 1, 0, 0, 1, 1, 0, 0, "East"),
    (D(2021, 1, 1), "Zulu", None, 7, 0, 0, 7, 7, 0, 0, "South"),
]


@pytest.fixture(scope="module")
def snapshot(spark):
    return spark.createDataFrame(SNAPSHOT_ROWS, SNAPSHOT_SCHEMA)


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame(DAILY_ROWS, DAILY_COUNTRY)


def _d(x):
    return None if x is None else Decimal(x)


def test_ratio_cases(spark):
    rows = [
        ("1", "3", "0.33333"),
        ("1", "200000", "0.00001"),
        ("-1", "200000", "-0.00001"),
        ("1", "200001", "0.00001"),
        ("1", "210000", "0.00000"),
        ("2.5", "10", "0.30000"),
        ("3000000000", "60000000000", "0.05000"),
        ("5", "0", None),
        ("5", None, None),
        (None, "5", None),
    ]
    df = spark.createDataFrame(rows, "n string, d string, expected string")
    out = df.select(
        safe_ratio(F.col("n").cast("double"), F.col("d").cast("long")).alias("r"), "expected"
    ).collect()
    for r in out:
        assert r["r"] == _d(r["expected"])
    assert dict(df.select(safe_ratio(F.col("n").cast("long"), F.col("d").cast("long")).alias("r")).dtypes)["r"] == "decimal(26,5)"


def test_week_starts_on_sunday(spark):
    df = spark.createDataFrame([(D(2020, 1, 25),), (D(2020, 1, 26),), (D(2020, 1, 27),), (D(2021, 1, 1),)], "d date")
    got = [r[0] for r in df.select(week_start("d")).collect()]
    assert got == [D(2020, 1, 19), D(2020, 1, 26), D(2020, 1, 26), D(2020, 12, 27)]


def test_population_band_edges(spark):
    df = spark.createDataFrame([(100000001,), (100000000,), (1000000,), (999999,), (0,), (None,)], "p long")
    got = [r[0] for r in df.select(population_band("p")).collect()]
    assert got == ["Large", "Medium", "Medium", "Small", "Small", "Small"]


def test_country_profile(snapshot):
    got = {(r["WHO_Region"], r["Country"], r["Continent"]): r for r in models.country_profile(snapshot).collect()}
    assert len(got) == 8
    alpha = got[("R1", "Alpha", "Asia")]
    assert (alpha["Population_Category"], alpha["Population_COVID_ratio"]) == ("Large", Decimal("0.00005"))
    bravo = got[("R2", "Bravo", "Europe")]
    assert (bravo["Population_Category"], bravo["NewCases"]) == ("Medium", None)
    cedar = got[("R2", "Cedar", "Europe")]
    assert (cedar["Population"], cedar["Population_Category"], cedar["TotalCases"]) == (1000000, "Medium", 500)
    assert cedar["Population_COVID_ratio"] == Decimal("0.00050")
    assert got[("R3", "Delta", "Africa")]["Population_COVID_ratio"] == Decimal("0.04000")
    echo = got[(None, "Echo", None)]
    assert (echo["Population"], echo["Population_Category"], echo["Population_COVID_ratio"]) == (None, "Small", None)
    assert got[("R4", "Fjord", "Oceania")]["Population_COVID_ratio"] is None
    assert got[("R1", "Gulf", "Asia")]["Population_COVID_ratio"] == Decimal("0.00000")
    assert got[("R2", "Gulf", "Europe")]["Population_COVID_ratio"] == Decimal("0.00001")


def test_country_weekly(daily):
    got = sorted(tuple(r) for r in models.country_weekly(daily).collect())
    assert got == sorted(
        [
            (1, D(2020, 1, 19), "Alpha", "East", 100, 1, 0, 99, 100, 1, 0),
            (1, D(2020, 1, 26), "Alpha", "East", 3400, 17, 80, 3303, 1900, 9, 50),
            (2, D(2020, 1, 26), "Bravo", "West", 3400, 30, 100, 3270, 3400, 30, 100),
            (3, D(2020, 1, 26), "Echo", "West", 18, 0, 0, 18, 8, 0, 0),
            (4, D(2020, 1, 26), "Gulf", "East", 1, 0, 0, 1, 1, 0, 0),
            (1, D(2020, 12, 27), "Zulu", "South", 7, 0, 0, 7, 7, 0, 0),
        ]
    )


def test_country_monthly(daily, snapshot):
    got = sorted(tuple(r) for r in models.country_monthly(daily, models.country_profile(snapshot)).collect())
    P = Decimal
    assert got == sorted(
        [
            (1, D(2020, 1, 1), "Bravo", "West", "Medium", 100000000, P("0.00003"), 3400, 30, 100, 3270, 3400, 30, 100),
            (2, D(2020, 1, 1), "Alpha", "East", "Large", 100000001, P("0.00001"), 1000, 5, 20, 975, 600, 3, 10),
            (3, D(2020, 1, 1), "Alpha", "East", "Large", 100000001, P("0.00000"), 500, 3, 10, 487, 400, 2, 10),
            (4, D(2020, 1, 1), "Echo", "West", "Small", None, None, 18, 0, 0, 18, 8, 0, 0),
            (5, D(2020, 1, 1), "Gulf", "East", "Small", 200000, P("0.00001"), 1, 0, 0, 1, 1, 0, 0),
            (6, D(2020, 1, 1), "Gulf", "East", "Small", 210000, P("0.00000"), 1, 0, 0, 1, 1, 0, 0),
            (1, D(2020, 2, 1), "Alpha", "East", "Large", 100000001, P("0.00002"), 2000, 10, 50, 1940, 1000, 5, 30),
        ]
    )


def test_monthly_join_is_broadcast_without_python(daily, snapshot):
    plan = models.country_monthly(daily, models.country_profile(snapshot))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_reports(daily, snapshot):
    share = reports.confirmed_share(daily).collect()
    lead = next(r for r in share if r["rank"] == 1)
    assert lead["Country"] == "Alpha" and abs(lead["share_pct"] - 100 * 3500 / 6926) < 1e-9
    assert abs(sum(r["share_pct"] for r in share) - 100) < 1e-9

    ratio = reports.death_ratio(daily).collect()[0]
    assert (ratio["Deaths"], ratio["Confirmed"]) == (48, 6926)
    assert abs(ratio["death_ratio_pct"] - 100 * 48 / 6926) < 1e-12

    trend = {r["Date"]: r for r in reports.global_trend(daily).collect()}
    assert len(trend) == 5 and (trend[D(2020, 1, 26)]["Confirmed"], trend[D(2020, 1, 26)]["Deaths"]) == (3810, 32)

    profile = models.country_profile(snapshot)
    cont = [(r["Continent"], r["TotalCases"]) for r in reports.continent_totals(profile).orderBy("rank").collect()]
    assert cont == [("Oceania", 5), ("Asia", 5001), ("Europe", 20501), ("Africa", 40000)]

    bands = {r["Population_Category"]: r for r in reports.ratio_by_band(profile).collect()}
    assert (bands["Large"]["rows"], bands["Large"]["mean_ratio"]) == (1, pytest.approx(0.00005))
    assert (bands["Medium"]["rows"], round(bands["Medium"]["mean_ratio"], 5)) == (2, 0.00035)
    assert (bands["Small"]["rows"], bands["Small"]["rows_with_ratio"]) == (5, 3)
    assert round(bands["Small"]["mean_ratio"], 5) == 0.01334

    top = [(r["Country"], r["Population_COVID_ratio"]) for r in reports.top_ratio(profile, 2).orderBy("rank").collect()]
    assert top == [("Delta", Decimal("0.04000")), ("Cedar", Decimal("0.00050"))]


def test_starter_models_and_column_tests(spark):
    first = models.starter_first(spark)
    second = models.starter_second(first)
    assert sorted((r["id"] is None, r["id"]) for r in first.collect()) == [(False, 1), (True, None)]
    assert [r["id"] for r in second.collect()] == [1]
    assert [r["id"] for r in models.starter_first(spark, drop_null_ids=True).collect()] == [1]
    assert checks.test_failures(first, "id", "unique").collect()[0][0] == 0
    assert checks.test_failures(first, "id", "not_null").collect()[0][0] == 1
    assert checks.test_failures(second, "id", "not_null").collect()[0][0] == 0
    ours = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id long")
    assert [(r["value"], r["rows"]) for r in checks.check_unique(ours, "id").collect()] == [(1, 2)]
    assert checks.check_not_null(ours, "id").count() == 2
    assert checks.test_failures(ours, "id", "unique").collect()[0][0] == 1


def test_compare_loads_reports_each_kind_of_change(spark):
    from epistats.plans.county import compare_loads

    columns = "UID long, Date int, Confirmed long, Deaths long"
    before = spark.createDataFrame([(1, 1, 5, 0), (1, 1, 5, 0), (1, 2, 6, 0), (2, 1, 7, None), (3, 1, 1, 1)], columns)
    after = spark.createDataFrame([(1, 1, 5, 0), (1, 2, 6, 1), (2, 1, 7, None), (4, 1, 2, 0), (4, 1, 2, 0)], columns)
    assert sorted(map(tuple, compare_loads(before, after).collect())) == [
        (1, 2, "revised", 6, 6, 0, 1), (3, 1, "removed", 1, None, 1, None), (4, 1, "added", None, 2, None, 0)
    ]
    assert compare_loads(before, before).count() == 0


def test_clean_daily_feed_merges_spellings_and_areas(spark):
    from epistats.plans.quality import clean_daily_feed
    from epistats.schemas import DAILY_COUNTRY

    def row(country, area, confirmed, region):
        return (None, country, area, confirmed, None, 1, None, None, None, None, region)

    # made-up rows: three spellings of one country, an area reported twice, and two national rows of which one is repeated
    rows = [row("Nyro", "A", 3, "Asia"), row("Nyro ", "A", 5, "asia"), row("NYRO", None, 1, None), row("Nyro", None, 1, "Asia"), row("Nyro", None, 2, "Asia")]
    cleaned = clean_daily_feed(spark.createDataFrame(rows, DAILY_COUNTRY))
    found = cleaned.select("Country", "Province_State", "Confirmed", "WHO_Region").collect()
    assert sorted(map(tuple, found), key=str) == sorted([("Nyro", "A", 5, "Asia"), ("Nyro", None, 1, "Asia"), ("Nyro", None, 2, "Asia")], key=str)


def test_restated_history_never_falls(spark):
    from epistats.plans.county import restate_county_history

    columns = "UID long, Date int, Province_State string, Confirmed long, Deaths long"
    # made-up reports: a correction on day 4 lowers days 2 and 3, one row comes twice, day 5 comes first
    rows = [(1, 5, "S", 9, 1), (1, 1, "S", 3, 0), (1, 2, "S", 8, 2), (1, 2, "S", 8, 2), (1, 3, "S", 10, 2), (1, 4, "S", 6, 1), (2, 1, "S", 4, 0)]
    restated = restate_county_history(spark.createDataFrame(rows, columns))
    expected = [(1, 1, 3, 0, 3, 0), (1, 2, 6, 1, 3, 1), (1, 3, 6, 1, 0, 0), (1, 4, 6, 1, 0, 0), (1, 5, 9, 1, 3, 0), (2, 1, 4, 0, 4, 0)]
    assert sorted(map(tuple, restated.collect())) == expected
    again = restate_county_history(restated.selectExpr("UID", "Date", "'S' AS Province_State", "Confirmed", "Deaths"))
    assert sorted(map(tuple, again.collect())) == expected


def test_column_tests_report_failures_and_passes(spark):
    from epistats.plans.runs import column_tests

    model = spark.createDataFrame([("A", 1), ("A", None), (None, 2), (None, 3), ("a", 4)], "Country string, n long")
    assert sorted(map(tuple, column_tests({"m": model}, [("m", "Country")]).collect())) == [
        ("m", "Country", "not_null", 2, False), ("m", "Country", "unique", 1, False), ("m", "n", "not_null", 1, False)
    ]
    assert [r["passed"] for r in column_tests({"m": model.where("n = 1")}).collect()] == [True, True]
