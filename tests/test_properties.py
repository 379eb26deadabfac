"""Laws of the models over generated daily rows (NULLs, repeats and shared keys included)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epistats.plans import models
from epistats.schemas import DAILY_COUNTRY, DAILY_MEASURES

COUNTRIES = ["Alpha", "Alpha ", "ALPHA", "Bravo", "Cedar"]
REGIONS = ["East", "east", None]

measure = st.one_of(st.none(), st.integers(min_value=-50, max_value=10_000))
row = st.tuples(
    st.dates(min_value=dt.date(2020, 1, 20), max_value=dt.date(2021, 1, 11)),
    st.sampled_from(COUNTRIES),
    st.sampled_from([None, "North 0000001", "South 0000002"]),
    st.integers(min_value=0, max_value=10_000),
    measure,
    measure,
    measure,
    st.integers(min_value=-50, max_value=500),
    measure,
    measure,
    st.sampled_from(REGIONS),
)
rows = st.lists(row, min_size=1, max_size=60).flatmap(
    lambda rs: st.just(rs + rs[: len(rs) // 4])  # some rows arrive twice
)

SNAPSHOT = [
    ("Alpha", "Asia", "East", 2_000_000, 10, None, 1, None, 5, None, 4, None, None, None, None, None),
    ("Alpha", "Asia", "east", 300_000, 1, None, 0, None, 0, None, 1, None, None, None, None, None),
    ("Bravo", "Europe", "West", None, 5, None, 0, None, 0, None, 5, None, None, None, None, None),
    ("Cedar", "Africa", "South", 0, 2, None, 0, None, 0, None, 2, None, None, None, None, None),
]


def _totals(df, columns):
    agg = df.agg(*[F.sum(c).alias(c) for c in columns]).collect()[0]
    return tuple(agg[c] for c in columns)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_weekly_model_laws(spark, data):
    daily = spark.createDataFrame(data, DAILY_COUNTRY)
    weekly = models.country_weekly(daily)
    assert _totals(weekly, DAILY_MEASURES) == _totals(daily, DAILY_MEASURES)
    numbering = weekly.groupBy("Week_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("rn").alias("lo"), F.max("rn").alias("hi"), F.countDistinct("rn").alias("d")
    )
    for r in numbering.collect():
        assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])
    again = models.country_weekly(daily.repartition(5, "Date"))
    assert sorted(map(tuple, weekly.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_monthly_model_laws(spark, data):
    from tests.test_fixed_rows import SNAPSHOT_SCHEMA

    daily = spark.createDataFrame(data, DAILY_COUNTRY)
    snapshot = spark.createDataFrame([r[:11] for r in SNAPSHOT], SNAPSHOT_SCHEMA)
    profile = models.country_profile(snapshot)
    monthly = models.country_monthly(daily, profile)
    joined = daily.join(profile.select(F.col("Country").alias("_c")), daily["Country_region"] == F.col("_c"))
    assert _totals(monthly, DAILY_MEASURES) == _totals(joined, DAILY_MEASURES)
    for r in monthly.groupBy("Month_date").agg(F.count(F.lit(1)).alias("n"), F.max("rn").alias("hi")).collect():
        assert r["hi"] == r["n"]
