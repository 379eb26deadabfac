"""Forecasts of daily new cases from a county's level and a shared trend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistats.plans.county import county_days, with_daily_new

# A county's level is the mean of so many reports; its trend compares two periods of so many days.
LEVEL_REPORTS, TREND_DAYS = 7, 14
# A county's own trend weighs as much as that of all counties once it has had so many cases in both periods.
TREND_CASES = 500
# No trend grows or falls faster than this a day.
FASTEST = 1.15


def forecast_new_cases(county: DataFrame, cutoff: dt.date, days: int = 14) -> DataFrame:
    """(UID, Date, forecast) for the ``days`` after ``cutoff``, from the rows up to it, for each county that has any.

    The mean of the county's last reports is carried on with its growth over the
    last weeks. Few cases say little about growth, so it is drawn towards that of
    all counties together. Copies and the order of rows don't matter.
    """
    past = with_daily_new(county_days(county.where(F.col("Date") <= F.lit(cutoff))))
    age = F.datediff(F.lit(cutoff), "Date")
    nth = F.row_number().over(Window.partitionBy("UID").orderBy(F.desc("Date")))
    cases = [F.sum(F.when((age >= a) & (age < a + TREND_DAYS), F.col("new_confirmed")).otherwise(0)) for a in (0, TREND_DAYS)]
    level = F.avg(F.when(F.col("nth") <= LEVEL_REPORTS, F.col("new_confirmed")))
    own = past.withColumn("nth", nth).groupBy("UID").agg(level.alias("level"), cases[0].alias("now"), cases[1].alias("before"))
    now, before = (max(n or 0, 1) for n in past.agg(*cases).first())
    shared = [TREND_CASES * n / (now + before) for n in (now, before)]
    growth = F.pow((F.greatest("now", F.lit(0)) + shared[0]) / (F.greatest("before", F.lit(0)) + shared[1]), F.lit(1 / TREND_DAYS))
    growth = F.greatest(F.least(growth, F.lit(FASTEST)), F.lit(1 / FASTEST))
    ahead = own.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    # the level stands for the middle of its reports
    forecast = F.greatest("level", F.lit(0.0)) * F.pow(growth, F.col("ahead") + (LEVEL_REPORTS - 1) / 2)
    return ahead.select("UID", F.date_add(F.lit(cutoff), F.col("ahead")).alias("Date"), forecast.alias("forecast"))
