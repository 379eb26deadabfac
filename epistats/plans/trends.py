"""Trend analyses over the daily country feed.

Exact repeats are removed first (they are a delivery artefact, not new
reports). Country-level series are built by summing a country's rows per
date: the repeats are dropped by a hash of the whole row with map-side
de-duplication, and the per-date sums by a partial/final aggregate, so a
country holding a large share of the rows never lands in one task. The
resulting country-day series has one row per country and date, whatever the
input size, and the windows below run over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions import day_number, month_start, week_start
from epistats.operators.rows import distinct_rows
from epistats.operators.series import doubling_days_per_series, fill_days, median_of_sorted
from epistats.schemas import AREA_KEYS


def country_days(daily: DataFrame) -> DataFrame:
    """One row per (Country, Date) over the distinct daily rows.

    ``new_cases`` and ``confirmed`` are sums over the country's rows of that
    date, ``max_confirmed`` the largest single Confirmed.
    """
    return (
        distinct_rows(daily)
        .groupBy(F.col("Country_region").alias("Country"), "Date")
        .agg(
            F.sum("New_cases").alias("new_cases"),
            F.sum("Confirmed").alias("confirmed"),
            F.max("Confirmed").alias("max_confirmed"),
        )
    )


def rolling_7day_new_cases(daily: DataFrame) -> DataFrame:
    """Seven-day trailing sum and mean of new cases per country and calendar day.

    Days without reports between a country's first and last date are added
    with 0 new cases, so the window is seven calendar days, not seven rows.
    """
    filled = fill_days(country_days(daily).select("Country", "Date", "new_cases"), ["Country"], ["new_cases"])
    w = Window.partitionBy("Country").orderBy(day_number("Date")).rangeBetween(-6, 0)
    return filled.select(
        "Country",
        "Date",
        F.col("new_cases").cast("long").alias("new_cases"),
        F.sum("new_cases").over(w).cast("long").alias("new_cases_7d"),
        (F.sum("new_cases").over(w) / F.lit(7.0)).alias("avg_7d"),
    )


def week_over_week_change(daily: DataFrame) -> DataFrame:
    """Weekly new cases per country and the percent change from the week before.

    The previous week is exactly seven days earlier (a range frame of one
    week), so a country with no rows that week gets NULL, not an older week.
    """
    weekly = distinct_rows(daily).groupBy(
        F.col("Country_region").alias("Country"), week_start("Date").alias("Week_date")
    ).agg(F.sum("New_cases").alias("new_cases"))
    w = Window.partitionBy("Country").orderBy(day_number("Week_date")).rangeBetween(-7, -7)
    prev = F.sum("new_cases").over(w)
    out = weekly.withColumn("prev_new_cases", prev)
    change = F.when(
        F.col("prev_new_cases") != 0,
        F.lit(100.0)
        * (F.col("new_cases") - F.col("prev_new_cases")).cast("double")
        / F.col("prev_new_cases").cast("double"),
    )
    return out.select("Country", "Week_date", "new_cases", "prev_new_cases", change.alias("pct_change"))


def peak_day_per_country(daily: DataFrame) -> DataFrame:
    """The date of each country's largest daily new cases (earliest on ties)."""
    cd = country_days(daily)
    w = Window.partitionBy("Country").orderBy(F.col("new_cases").desc(), F.col("Date").asc())
    return (
        cd.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("Country", F.col("Date").alias("peak_date"), F.col("new_cases").alias("peak_new_cases"))
    )


def first_case_dates(daily: DataFrame) -> DataFrame:
    """First date with a case and first date the country's daily total reached 100."""
    cd = country_days(daily)
    return (
        cd.groupBy("Country")
        .agg(
            F.min(F.when(F.col("max_confirmed") > 0, F.col("Date"))).alias("first_case_date"),
            F.min(F.when(F.col("confirmed") >= 100, F.col("Date"))).alias("first_date_100"),
        )
        .where(F.col("first_case_date").isNotNull())
    )


def epidemic_curve_alignment(daily: DataFrame, threshold: int = 100) -> DataFrame:
    """Country totals per date, indexed by days since the total first reached ``threshold``."""
    cd = country_days(daily)
    day_zero = F.min(F.when(F.col("confirmed") >= threshold, F.col("Date"))).over(
        Window.partitionBy("Country")
    )
    return (
        cd.withColumn("_day0", day_zero)
        .where(F.col("Date") >= F.col("_day0"))
        .select(
            "Country",
            "Date",
            F.datediff("Date", "_day0").cast("int").alias("day_index"),
            F.col("confirmed").alias("Confirmed"),
        )
    )


def doubling_time(daily: DataFrame) -> DataFrame:
    """Days since the country's total was last at most half of today's.

    For each country and date d with total T(d) > 0: d minus the latest
    earlier date d' with 2 * T(d') <= T(d). Totals can fall after
    corrections, so this is not a running minimum. The country-day series
    (one row per country and date, bounded by the calendar, not by the input
    size) is grouped by country and searched with a monotonic stack.
    """
    cd = country_days(daily).select("Country", "Date", F.col("confirmed").alias("Confirmed"))
    return doubling_days_per_series(cd, "Country", "string")


ANOMALY_WINDOW = 28
ANOMALY_FACTOR = 5


def new_case_anomalies(daily: DataFrame, window_days: int = ANOMALY_WINDOW, factor: int = ANOMALY_FACTOR) -> DataFrame:
    """Days whose new cases jump far above the country's recent level.

    v(d) is a country's new cases on day d (0 on days without reports). For a
    day with ``window_days`` earlier days in the country's range, m is the
    median and mad the median absolute deviation of v over those days; the
    day is flagged when v(d) > m + factor * max(mad, 1). The earlier values
    come from a fixed-size row window over the gap-filled series.
    """
    filled = fill_days(country_days(daily).select("Country", "Date", "new_cases"), ["Country"], ["new_cases"])
    w = Window.partitionBy("Country").orderBy("Date").rowsBetween(-window_days, -1)
    hist = F.sort_array(F.collect_list(F.col("new_cases").cast("double")).over(w))
    with_hist = filled.withColumn("_hist", hist).where(F.size("_hist") == window_days)
    with_m = with_hist.withColumn("baseline_median", median_of_sorted(F.col("_hist"), window_days))
    # Deviations pair each value with a copy of the median, so the lambda has
    # no outer reference and the median is computed once per row.
    deviations = F.sort_array(
        F.zip_with(
            "_hist",
            F.array_repeat(F.col("baseline_median"), window_days),
            lambda x, m: F.abs(x - m),
        )
    )
    with_mad = with_m.withColumn("_dev", deviations).withColumn("mad", median_of_sorted(F.col("_dev"), window_days))
    limit = F.col("baseline_median") + F.lit(float(factor)) * F.greatest(F.col("mad"), F.lit(1.0))
    return with_mad.where(F.col("new_cases").cast("double") > limit).select(
        "Country", "Date", F.col("new_cases").cast("long").alias("new_cases"), "baseline_median", "mad"
    )


def case_fatality_by_region_month(daily: DataFrame) -> DataFrame:
    """New deaths over new cases per region and month, in percent."""
    g = distinct_rows(daily).groupBy(month_start("Date").alias("Month_date"), "WHO_Region").agg(
        F.sum("New_cases").alias("new_cases"), F.sum("New_deaths").alias("new_deaths")
    )
    cfr = F.when(
        F.col("new_deaths").isNotNull() & (F.col("new_cases") > 0),
        F.lit(100.0) * F.col("new_deaths").cast("double") / F.col("new_cases").cast("double"),
    )
    return g.select("Month_date", "WHO_Region", "new_cases", "new_deaths", cfr.alias("cfr_pct"))


def weekly_region_totals(daily: DataFrame) -> DataFrame:
    """New cases, deaths and recoveries per region and Sunday-start week."""
    return distinct_rows(daily).groupBy(week_start("Date").alias("Week_date"), "WHO_Region").agg(
        F.countDistinct("Country_region").alias("countries"),
        F.sum("New_cases").alias("New_cases"),
        F.sum("New_deaths").alias("New_deaths"),
        F.sum("New_recovered").alias("New_recovered"),
    )


def country_day_totals(daily: DataFrame) -> DataFrame:
    """One clean row per country and day: distinct rows summed.

    ``areas`` counts distinct Province_State values with NULL as one value of
    its own; ``rows`` counts distinct rows.
    """
    measures = ("Confirmed", "Deaths", "Recovered", "Active", "New_cases", "New_deaths", "New_recovered")
    g = distinct_rows(daily).groupBy("Date", F.col("Country_region").alias("Country")).agg(
        (
            F.countDistinct("Province_State")
            + F.max(F.when(F.col("Province_State").isNull(), 1).otherwise(0))
        ).cast("long").alias("areas"),
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(m).alias(m) for m in measures],
    )
    return g


def _latest_area_rows(daily: DataFrame) -> DataFrame:
    """Distinct rows dated on their area's latest date (several if the area sent several).

    A ``rank() = 1`` filter per area, ordered by date descending, keeps every
    row of the latest date. Spark plans it with a partial group limit before
    the shuffle, so each task forwards only its own latest-date rows per area:
    a hot area (a country reporting many country-level rows a day) never
    reaches one task whole. Only the survivors are de-duplicated.
    """
    newest_first = Window.partitionBy(*AREA_KEYS).orderBy(F.col("Date").desc())
    latest = daily.withColumn("_rank", F.rank().over(newest_first)).where(F.col("_rank") == 1)
    return distinct_rows(latest.drop("_rank"))


def area_latest_report(daily: DataFrame) -> DataFrame:
    """The latest report of every area, all columns unchanged."""
    return _latest_area_rows(daily)


def death_ratio_by_country(daily: DataFrame) -> DataFrame:
    """Death ratio per country from each area's latest running totals."""
    g = _latest_area_rows(daily).groupBy(F.col("Country_region").alias("Country")).agg(
        F.sum("Confirmed").alias("Confirmed"), F.sum("Deaths").alias("Deaths")
    )
    ratio = F.when(
        F.col("Deaths").isNotNull() & (F.col("Confirmed") > 0),
        F.lit(100.0) * F.col("Deaths").cast("double") / F.col("Confirmed").cast("double"),
    )
    return g.select("Country", "Confirmed", "Deaths", ratio.alias("death_ratio_pct"))


def region_weekly_growth_rank(daily: DataFrame) -> DataFrame:
    """Regions ranked each week by the growth of their new cases over the week before.

    New cases per region and Sunday-start week come from the distinct rows;
    ``prev_new_cases`` is the same sum for the week exactly seven days
    earlier, ``growth_pct`` the percent change (NULL without a previous week
    or when it had no cases above 0). ``rn`` numbers the regions of each week
    by growth, highest first, NULL growth last, then region name.
    """
    weekly = distinct_rows(daily).groupBy(week_start("Date").alias("Week_date"), "WHO_Region").agg(
        F.sum("New_cases").alias("new_cases")
    )
    prev_week = Window.partitionBy("WHO_Region").orderBy(day_number("Week_date")).rangeBetween(-7, -7)
    with_prev = weekly.withColumn("prev_new_cases", F.sum("new_cases").over(prev_week))
    growth = F.when(
        F.col("prev_new_cases") > 0,
        F.lit(100.0)
        * (F.col("new_cases") - F.col("prev_new_cases")).cast("double")
        / F.col("prev_new_cases").cast("double"),
    )
    scored = with_prev.withColumn("growth_pct", growth)
    by_growth = Window.partitionBy("Week_date").orderBy(
        F.col("growth_pct").desc_nulls_last(), F.col("WHO_Region").asc_nulls_last()
    )
    return scored.select(
        "Week_date",
        "WHO_Region",
        "new_cases",
        "prev_new_cases",
        "growth_pct",
        F.row_number().over(by_growth).cast("long").alias("rn"),
    )
