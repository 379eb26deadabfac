"""Analyses over the county feed of the federal country.

Rows with equal (UID, Date) are copies of one report, so every job starts
from one row per county and day: copies collapse map-side, then the county
series are clustered by UID once, and the lag that turns running totals into
daily new cases and per-county aggregates all reuse that exchange. State-level results are
aggregated with map-side partial sums, so the hot state costs one partial
row per task rather than all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions import day_number, month_start, population_band, safe_ratio, week_start
from epistats.operators.ranking import (
    number_within,
    number_within_large_groups,
    order_key,
    top_k_within,
)
from epistats.operators.rows import distinct_rows
from epistats.operators.series import doubling_days_per_series, fill_days

def county_days(county: DataFrame) -> DataFrame:
    """One row per (UID, Date) with its state and running totals, clustered by UID.

    Rows with equal (UID, Date) are copies, so grouping them with their state
    is the de-duplication: a hash aggregate whose partial step collapses
    copies in each task before the shuffle. The result is then clustered by
    county for the windows that follow.
    """
    per_day = county.groupBy("UID", "Date", "Province_State").agg(
        F.max("Confirmed").alias("Confirmed"), F.max("Deaths").alias("Deaths")
    )
    return per_day.repartition("UID")


def with_daily_new(days: DataFrame) -> DataFrame:
    """Add ``new_confirmed`` and ``new_deaths``: change since the county's previous date.

    On a county's first date they equal the running totals; after a correction
    they are negative. Late rows count under their own date because the
    window orders by Date, not by arrival.
    """
    w = Window.partitionBy("UID").orderBy("Date")
    zero = F.lit(0).cast("long")
    return days.withColumn(
        "new_confirmed", F.col("Confirmed") - F.coalesce(F.lag("Confirmed").over(w), zero)
    ).withColumn("new_deaths", F.col("Deaths") - F.coalesce(F.lag("Deaths").over(w), zero))


def county_new_from_cumulative(county: DataFrame) -> DataFrame:
    """Daily new cases and deaths per county from its running totals."""
    return with_daily_new(county_days(county)).select(
        "UID", "Date", "Confirmed", "Deaths", "new_confirmed", "new_deaths"
    )


def restate_county_history(county: DataFrame) -> DataFrame:
    """Running totals with later corrections carried back, and the daily counts that follow from them.

    A restated total is the smallest one that the county reports on that date
    or any later one, so totals never fall and daily counts are never
    negative. Windows run from the latest date back: the smallest total so far
    and the row after it (the date before) then share one sort.
    """
    back = Window.partitionBy("UID").orderBy(F.desc("Date"))
    totals, zero = {"Confirmed": "new_confirmed", "Deaths": "new_deaths"}, F.lit(0).cast("long")
    from_here = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    restated = county_days(county).select("UID", "Date", *(F.min(c).over(from_here).alias(c) for c in totals))
    return restated.select(
        "UID", "Date", *totals, *((F.col(c) - F.coalesce(F.lead(c).over(back), zero)).alias(new) for c, new in totals.items())
    )


def state_daily_rollup(county: DataFrame) -> DataFrame:
    """Running totals per state and day, summed from one row per county and day.

    Rows with equal (UID, Date) are copies, so grouping them together with
    their state is the de-duplication; it stays a hash aggregate with
    map-side partials and shuffles only the four columns it needs. The
    second aggregate moves one partial row per task and (state, day).
    """
    per_county_day = county.groupBy("Province_State", "Date", "UID").agg(
        F.max("Confirmed").alias("Confirmed"), F.max("Deaths").alias("Deaths")
    )
    return per_county_day.groupBy("Province_State", "Date").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("Confirmed").alias("Confirmed"),
        F.sum("Deaths").alias("Deaths"),
    )


def county_weekly_ranking(county: DataFrame) -> DataFrame:
    """Counties ranked within their state by new cases of each Sunday-start week.

    The number of counties per state grows with the data and one state holds
    a large share of them, so the numbering uses range-partitioned slices
    rather than one window task per state-week.
    """
    daily_new = with_daily_new(county_days(county))
    weekly = daily_new.groupBy(
        week_start("Date").alias("Week_date"), "Province_State", "UID"
    ).agg(F.sum("new_confirmed").alias("new_confirmed"))
    ranked = number_within_large_groups(
        weekly, ["Week_date", "Province_State"], [order_key("new_confirmed", True), order_key("UID")]
    )
    return ranked.select("Week_date", "Province_State", "UID", "new_confirmed", "rn")


def state_weekly_ranking(county: DataFrame) -> DataFrame:
    """States ranked by new cases within each Sunday-start week."""
    daily_new = with_daily_new(county_days(county))
    weekly = daily_new.groupBy(week_start("Date").alias("Week_date"), "Province_State").agg(
        F.sum("new_confirmed").alias("new_confirmed"), F.sum("new_deaths").alias("new_deaths")
    )
    ranked = number_within(
        weekly, ["Week_date"], [order_key("new_confirmed", True), order_key("Province_State")]
    )
    return ranked.select("Week_date", "Province_State", "new_confirmed", "new_deaths", "rn")


def _latest_per_county(county: DataFrame, *named: str) -> DataFrame:
    """Each county's latest totals, with its columns ``named`` on that date.

    The raw rows are grouped by the county and these columns, so that only
    numbers are aggregated: Spark hashes such groups, but would sort all rows
    to carry texts in an aggregate. What is left, nearly one row per county,
    is then reduced to the latest.
    """
    totals = ("Confirmed", "Deaths")
    per_name = county.groupBy("UID", *named).agg(F.max("Date").alias("Date"), *(F.max_by(c, "Date").alias(c) for c in totals))
    latest = per_name.groupBy("UID").agg(F.max_by(F.struct(*named, *totals), "Date").alias("_row"), F.max("Date").alias("Date"))
    return latest.select("UID", "Date", "_row.*")


def county_hotspots_14day(county: DataFrame, k: int = 5, days: int = 14) -> DataFrame:
    """The ``k`` counties per state with the most new cases over the last ``days`` days.

    D is the latest date in the table (a scalar subquery). Per county, new
    cases are its latest Confirmed on or before D minus its latest Confirmed
    on or before D - ``days`` (0 if none); both come from one pass over the
    rows, grouped with their names as in ``_latest_per_county``. The top-k per state is a row-number filter, which Spark turns into a
    per-task group limit before the shuffle.
    """
    d_max = county.agg(F.max("Date")).scalar()
    cutoff = F.date_sub(d_max, days)
    earlier = F.when(F.col("Date") <= cutoff, F.col("Date"))
    per_name = county.groupBy("UID", "Province_State", "Combined_Key").agg(
        F.max("Date").alias("Date"),
        F.max_by("Confirmed", "Date").alias("Confirmed"),
        F.max(earlier).alias("_earlier"),
        F.max_by("Confirmed", earlier).alias("_then"),
    )
    per_county = per_name.groupBy("UID").agg(
        F.max_by(F.struct("Province_State", "Combined_Key", "Confirmed"), "Date").alias("_now"),
        F.max_by("_then", "_earlier").alias("_then"),
    )
    scored = per_county.select(
        F.col("_now.Province_State").alias("Province_State"),
        "UID",
        F.col("_now.Combined_Key").alias("Combined_Key"),
        (F.col("_now.Confirmed") - F.coalesce(F.col("_then"), F.lit(0).cast("long"))).alias("new_14d"),
    )
    best = top_k_within(
        scored, ["Province_State"], [order_key("new_14d", True), order_key("UID")], k, "rank"
    )
    return best.select("Province_State", "rank", "UID", "Combined_Key", "new_14d")


def unassigned_share_by_state(county: DataFrame) -> DataFrame:
    """Share of each state's latest confirmed total not assigned to a county."""
    latest = _latest_per_county(county, "Province_State", "Admin2")
    admin = F.col("Admin2")
    unassigned = (admin == F.lit("Unassigned")) | admin.startswith("Out of ")
    g = latest.groupBy("Province_State").agg(
        F.sum("Confirmed").alias("total_confirmed"),
        F.sum(F.when(F.coalesce(unassigned, F.lit(False)), F.col("Confirmed")).otherwise(F.lit(0).cast("long"))).alias(
            "unassigned_confirmed"
        ),
    )
    share = F.when(
        F.col("total_confirmed") != 0,
        F.col("unassigned_confirmed").cast("double") / F.col("total_confirmed").cast("double"),
    )
    return g.select("Province_State", "total_confirmed", "unassigned_confirmed", share.alias("share"))


def county_geo_grid(county: DataFrame) -> DataFrame:
    """Latest county totals summed on a one-degree grid; unplaced areas left out."""
    latest = _latest_per_county(county, "Lat", "Long_").where(~((F.col("Lat") == 0) & (F.col("Long_") == 0)))
    return latest.groupBy(
        F.floor("Lat").cast("int").alias("cell_lat"), F.floor("Long_").cast("int").alias("cell_lon")
    ).agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("Confirmed").alias("Confirmed"),
        F.sum("Deaths").alias("Deaths"),
    )


def county_first_case(county: DataFrame) -> DataFrame:
    """The first date each county reported a confirmed case, with that row's state."""
    return (
        county.where(F.col("Confirmed") > 0)
        .groupBy("UID", "Province_State")
        .agg(F.min("Date").alias("Date"))  # nearly one row per county, before any text is aggregated
        .groupBy("UID")
        .agg(F.min_by("Province_State", "Date").alias("Province_State"), F.min("Date").alias("first_case_date"))
        .select("UID", "Province_State", "first_case_date")
    )


def approx_distinct_counties_by_state(county: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct counties per state (HyperLogLog++, relative error ``rsd``)."""
    return county.groupBy("Province_State").agg(
        F.approx_count_distinct("UID", rsd).cast("double").alias("counties_estimate")
    )


def county_vs_country_reconcile(county: DataFrame, daily: DataFrame) -> DataFrame:
    """County-level totals of the federal country vs. its rows in the daily feed, per day.

    The daily feed is cut to the federal country names before it is
    de-duplicated (a semi join against the handful of names), so only those
    rows are shuffled.
    """
    c = (
        county.groupBy("Country_Region", "Date", "UID")
        .agg(F.max("Confirmed").alias("Confirmed"))
        .groupBy(F.col("Country_Region").alias("Country"), "Date")
        .agg(F.sum("Confirmed").alias("county_confirmed"))
    )
    names = c.select(F.col("Country").alias("_name")).distinct()
    mine = daily.join(names, daily["Country_region"] == names["_name"], "left_semi")
    d = distinct_rows(mine).groupBy(F.col("Country_region").alias("Country"), "Date").agg(
        F.sum("Confirmed").alias("country_confirmed")
    )
    j = c.join(d, ["Country", "Date"], "full_outer")
    return j.select(
        "Country",
        "Date",
        "county_confirmed",
        "country_confirmed",
        (F.col("county_confirmed") - F.col("country_confirmed")).alias("difference"),
    )


def county_surge_alerts(county: DataFrame, min_cases: int = 50, factor: int = 2) -> DataFrame:
    """County-days whose last-7-day new cases reach ``min_cases`` and ``factor`` x the week before.

    Batch form of the streaming alert job. Sums of daily new cases telescope
    to differences of running totals, so each needs only the total as of 7
    and 14 days earlier: the last value of a range frame ending that many
    days before, over the county's series (one row per day).
    """
    days = county_days(county).select("UID", "Date", "Confirmed")
    order = day_number("Date")
    upto7 = Window.partitionBy("UID").orderBy(order).rangeBetween(Window.unboundedPreceding, -7)
    upto14 = Window.partitionBy("UID").orderBy(order).rangeBetween(Window.unboundedPreceding, -14)
    zero = F.lit(0).cast("long")
    c7 = F.coalesce(F.last("Confirmed").over(upto7), zero)
    c14 = F.coalesce(F.last("Confirmed").over(upto14), zero)
    scored = days.select("UID", "Date", (F.col("Confirmed") - c7).alias("new_7d"), (c7 - c14).alias("prev_7d"))
    return scored.where(
        (F.col("new_7d") >= min_cases) & (F.col("new_7d") >= F.lit(factor) * F.col("prev_7d"))
    )


def county_rolling_7day_new_cases(county: DataFrame) -> DataFrame:
    """Seven-day trailing new cases per county and calendar day.

    Daily new cases are changes of the county's running total between
    consecutive reports; days without a report between a county's first and
    last report are added with 0, so the window spans seven calendar days.
    Everything runs per county after one clustering by UID.
    """
    daily_new = with_daily_new(county_days(county)).select("UID", "Date", "new_confirmed")
    filled = fill_days(daily_new, ["UID"], ["new_confirmed"])
    w = Window.partitionBy("UID").orderBy(day_number("Date")).rangeBetween(-6, 0)
    return filled.select(
        "UID",
        "Date",
        F.col("new_confirmed").cast("long").alias("new_confirmed"),
        F.sum("new_confirmed").over(w).cast("long").alias("new_confirmed_7d"),
        (F.sum("new_confirmed").over(w) / F.lit(7.0)).alias("avg_7d"),
    )


def state_case_fatality_by_month(county: DataFrame) -> DataFrame:
    """New deaths over new cases per state and month, from the counties' running totals.

    Daily new cases and deaths are changes of each county's running totals
    (as in ``county_new_from_cumulative``); they are summed per state and
    month with map-side partial sums, so the hot state costs one partial row
    per task. ``cfr_pct`` is NULL unless the month's new cases are above 0.
    """
    daily_new = with_daily_new(county_days(county))
    g = daily_new.groupBy("Province_State", month_start("Date").alias("Month_date")).agg(
        F.sum("new_confirmed").alias("new_confirmed"), F.sum("new_deaths").alias("new_deaths")
    )
    cfr = F.when(
        F.col("new_confirmed") > 0,
        F.lit(100.0) * F.col("new_deaths").cast("double") / F.col("new_confirmed").cast("double"),
    )
    return g.select("Province_State", "Month_date", "new_confirmed", "new_deaths", cfr.alias("cfr_pct"))


def county_reporting_completeness(county: DataFrame) -> DataFrame:
    """Reported days over calendar days per county, first to last report.

    One aggregate per UID; repeated reports of a day count once because days
    are counted distinct.
    """
    g = county.groupBy("UID").agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.countDistinct("Date").alias("reported_days"),
    )
    span = (F.datediff("last_date", "first_date") + F.lit(1)).cast("long")
    return g.select(
        "UID",
        "first_date",
        "last_date",
        span.alias("calendar_days"),
        "reported_days",
        (F.col("reported_days").cast("double") / span.cast("double")).alias("completeness"),
    )


def county_doubling_time(county: DataFrame) -> DataFrame:
    """Days each county's running total took to double, for each report date.

    For each county and date d with Confirmed C(d) > 0: d minus the latest
    earlier report date d' with 2 * C(d') <= C(d); NULL when C(d) is not
    above 0 or no such date exists. One row per county and day first, then
    the same per-series stack scan as the country doubling time.
    """
    days = county_days(county).select("UID", "Date", "Confirmed")
    return doubling_days_per_series(days, "UID", "long")


def state_hotspot_alerts(county: DataFrame, min_cases: int = 50, factor: int = 2) -> DataFrame:
    """State-days whose last-7-day new cases reach ``min_cases`` and ``factor`` x the week before.

    A state's daily new cases are the sums of its counties' daily new cases
    (changes of their running totals), taken with map-side partial sums, so
    the state holding most counties costs one partial row per task. The two
    seven-day sums are calendar range windows over one row per state and day.
    """
    daily_new = with_daily_new(county_days(county))
    per_day = daily_new.groupBy("Province_State", "Date").agg(F.sum("new_confirmed").alias("new_confirmed"))
    order = day_number("Date")
    last7 = Window.partitionBy("Province_State").orderBy(order).rangeBetween(-6, 0)
    before7 = Window.partitionBy("Province_State").orderBy(order).rangeBetween(-13, -7)
    scored = per_day.select(
        "Province_State",
        "Date",
        F.sum("new_confirmed").over(last7).alias("new_7d"),
        F.coalesce(F.sum("new_confirmed").over(before7), F.lit(0).cast("long")).alias("prev_7d"),
    )
    return scored.where(
        (F.col("new_7d") >= min_cases) & (F.col("new_7d") >= F.lit(factor) * F.col("prev_7d"))
    )


def county_profile(county: DataFrame, population: DataFrame) -> DataFrame:
    """Each county's latest totals with its population, band and exact cases per head.

    Counties without a population row have NULL there.
    """
    latest = _latest_per_county(county, "Province_State", "Combined_Key")
    return latest.join(population.select("UID", "Population"), "UID", "left").select(
        "UID",
        "Province_State",
        "Combined_Key",
        "Population",
        population_band("Population").alias("Population_Category"),
        "Confirmed",
        "Deaths",
        safe_ratio("Confirmed", "Population").alias("Population_COVID_ratio"),
    )


def state_incidence_7day(county: DataFrame, population: DataFrame) -> DataFrame:
    """New cases of the last seven days per 100,000 residents, for each state and day with reports.

    The population is that of all the state's counties, whether they report or not.
    """
    per_day = with_daily_new(county_days(county)).groupBy("Province_State", "Date").agg(F.sum("new_confirmed").alias("_new"))
    last7 = Window.partitionBy("Province_State").orderBy(day_number("Date")).rangeBetween(-6, 0)
    residents = population.groupBy("Province_State").agg(F.sum("Population").alias("Population"))
    rows = per_day.withColumn("new_cases_7d", F.sum("_new").over(last7)).join(residents, "Province_State", "left")
    incidence = F.when(F.col("Population") != 0, 100000 * F.col("new_cases_7d") / F.col("Population"))
    return rows.select("Province_State", "Date", "new_cases_7d", "Population", incidence.alias("incidence_7d"))


def compare_loads(before: DataFrame, after: DataFrame) -> DataFrame:
    """County reports that a new load added, removed or revised, matched on (UID, Date).

    Copies of a report count once. Both loads go through one aggregate, so
    copies collapse in each task and nothing is joined.
    """
    sides = [df.select("UID", "Date", "Confirmed", "Deaths", F.lit(new).alias("_new")) for df, new in ((before, False), (after, True))]
    columns = {"confirmed": "Confirmed", "deaths": "Deaths"}
    reports = sides[0].union(sides[1]).groupBy("UID", "Date").agg(
        F.bool_or(~F.col("_new")).alias("_was"),
        F.bool_or("_new").alias("_is"),
        *(F.max(F.when(F.col("_new") == new, F.col(c))).alias(f"{n}_{when}") for n, c in columns.items() for when, new in (("before", False), ("after", True))),
    )
    same = F.col("confirmed_before").eqNullSafe(F.col("confirmed_after")) & F.col("deaths_before").eqNullSafe(F.col("deaths_after"))
    change = F.when(~F.col("_was"), "added").when(~F.col("_is"), "removed").when(~same, "revised")
    return reports.withColumn("change", change).where("change is not null").select(
        "UID", "Date", "change", "confirmed_before", "confirmed_after", "deaths_before", "deaths_after"
    )


def monthly_reports(county: DataFrame, month: str = "Month_date") -> DataFrame:
    """Rows and distinct counties of each ``month``, a column of the table; counts of a stored table's own partitions."""
    return county.groupBy(month).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("UID").alias("counties"))
