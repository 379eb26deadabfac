"""The country models: country profile, weekly and monthly rankings.

Each model is a function from DataFrames to a DataFrame; composing them builds
one logical plan that Catalyst optimises as a whole. ``materialize`` in
``epistats.sources.catalog`` stores a model as a view or a table.

Summing running totals: ``Confirmed``, ``Deaths``, ``Recovered`` and ``Active``
are running totals, yet the weekly and monthly models sum them over days.
The results are case-days, not people; they are kept that way on purpose so
the rankings match the published dashboard figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistats.functions import month_start, population_band, safe_ratio, week_start
from epistats.operators.ranking import number_by_ranges, number_within, order_key, top_k_within
from epistats.schemas import DAILY_MEASURES, SNAPSHOT_MEASURES


def _sums(columns) -> list:
    # SUM skips NULLs and is NULL for an all-NULL group; never coalesced to 0.
    return [F.sum(c).alias(c) for c in columns]


def country_profile(snapshot: DataFrame) -> DataFrame:
    """Country profile: snapshot measures summed per region, country and continent.

    One row per distinct (WHO_Region, Country_region, Continent), NULL being a
    key value of its own. The population band and the cases-per-head ratio use
    the *summed* population, so a country split over two rows can move up a
    band.
    """
    g = snapshot.groupBy(
        "WHO_Region", F.col("Country_region").alias("Country"), "Continent"
    ).agg(*_sums(SNAPSHOT_MEASURES))
    return g.select(
        "WHO_Region",
        "Country",
        "Continent",
        "Population",
        population_band("Population").alias("Population_Category"),
        "TotalCases",
        "NewCases",
        "TotalDeaths",
        "NewDeaths",
        "TotalRecovered",
        "NewRecovered",
        "ActiveCases",
        safe_ratio("TotalCases", "Population").alias("Population_COVID_ratio"),
    )


WEEKLY_COLUMNS = ("rn", "Week_date", "Country", "WHO_Region", *DAILY_MEASURES)


def country_weekly(daily: DataFrame) -> DataFrame:
    """Weekly country ranking.

    Daily measures summed per Sunday-start week, country and region; ``rn``
    numbers the rows of each week by summed Confirmed, highest first, ties
    broken by Country and WHO_Region (NULLs last everywhere). Every input row
    counts, repeats included.

    Plan: one partial/final hash aggregate (the only full-data shuffle carries
    partial sums), then a window per week over the aggregated rows, whose count
    is bounded by countries x regions, not by input size.
    """
    g = daily.groupBy(
        week_start("Date").alias("Week_date"),
        F.col("Country_region").alias("Country"),
        "WHO_Region",
    ).agg(*_sums(DAILY_MEASURES))
    ranked = number_within(
        g,
        ["Week_date"],
        [order_key("Confirmed", True), order_key("Country"), order_key("WHO_Region")],
    )
    return ranked.select(*WEEKLY_COLUMNS)


MONTHLY_COLUMNS = (
    "rn",
    "Month_date",
    "Country",
    "WHO_Region",
    "Population_Category",
    "New_Population",
    "Population_COVID_ratio",
    *DAILY_MEASURES,
)


def _join_profile(daily: DataFrame, profile: DataFrame) -> DataFrame:
    """Daily rows joined to every profile row of the same exact country name.

    Only the profile's Country, Population and band are kept, so the output's
    WHO_Region is the daily row's. Unmatched and NULL countries drop out; a
    country with two profile rows fans out. The profile has one row per
    country and region, so Spark broadcasts it by its size in bytes and the
    daily side is not shuffled for the join.
    """
    geo = profile.select(
        F.col("Country").alias("_geo_country"),
        F.col("Population").alias("New_Population"),
        "Population_Category",
    )
    return daily.join(geo, daily["Country_region"] == geo["_geo_country"], "inner")


POPULATION_JOIN_COLUMNS = (
    "Date",
    "Country_region",
    "Province_State",
    *DAILY_MEASURES,
    "WHO_Region",
    "New_Population",
    "Population_Category",
    "Population_COVID_ratio",
)


def population_join(daily: DataFrame, profile: DataFrame) -> DataFrame:
    """Daily rows with their country's population, band and the row's cases per head.

    The join the monthly model aggregates, exposed on its own: every daily
    row meets every profile row of the same exact country name (unmatched
    and NULL names drop out, a country in two regions fans out), and its own
    Confirmed is divided by the profile population with ``safe_ratio``.
    """
    j = _join_profile(daily, profile)
    return j.withColumn(
        "Population_COVID_ratio", safe_ratio("Confirmed", "New_Population")
    ).select(*POPULATION_JOIN_COLUMNS)


MONTHLY_TIES = ("Country", "WHO_Region", "New_Population", "Population_COVID_ratio")


def _monthly_sums(daily: DataFrame, profile: DataFrame) -> DataFrame:
    """Sums per month, country, region, population and daily cases per head."""
    return _join_profile(daily, profile).groupBy(
        month_start("Date").alias("Month_date"),
        F.col("Country_region").alias("Country"),
        "WHO_Region",
        "New_Population",
        safe_ratio("Confirmed", "New_Population").alias("Population_COVID_ratio"),
        "Population_Category",
    ).agg(*_sums(DAILY_MEASURES))


def country_monthly(daily: DataFrame, profile: DataFrame) -> DataFrame:
    """Monthly ranking with population attributes, at the daily-ratio grain.

    Cases per head are computed from each *daily* Confirmed and used as a
    grouping key, so a country-month splits into one row per distinct daily
    ratio. That is the published monthly grain; ``monthly_country_grain`` is the
    one-row-per-country-month alternative. ``rn`` numbers the rows of each
    month by summed Confirmed, then Country, WHO_Region, New_Population and
    the ratio, NULLs last. The rows of a month grow with the data, so they are
    numbered by ranges of Confirmed, each in a task of its own.
    """
    g = _monthly_sums(daily, profile)
    return number_by_ranges(g, "Month_date", "Confirmed", MONTHLY_TIES).select(*MONTHLY_COLUMNS)


def monthly_top_k(daily: DataFrame, profile: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` rows of each month of the monthly ranking.

    Numbered by one plain window, whose filter lets each task forward only its
    own first ``k`` rows of a month.
    """
    order = [order_key("Confirmed", True), *map(order_key, MONTHLY_TIES)]
    return top_k_within(_monthly_sums(daily, profile), ["Month_date"], order, k).select(*MONTHLY_COLUMNS)


def monthly_country_grain(daily: DataFrame, profile: DataFrame) -> DataFrame:
    """Monthly ranking at one row per country-month (a labelled departure).

    Same join and sums as ``country_monthly`` but the daily ratio is not a
    key: the ratio is the month's highest daily Confirmed over the population.
    """
    j = _join_profile(daily, profile)
    g = j.groupBy(
        month_start("Date").alias("Month_date"),
        F.col("Country_region").alias("Country"),
        "WHO_Region",
        "New_Population",
        "Population_Category",
    ).agg(*_sums(DAILY_MEASURES), F.max("Confirmed").alias("_max_confirmed"))
    g = g.withColumn("Population_COVID_ratio", safe_ratio("_max_confirmed", "New_Population"))
    ranked = number_within(
        g,
        ["Month_date"],
        [
            order_key("Confirmed", True),
            order_key("Country"),
            order_key("WHO_Region"),
            order_key("New_Population"),
        ],
    )
    return ranked.select(*MONTHLY_COLUMNS)


def starter_first(spark: SparkSession, drop_null_ids: bool = False) -> DataFrame:
    """The two-row starter table: id 1 and a NULL id, by a bag union.

    Its not-null filter is off by default, so the NULL row stays and the
    not_null test on id fails with one row; ``drop_null_ids`` switches the
    filter on.
    """
    one = spark.range(1).select(F.lit(1).cast("long").alias("id"))
    null = spark.range(1).select(F.lit(None).cast("long").alias("id"))
    first = one.unionAll(null).select("*")
    return first.where(F.col("id").isNotNull()) if drop_null_ids else first


def starter_second(first: DataFrame) -> DataFrame:
    """Rows of the starter table whose id equals 1; NULL ids drop out."""
    return first.select("*").where(F.col("id") == F.lit(1))
