"""One entry point per job, each taking ``(spark, folder)``.

``folder`` is a dataset folder holding the extracts as ``<name>.parquet``
(see ``epistats.sources.tables``). Every function reads what it needs from
there and returns a lazy DataFrame; nothing is collected. Jobs that land or
store data write below the session's shared checkpoint folder unless a
location is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistats.functions import month_start
from epistats.operators import repeats
from epistats.plans import checks, county, forecast, history, models, outbreaks, quality, reports, runs, summaries, trends
from epistats.session import work_folder
from epistats.sources import catalog, lake, tables


def _view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a session view called ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


# --- models -----------------------------------------------------------------


def country_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Country profile from the snapshot; also the session view ``country_profile``."""
    return _view(models.country_profile(tables.country_snapshot(spark, folder)), "country_profile")


def country_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly country ranking; also the session view ``country_weekly``."""
    return _view(models.country_weekly(tables.daily_country(spark, folder)), "country_weekly")


def country_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ranking built on the profile model; also the view ``country_monthly``.

    The profile is read through its view, as the upstream model, so the two
    always agree.
    """
    country_profile(spark, folder)
    monthly = models.country_monthly(
        tables.daily_country(spark, folder), spark.table("country_profile")
    )
    return _view(monthly, "country_monthly")


def population_join(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows joined to the country profile, with the row's cases per head."""
    return models.population_join(tables.daily_country(spark, folder), _profile(spark, folder))


def monthly_country_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ranking at one row per country-month."""
    profile = models.country_profile(tables.country_snapshot(spark, folder))
    return models.monthly_country_grain(tables.daily_country(spark, folder), profile)


# --- reports ----------------------------------------------------------------


def confirmed_share(spark: SparkSession, folder: str) -> DataFrame:
    """Countries by confirmed cases with their percent of the world total."""
    return reports.confirmed_share(tables.daily_country(spark, folder))


def death_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Total deaths over total confirmed cases, times 100."""
    return reports.death_ratio(tables.daily_country(spark, folder))


def global_trend(spark: SparkSession, folder: str) -> DataFrame:
    """World sums of confirmed cases and deaths per report date."""
    return reports.global_trend(tables.daily_country(spark, folder))


def _profile(spark: SparkSession, folder: str) -> DataFrame:
    return models.country_profile(tables.country_snapshot(spark, folder))


def continent_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Continents by total cases, fewest first."""
    return reports.continent_totals(_profile(spark, folder))


def ratio_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per head compared across population bands."""
    return reports.ratio_by_band(_profile(spark, folder))


def band_ratio_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cases per head of each population band with a 95% interval."""
    return reports.band_ratio_intervals(_profile(spark, folder))


def top_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """The ten countries with the most cases per head."""
    return reports.top_ratio(_profile(spark, folder), 10)


def weekly_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The first three countries of each week of the weekly ranking."""
    return reports.weekly_top_k(models.country_weekly(tables.daily_country(spark, folder)), 3)


def monthly_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The first three rows of each month of the monthly ranking."""
    return models.monthly_top_k(tables.daily_country(spark, folder), _profile(spark, folder))


def region_continent_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Profile totals by region and continent, by region and for the world."""
    return reports.region_continent_rollup(_profile(spark, folder))


def ratio_population_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of cases per head on log10(population)."""
    return reports.ratio_population_regression(_profile(spark, folder))


# --- column tests -----------------------------------------------------------


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot country names that occur more than once."""
    return checks.check_unique(tables.country_snapshot(spark, folder), "Country_region")


def repeated_county_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Counties and days that were reported more than once, with their number of rows."""
    return repeats.repeated_keys(tables.county_daily(spark, folder), "UID", "Date")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows whose population is NULL."""
    return checks.check_not_null(tables.country_snapshot(spark, folder), "Population")


def null_profile_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and NULL count per column of each of the five extracts."""
    parts = [checks.null_profile(tables.stored_table(spark, folder, t), t) for t in tables.DATASET_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- daily trends -------------------------------------------------------------


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return tables.daily_country(spark, folder)


def rolling_7day_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing sum and mean of new cases per country and day."""
    return trends.rolling_7day_new_cases(_daily(spark, folder))


def week_over_week_change(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly new cases per country and their change from the week before."""
    return trends.week_over_week_change(_daily(spark, folder))


def peak_day_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The day each country reported its most new cases."""
    return trends.peak_day_per_country(_daily(spark, folder))


def first_case_dates(spark: SparkSession, folder: str) -> DataFrame:
    """First case date and first date with 100 cases per country."""
    return trends.first_case_dates(_daily(spark, folder))


def epidemic_curve_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Country curves aligned on the day their total first reached 100."""
    return trends.epidemic_curve_alignment(_daily(spark, folder))


def doubling_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days each country's total took to double, per report date."""
    return trends.doubling_time(_daily(spark, folder))


def new_case_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose new cases jump far above the country's recent level."""
    return trends.new_case_anomalies(_daily(spark, folder))


def case_fatality_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """New deaths over new cases per region and month."""
    return trends.case_fatality_by_region_month(_daily(spark, folder))


def weekly_region_totals(spark: SparkSession, folder: str) -> DataFrame:
    """New cases, deaths and recoveries per region and week."""
    return trends.weekly_region_totals(_daily(spark, folder))


def area_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The latest report of every reporting area."""
    return trends.area_latest_report(_daily(spark, folder))


def death_ratio_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Death ratio per country from its areas' latest running totals."""
    return trends.death_ratio_by_country(_daily(spark, folder))


def approx_new_cases_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated quantiles of daily new cases per region."""
    return reports.approx_new_cases_quantiles(_daily(spark, folder))


def approx_heavy_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries sending at least one percent of the daily rows."""
    return reports.approx_heavy_countries(_daily(spark, folder))


# --- data quality -------------------------------------------------------------


def daily_exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows that arrived more than once."""
    return quality.daily_exact_repeats(_daily(spark, folder))


def cumulative_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-national reports whose running total fell."""
    return quality.cumulative_drops(_daily(spark, folder))


def new_vs_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-national reports whose new cases differ from the change in the total."""
    return quality.new_vs_total_mismatch(_daily(spark, folder))


def active_identity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows where Active differs from Confirmed - Deaths - Recovered."""
    return quality.active_identity_violations(_daily(spark, folder))


def missing_report_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days a sub-national area skipped between its first and last report."""
    return quality.missing_report_days(_daily(spark, folder))


def fill_missing_report_days(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-national series completed to one row per day."""
    return quality.fill_missing_report_days(_daily(spark, folder))


def unmatched_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Daily country names without an exact snapshot match."""
    return quality.unmatched_countries(_daily(spark, folder), tables.country_snapshot(spark, folder))


def country_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Country names spelled several ways across the three country extracts."""
    return quality.country_name_variants(
        _daily(spark, folder), tables.country_snapshot(spark, folder), tables.country_latest(spark, folder)
    )


def region_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Countries whose daily rows carry several region labels."""
    return quality.region_label_conflicts(_daily(spark, folder))


def world_vs_country_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Global extract vs. world totals built from the daily feed."""
    return quality.world_vs_country_reconcile(tables.world_daily(spark, folder), _daily(spark, folder))


def latest_vs_snapshot_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-summary extract vs. snapshot, confirmed totals per country."""
    return quality.latest_vs_snapshot_reconcile(
        tables.country_latest(spark, folder), tables.country_snapshot(spark, folder)
    )


# --- county feed ----------------------------------------------------------------


def _county(spark: SparkSession, folder: str) -> DataFrame:
    return tables.county_daily(spark, folder)


def county_new_from_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new cases and deaths per county from running totals."""
    return county.county_new_from_cumulative(_county(spark, folder))


def county_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Latest totals, population, band and cases per head of each county."""
    return county.county_profile(_county(spark, folder), tables.county_population(spark, folder))


def state_incidence_7day(spark: SparkSession, folder: str) -> DataFrame:
    """New cases of the last seven days per 100,000 residents, per state and day."""
    return county.state_incidence_7day(_county(spark, folder), tables.county_population(spark, folder))


def clean_daily_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired daily feed, written as a lake table below the session's shared folder and read back."""
    return lake.write_table(quality.clean_daily_feed(_daily(spark, folder)), f"{work_folder(spark, 'clean-daily')}/daily_country")


def restate_county_history(spark: SparkSession, folder: str) -> DataFrame:
    """County totals with later corrections carried back, so that they never fall."""
    return county.restate_county_history(_county(spark, folder))


def state_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per state and day."""
    return county.state_daily_rollup(_county(spark, folder))


def county_weekly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Counties ranked within their state by weekly new cases."""
    return county.county_weekly_ranking(_county(spark, folder))


def state_weekly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """States ranked by weekly new cases."""
    return county.state_weekly_ranking(_county(spark, folder))


def county_hotspots_14day(spark: SparkSession, folder: str) -> DataFrame:
    """Five counties per state with the most new cases over the last 14 days."""
    return county.county_hotspots_14day(_county(spark, folder))


def unassigned_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each state's latest total not assigned to a county."""
    return county.unassigned_share_by_state(_county(spark, folder))


def county_geo_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Latest county totals on a one-degree grid."""
    return county.county_geo_grid(_county(spark, folder))


def county_first_case(spark: SparkSession, folder: str) -> DataFrame:
    """First case date per county."""
    return county.county_first_case(_county(spark, folder))


def approx_distinct_counties_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct counties per state."""
    return county.approx_distinct_counties_by_state(_county(spark, folder))


def county_rolling_7day_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing new cases per county and calendar day."""
    return county.county_rolling_7day_new_cases(_county(spark, folder))


def area_reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of calendar days each sub-national area reported, first to last report."""
    return quality.area_reporting_completeness(_daily(spark, folder))


def state_case_fatality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """New deaths over new cases per state and month, from the county feed."""
    return county.state_case_fatality_by_month(_county(spark, folder))


def county_reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Reported days over calendar days per county."""
    return county.county_reporting_completeness(_county(spark, folder))


def region_weekly_growth_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Regions ranked each week by growth of new cases over the previous week."""
    return trends.region_weekly_growth_rank(_daily(spark, folder))


def county_doubling_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days each county's running total took to double, per report date."""
    return county.county_doubling_time(_county(spark, folder))


def state_hotspot_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """State-days whose weekly new cases at least double the week before."""
    return county.state_hotspot_alerts(_county(spark, folder))


def county_vs_country_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """County-level vs. country-level confirmed totals of the federal country, per day."""
    return county.county_vs_country_reconcile(_county(spark, folder), _daily(spark, folder))


def county_activity_any_span(spark: SparkSession, folder: str) -> DataFrame:
    """Active counties and cases a day for every span of whole months, from stored daily summaries."""
    stored = lake.write_table(summaries.daily_summaries(_county(spark, folder)), f"{work_folder(spark, 'summaries')}/county_activity")
    months = summaries.monthly_summaries(stored)
    return summaries.activity(months, summaries.month_spans(stored)).withColumnsRenamed({"first": "first_month", "last": "last_month"})


def weekly_outbreak_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring counties with high incidence, grouped week by week."""
    return outbreaks.weekly_outbreak_groups(_county(spark, folder), tables.county_population(spark, folder))


def forecast_county_cases(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """New cases of every county for the last ``days`` of the feed, forecast from the rows before them."""
    rows = _county(spark, folder)
    last = rows.agg(F.max("Date")).first()[0]
    return forecast.forecast_new_cases(rows, (last or dt.date.today()) - dt.timedelta(days), days)


def county_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of the county extract over its weekly loads, stored in the lake; the last load is applied to the stored history, twice."""
    work = work_folder(spark, "history")
    loads = lake.write_table(history.weekly_loads(_county(spark, folder)), f"{work}/loads", partition_by=["load"])
    last = loads.agg(F.max("load")).first()[0]
    stored = lake.write_table(history.history_of(loads.where(F.col("load") < F.lit(last))), f"{work}/history-0")
    for run in (1, 2):
        stored = lake.write_table(history.with_load(stored, loads.where(F.col("load") == F.lit(last)), last), f"{work}/history-{run}")
    return stored


# --- stored results and whole runs ------------------------------------------------


def country_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per country and day, stored as a lake table partitioned by month.

    The table is written below the session's shared folder (a new folder per
    run) and returned read back; filters on Date prune whole months.
    """
    totals = trends.country_day_totals(_daily(spark, folder))
    location = f"{work_folder(spark, 'country-day-totals')}/country_day_totals"
    stored = lake.write_table(
        totals.withColumn("Month", month_start("Date")), location, partition_by=["Month"]
    )
    return stored.select(*totals.columns)


def publish_checked_models(spark: SparkSession, folder: str) -> DataFrame:
    """The country models as catalog tables in a new namespace, rows without a key set apart; the tables' row counts."""
    work = work_folder(spark, "publish")
    namespace = f"models_{work[-12:]}"
    catalog.create_namespace(spark, namespace, f"{work}/{namespace}.db")
    built = runs.build_models(spark, tables.daily_country(spark, folder), tables.country_snapshot(spark, folder))
    return runs.publish_models(built, runs.MODEL_KEYS, namespace, f"{work}/lake")


def run_models_and_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the models in dependency order, store the starter table, run the column tests."""
    location = f"{work_folder(spark, 'models')}/starter_first"
    return runs.run_models_and_tests(
        spark, _daily(spark, folder), tables.country_snapshot(spark, folder), location
    )


def country_model_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the three country models and test every column for NULLs and the profile's countries for repeats."""
    built = runs.build_models(spark, _daily(spark, folder), tables.country_snapshot(spark, folder))
    return runs.column_tests(built, unique=[("country_profile", "Country")])
