"""Data-quality findings on the daily feed and across extracts.

Each function returns the offending rows (an empty result is a pass) or a
comparison table. Area-level checks de-duplicate first (copies collapse
map-side) and reduce each (area, date) to one row before any window, so a
window partition holds at most one row per calendar day of one area. Name
checks aggregate first and work on one row per distinct name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions import normal_name, trim_blanks
from epistats.operators.rows import distinct_rows
from epistats.operators.series import fill_days, gap_dates, previous_report
from epistats.schemas import AREA_KEYS, DAILY_MEASURES

DAILY_COLUMNS = (
    "Date",
    "Country_region",
    "Province_State",
    "Confirmed",
    "Deaths",
    "Recovered",
    "Active",
    "New_cases",
    "New_deaths",
    "New_recovered",
    "WHO_Region",
)


def daily_exact_repeats(daily: DataFrame) -> DataFrame:
    """Each row that arrived two or more times, with its number of copies."""
    return (
        daily.groupBy(*DAILY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def active_identity_violations(daily: DataFrame) -> DataFrame:
    """Distinct rows where Active differs from Confirmed - Deaths - Recovered.

    Rows with any of the four NULL are not checked. The filter runs before
    the de-duplication, so only violating rows are shuffled.
    """
    c, d, r, a = (F.col(x) for x in ("Confirmed", "Deaths", "Recovered", "Active"))
    diff = a - (c - d - r)
    checked = daily.where(c.isNotNull() & d.isNotNull() & r.isNotNull() & a.isNotNull() & (diff != 0))
    return distinct_rows(checked).select(*DAILY_COLUMNS, diff.alias("difference"))


def _area_rows(daily: DataFrame) -> DataFrame:
    """Distinct sub-national rows (copies collapse map-side)."""
    return distinct_rows(daily.where(F.col("Province_State").isNotNull()))


def cumulative_drops(daily: DataFrame) -> DataFrame:
    """Sub-national reports whose Confirmed fell below the area's previous report."""
    rows = daily.where(F.col("Province_State").isNotNull())
    with_prev = previous_report(rows, AREA_KEYS, "Confirmed")
    return with_prev.where(F.col("Confirmed") < F.col("prev_Confirmed")).select(
        *AREA_KEYS,
        "Date",
        "Confirmed",
        "prev_date",
        F.col("prev_Confirmed").alias("prev_confirmed"),
    )


def new_vs_total_mismatch(daily: DataFrame) -> DataFrame:
    """Sub-national reports whose New_cases differ from the change in Confirmed.

    The change is taken from the largest Confirmed on the area's previous
    report date (0 before the first report); ``gap_days`` shows how far back
    that report is, so gaps after unreported days are visible.
    """
    rows = daily.where(F.col("Province_State").isNotNull())
    with_prev = previous_report(rows, AREA_KEYS, "Confirmed", carry=["New_cases"])
    prev = F.coalesce(F.col("prev_Confirmed"), F.lit(0).cast("long"))
    return with_prev.where(F.col("New_cases") != F.col("Confirmed") - prev).select(
        *AREA_KEYS,
        "Date",
        "Confirmed",
        "New_cases",
        prev.alias("prev_confirmed"),
        F.datediff("Date", "prev_date").cast("int").alias("gap_days"),
    )


def missing_report_days(daily: DataFrame) -> DataFrame:
    """Days between an area's first and last report on which it sent nothing."""
    days = daily.where(F.col("Province_State").isNotNull()).select(*AREA_KEYS, "Date").distinct()
    return gap_dates(days, AREA_KEYS)


def fill_missing_report_days(daily: DataFrame) -> DataFrame:
    """Every sub-national series completed to one row per calendar day.

    Reported days keep their distinct rows (``filled`` false). A missing day
    gets one row (``filled`` true) carrying Confirmed, Deaths, Recovered,
    Active and WHO_Region of the latest earlier reported day, taken from that
    day's row with the largest Confirmed, then Deaths, Recovered, Active
    (NULLs lowest), and 0 new cases, deaths and recoveries.
    """
    rows = _area_rows(daily)
    carried = ("Confirmed", "Deaths", "Recovered", "Active", "WHO_Region")
    best = (
        rows.groupBy(*AREA_KEYS, "Date")
        .agg(F.max(F.struct(*carried)).alias("_best"))
        .select(*AREA_KEYS, "Date", *[F.col("_best")[c].alias(c) for c in carried])
    )
    added = (
        fill_days(best, AREA_KEYS, [], fill=carried)
        .where(F.col("filled"))
        .select(
            "Date",
            *AREA_KEYS,
            "Confirmed",
            "Deaths",
            "Recovered",
            "Active",
            F.lit(0).cast("long").alias("New_cases"),
            F.lit(0).cast("long").alias("New_deaths"),
            F.lit(0).cast("long").alias("New_recovered"),
            "WHO_Region",
            "filled",
        )
    )
    kept = rows.select(*DAILY_COLUMNS, F.lit(False).alias("filled"))
    return kept.unionByName(added)


def unmatched_countries(daily: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Daily country names with no exact match in the snapshot.

    ``near_match`` tells whether some snapshot name equals it after trimming
    surrounding white space and lower-casing. The daily names are counted
    first (one row per name), so both sides of the joins are small.
    """
    counts = daily.groupBy("Country_region").agg(F.count(F.lit(1)).alias("rows"))
    names = snapshot.select(F.col("Country_region").alias("_name")).distinct()
    unmatched = counts.join(names, counts["Country_region"] == names["_name"], "left_anti")
    normals = names.select(normal_name("_name").alias("_normal")).distinct()
    return (
        unmatched.join(normals, normal_name(unmatched["Country_region"]) == normals["_normal"], "left")
        .select("Country_region", "rows", F.col("_normal").isNotNull().alias("near_match"))
    )


def country_name_variants(daily: DataFrame, snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Country names spelled several ways that differ only by surrounding blanks or case.

    One row per qualifying normal form, exact spelling and table where the
    spelling occurs, with its number of rows there.
    """
    spelled = [
        daily.groupBy(F.col("Country_region").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("table", F.lit("daily_country")),
        snapshot.groupBy(F.col("Country_region").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("table", F.lit("country_snapshot")),
        latest.groupBy(F.col("Country_Region").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("table", F.lit("country_latest")),
    ]
    allnames = spelled[0].unionByName(spelled[1]).unionByName(spelled[2])
    allnames = allnames.where(F.col("spelling").isNotNull()).withColumn("normal_form", normal_name("spelling"))
    spellings = F.size(F.collect_set("spelling").over(Window.partitionBy("normal_form")))
    return (
        allnames.withColumn("_spellings", spellings)
        .where(F.col("_spellings") >= 2)
        .select("normal_form", "spelling", "table", "rows")
    )


def region_label_conflicts(daily: DataFrame) -> DataFrame:
    """Countries whose rows carry two or more distinct region labels, with row counts."""
    labels = (
        daily.where(F.col("WHO_Region").isNotNull())
        .groupBy("Country_region", "WHO_Region")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    n_labels = F.count(F.lit(1)).over(Window.partitionBy("Country_region"))
    return labels.withColumn("_labels", n_labels).where(F.col("_labels") >= 2).drop("_labels")


def world_vs_country_reconcile(world: DataFrame, daily: DataFrame) -> DataFrame:
    """Global extract vs. the world total summed from the distinct daily rows, per date."""
    per_date = distinct_rows(daily).groupBy(F.col("Date").alias("_date")).agg(
        F.sum("Confirmed").alias("country_confirmed")
    )
    w = world.distinct()
    j = w.join(per_date, w["Date"] == per_date["_date"], "left")
    diff = F.col("Confirmed") - F.col("country_confirmed")
    return j.select(
        "Date",
        F.col("Confirmed").alias("world_confirmed"),
        "country_confirmed",
        diff.alias("difference"),
    )


def latest_vs_snapshot_reconcile(latest: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Confirmed totals per trimmed country name: latest-summary extract vs. snapshot."""
    a = latest.groupBy(trim_blanks("Country_Region").alias("Country")).agg(
        F.sum("Confirmed").alias("latest_confirmed")
    )
    b = snapshot.groupBy(trim_blanks("Country_region").alias("Country")).agg(
        F.sum("TotalCases").alias("snapshot_cases")
    )
    j = a.join(b, a["Country"].eqNullSafe(b["Country"]), "full_outer")
    return j.select(
        F.coalesce(a["Country"], b["Country"]).alias("Country"),
        "latest_confirmed",
        "snapshot_cases",
        (F.col("latest_confirmed") - F.col("snapshot_cases")).alias("difference"),
    )


def area_reporting_completeness(daily: DataFrame) -> DataFrame:
    """How completely each sub-national area reported between its first and last report.

    One row per area: first and last report date, calendar days in between
    (inclusive), days with at least one report and their ratio. A single
    partial/final aggregate per area; distinct days are counted with Spark's
    distinct-aggregate expansion, so no row is shuffled twice.
    """
    g = daily.where(F.col("Province_State").isNotNull()).groupBy(*AREA_KEYS).agg(
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
        F.countDistinct("Date").alias("reported_days"),
    )
    span = (F.datediff("last_date", "first_date") + F.lit(1)).cast("long")
    return g.select(
        *AREA_KEYS,
        "first_date",
        "last_date",
        span.alias("calendar_days"),
        "reported_days",
        (F.col("reported_days").cast("double") / span.cast("double")).alias("completeness"),
    )


def clean_daily_feed(daily: DataFrame) -> DataFrame:
    """The daily feed with one spelling and one region label per country, and one row per area and day.

    Spellings equal but for surrounding blanks and letter case are one country;
    it gets the spelling and the non-NULL label that most of its rows have, on
    ties the lowest. An area's repeated reports of a day become one, with the
    largest value of each measure. Rows without an area may be different areas,
    so only exact repeats of them are dropped.
    """
    # Names are few, so only they are normalised; rows meet theirs by the exact spelling.
    counts = daily.groupBy("Country_region", "WHO_Region").agg(F.count(F.lit(1)).alias("_rows")).withColumn("_normal", normal_name("Country_region"))

    def most_common(value: str, name: str) -> DataFrame:
        rows = counts.where(F.col(value).isNotNull()).groupBy("_normal", value).agg(F.sum("_rows").alias("_rows"))
        return rows.groupBy("_normal").agg(F.min(F.struct(-F.col("_rows"), value))[value].alias(name))

    names = most_common("Country_region", "Country").join(most_common("WHO_Region", "_region"), "_normal", "left")
    spelled = counts.select("_normal", F.col("Country_region").alias("_spelling")).distinct().join(names, "_normal")
    repaired = daily.join(spelled, F.col("Country_region") == F.col("_spelling")).select(
        "Date", "Country", "Province_State", *DAILY_MEASURES, F.col("_region").alias("WHO_Region")
    )
    areas = repaired.where("Province_State is not null").groupBy("Date", "Country", "Province_State", "WHO_Region")
    merged = areas.agg(*(F.max(m).alias(m) for m in DAILY_MEASURES)).select(*repaired.columns)
    return merged.union(repaired.where("Province_State is null").distinct())
