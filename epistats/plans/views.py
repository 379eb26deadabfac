"""The country models as views in the catalog, for sessions that don't have this package.

The catalog keeps a view as SQL text over catalog tables. Every session that shares
the catalog reads it by name, and always sees the rows that the tables hold then.
The statements give the same rows as ``epistats.plans.models``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from epistats.functions.ratio import LARGE_POPULATION, MEDIUM_POPULATION
from epistats.schemas import DAILY_MEASURES, SNAPSHOT_MEASURES


def _sums(columns) -> str:
    return ", ".join(f"sum({c}) AS {c}" for c in columns)


def _ratio(cases: str, population: str) -> str:
    """Cases per head in exact decimals, NULL for no population."""
    whole = "CAST({} AS decimal(19,0))"
    return f"CAST(round(round(try_divide({whole.format(cases)}, nullif({whole.format(population)}, 0)), 9), 5) AS decimal(26,5))"


PROFILE = """
SELECT WHO_Region, Country, Continent, Population,
       CASE WHEN Population > {large} THEN 'Large' WHEN Population >= {medium} THEN 'Medium' ELSE 'Small' END AS Population_Category,
       TotalCases, NewCases, TotalDeaths, NewDeaths, TotalRecovered, NewRecovered, ActiveCases, {ratio} AS Population_COVID_ratio
FROM (SELECT WHO_Region, Country_region AS Country, Continent, {sums} FROM {snapshot} GROUP BY ALL)
"""

WEEKLY = """
SELECT CAST(row_number() OVER (PARTITION BY Week_date ORDER BY Confirmed DESC NULLS LAST, Country NULLS LAST, WHO_Region NULLS LAST) AS bigint) AS rn,
       Week_date, Country, WHO_Region, {measures}
FROM (SELECT date_sub(Date, dayofweek(Date) - 1) AS Week_date, Country_region AS Country, WHO_Region, {sums} FROM {daily} GROUP BY ALL)
"""

# A month's rows grow with the data, so they are numbered within ranges of Confirmed, each in a task of its own;
# a range's numbers go on from the rows in higher ranges.
MONTHLY = """
WITH summed AS (
  SELECT trunc(d.Date, 'month') AS Month_date, d.Country_region AS Country, d.WHO_Region, p.Population_Category, p.Population AS New_Population,
         {ratio} AS Population_COVID_ratio, {sums}
  FROM {daily} d JOIN {profile} p ON d.Country_region = p.Country
  GROUP BY ALL
), ranged AS (
  SELECT *, CASE WHEN Confirmed IS NULL THEN -1048576 WHEN Confirmed < 0 THEN -1 ELSE 1 END
            * CASE WHEN Confirmed IS NULL THEN 1 ELSE 1 + CAST(floor(log2(abs(Confirmed) + 1) * 16) AS int) END AS reach
  FROM summed
), higher AS (
  SELECT Month_date, reach, sum(count(*)) OVER (PARTITION BY Month_date ORDER BY reach DESC) - count(*) AS before
  FROM ranged GROUP BY Month_date, reach
)
SELECT h.before + row_number() OVER (PARTITION BY r.Month_date, r.reach ORDER BY Confirmed DESC NULLS LAST, Country NULLS LAST, WHO_Region NULLS LAST,
                                     New_Population NULLS LAST, Population_COVID_ratio NULLS LAST) AS rn,
       r.Month_date, Country, WHO_Region, Population_Category, New_Population, Population_COVID_ratio, {measures}
FROM ranged r JOIN higher h ON r.Month_date <=> h.Month_date AND r.reach = h.reach
"""


def define_views(spark: SparkSession, namespace: str, daily: str = "daily_country", snapshot: str = "country_snapshot") -> None:
    """Define country_profile, country_weekly and country_monthly in ``namespace``, over its tables ``daily`` and ``snapshot``.

    The monthly view reads the profile's. Defining them again replaces them;
    dropping them changes no table.
    """
    names = {"daily": f"{namespace}.{daily}", "snapshot": f"{namespace}.{snapshot}", "profile": f"{namespace}.country_profile"}
    measures = ", ".join(DAILY_MEASURES)
    texts = {
        "country_profile": PROFILE.format(large=LARGE_POPULATION, medium=MEDIUM_POPULATION, ratio=_ratio("TotalCases", "Population"), sums=_sums(SNAPSHOT_MEASURES), **names),
        "country_weekly": WEEKLY.format(measures=measures, sums=_sums(DAILY_MEASURES), **names),
        "country_monthly": MONTHLY.format(measures=measures, sums=_sums(DAILY_MEASURES), ratio=_ratio("d.Confirmed", "p.Population"), **names),
    }
    for name, text in texts.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {text}")
