"""Declared schemas of the case-count extracts.

Counts are 64-bit (``long``): Spark's SQL ``INTEGER`` is 32-bit and running
totals summed over days overflow it. Every field is nullable because the raw
extracts promise little.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _fields(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


_L, _S, _D, _DT = LongType(), StringType(), DoubleType(), DateType()

DAILY_COUNTRY = _fields(
    ("Date", _DT),
    ("Country_region", _S),
    ("Province_State", _S),
    ("Confirmed", _L),
    ("Deaths", _L),
    ("Recovered", _L),
    ("Active", _L),
    ("New_cases", _L),
    ("New_deaths", _L),
    ("New_recovered", _L),
    ("WHO_Region", _S),
)

COUNTY_DAILY = _fields(
    ("UID", _L),
    ("iso2", _S),
    ("iso3", _S),
    ("code3", _L),
    ("FIPS", _D),
    ("Admin2", _S),
    ("Province_State", _S),
    ("Country_Region", _S),
    ("Lat", _D),
    ("Long_", _D),
    ("Combined_Key", _S),
    ("Date", _DT),
    ("Confirmed", _L),
    ("Deaths", _L),
)

COUNTRY_SNAPSHOT = _fields(
    ("Country_region", _S),
    ("Continent", _S),
    ("Population", _L),
    ("TotalCases", _L),
    ("NewCases", _L),
    ("TotalDeaths", _L),
    ("NewDeaths", _L),
    ("TotalRecovered", _L),
    ("NewRecovered", _L),
    ("ActiveCases", _L),
    ("Serious_Critical", _L),
    ("TotCases_1M_pop", _D),
    ("Deaths_1M_pop", _D),
    ("TotalTests", _L),
    ("Tests_1M_pop", _D),
    ("WHO_Region", _S),
)

COUNTRY_LATEST = _fields(
    ("Country_Region", _S),
    ("Confirmed", _L),
    ("Deaths", _L),
    ("Recovered", _L),
    ("Active", _L),
    ("New_cases", _L),
    ("New_deaths", _L),
    ("New_recovered", _L),
    ("Deaths_per_100_Cases", _D),
    ("Recovered_per_100_Cases", _D),
    ("Deaths_per_100_Recovered", _D),
    ("Confirmed_last_week", _L),
    ("Week_change", _L),
    ("Week_pct_increase", _D),
    ("WHO_Region", _S),
)

WORLD_DAILY = _fields(
    ("Date", _DT),
    ("Confirmed", _L),
    ("Deaths", _L),
    ("Recovered", _L),
    ("Active", _L),
    ("New_cases", _L),
    ("New_deaths", _L),
    ("New_recovered", _L),
    ("Deaths_per_100_Cases", _D),
    ("Recovered_per_100_Cases", _D),
    ("Deaths_per_100_Recovered", _D),
    ("No_of_countries", _L),
)

DECLARED = {
    "daily_country": DAILY_COUNTRY,
    "county_daily": COUNTY_DAILY,
    "country_snapshot": COUNTRY_SNAPSHOT,
    "country_latest": COUNTRY_LATEST,
    "world_daily": WORLD_DAILY,
}

# The seven daily measures summed by the weekly and monthly models.
DAILY_MEASURES = (
    "Confirmed",
    "Deaths",
    "Recovered",
    "Active",
    "New_cases",
    "New_deaths",
    "New_recovered",
)

# The eight snapshot measures summed by the country profile.
SNAPSHOT_MEASURES = (
    "Population",
    "TotalCases",
    "NewCases",
    "TotalDeaths",
    "NewDeaths",
    "TotalRecovered",
    "NewRecovered",
    "ActiveCases",
)

# A reporting area of the daily feed: country plus sub-national area.
AREA_KEYS = ("Country_region", "Province_State")
