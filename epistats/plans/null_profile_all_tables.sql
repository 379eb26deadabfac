-- Rows and NULL count per column of each extract.
SELECT 'daily_country' AS "table", "column", rows, nulls FROM (
  SELECT CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE "Date" IS NULL) AS BIGINT) AS "Date",
  CAST(COUNT(*) FILTER (WHERE "Country_region" IS NULL) AS BIGINT) AS "Country_region",
  CAST(COUNT(*) FILTER (WHERE "Province_State" IS NULL) AS BIGINT) AS "Province_State",
  CAST(COUNT(*) FILTER (WHERE "Confirmed" IS NULL) AS BIGINT) AS "Confirmed",
  CAST(COUNT(*) FILTER (WHERE "Deaths" IS NULL) AS BIGINT) AS "Deaths",
  CAST(COUNT(*) FILTER (WHERE "Recovered" IS NULL) AS BIGINT) AS "Recovered",
  CAST(COUNT(*) FILTER (WHERE "Active" IS NULL) AS BIGINT) AS "Active",
  CAST(COUNT(*) FILTER (WHERE "New_cases" IS NULL) AS BIGINT) AS "New_cases",
  CAST(COUNT(*) FILTER (WHERE "New_deaths" IS NULL) AS BIGINT) AS "New_deaths",
  CAST(COUNT(*) FILTER (WHERE "New_recovered" IS NULL) AS BIGINT) AS "New_recovered",
  CAST(COUNT(*) FILTER (WHERE "WHO_Region" IS NULL) AS BIGINT) AS "WHO_Region"
  FROM daily_country
) UNPIVOT (nulls FOR "column" IN ("Date", "Country_region", "Province_State", "Confirmed", "Deaths", "Recovered", "Active", "New_cases", "New_deaths", "New_recovered", "WHO_Region"))
UNION ALL
SELECT 'county_daily' AS "table", "column", rows, nulls FROM (
  SELECT CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE "UID" IS NULL) AS BIGINT) AS "UID",
  CAST(COUNT(*) FILTER (WHERE "iso2" IS NULL) AS BIGINT) AS "iso2",
  CAST(COUNT(*) FILTER (WHERE "iso3" IS NULL) AS BIGINT) AS "iso3",
  CAST(COUNT(*) FILTER (WHERE "code3" IS NULL) AS BIGINT) AS "code3",
  CAST(COUNT(*) FILTER (WHERE "FIPS" IS NULL) AS BIGINT) AS "FIPS",
  CAST(COUNT(*) FILTER (WHERE "Admin2" IS NULL) AS BIGINT) AS "Admin2",
  CAST(COUNT(*) FILTER (WHERE "Province_State" IS NULL) AS BIGINT) AS "Province_State",
  CAST(COUNT(*) FILTER (WHERE "Country_Region" IS NULL) AS BIGINT) AS "Country_Region",
  CAST(COUNT(*) FILTER (WHERE "Lat" IS NULL) AS BIGINT) AS "Lat",
  CAST(COUNT(*) FILTER (WHERE "Long_" IS NULL) AS BIGINT) AS "Long_",
  CAST(COUNT(*) FILTER (WHERE "Combined_Key" IS NULL) AS BIGINT) AS "Combined_Key",
  CAST(COUNT(*) FILTER (WHERE "Date" IS NULL) AS BIGINT) AS "Date",
  CAST(COUNT(*) FILTER (WHERE "Confirmed" IS NULL) AS BIGINT) AS "Confirmed",
  CAST(COUNT(*) FILTER (WHERE "Deaths" IS NULL) AS BIGINT) AS "Deaths"
  FROM county_daily
) UNPIVOT (nulls FOR "column" IN ("UID", "iso2", "iso3", "code3", "FIPS", "Admin2", "Province_State", "Country_Region", "Lat", "Long_", "Combined_Key", "Date", "Confirmed", "Deaths"))
UNION ALL
SELECT 'country_snapshot' AS "table", "column", rows, nulls FROM (
  SELECT CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE "Country_region" IS NULL) AS BIGINT) AS "Country_region",
  CAST(COUNT(*) FILTER (WHERE "Continent" IS NULL) AS BIGINT) AS "Continent",
  CAST(COUNT(*) FILTER (WHERE "Population" IS NULL) AS BIGINT) AS "Population",
  CAST(COUNT(*) FILTER (WHERE "TotalCases" IS NULL) AS BIGINT) AS "TotalCases",
  CAST(COUNT(*) FILTER (WHERE "NewCases" IS NULL) AS BIGINT) AS "NewCases",
  CAST(COUNT(*) FILTER (WHERE "TotalDeaths" IS NULL) AS BIGINT) AS "TotalDeaths",
  CAST(COUNT(*) FILTER (WHERE "NewDeaths" IS NULL) AS BIGINT) AS "NewDeaths",
  CAST(COUNT(*) FILTER (WHERE "TotalRecovered" IS NULL) AS BIGINT) AS "TotalRecovered",
  CAST(COUNT(*) FILTER (WHERE "NewRecovered" IS NULL) AS BIGINT) AS "NewRecovered",
  CAST(COUNT(*) FILTER (WHERE "ActiveCases" IS NULL) AS BIGINT) AS "ActiveCases",
  CAST(COUNT(*) FILTER (WHERE "Serious_Critical" IS NULL) AS BIGINT) AS "Serious_Critical",
  CAST(COUNT(*) FILTER (WHERE "TotCases_1M_pop" IS NULL) AS BIGINT) AS "TotCases_1M_pop",
  CAST(COUNT(*) FILTER (WHERE "Deaths_1M_pop" IS NULL) AS BIGINT) AS "Deaths_1M_pop",
  CAST(COUNT(*) FILTER (WHERE "TotalTests" IS NULL) AS BIGINT) AS "TotalTests",
  CAST(COUNT(*) FILTER (WHERE "Tests_1M_pop" IS NULL) AS BIGINT) AS "Tests_1M_pop",
  CAST(COUNT(*) FILTER (WHERE "WHO_Region" IS NULL) AS BIGINT) AS "WHO_Region"
  FROM country_snapshot
) UNPIVOT (nulls FOR "column" IN ("Country_region", "Continent", "Population", "TotalCases", "NewCases", "TotalDeaths", "NewDeaths", "TotalRecovered", "NewRecovered", "ActiveCases", "Serious_Critical", "TotCases_1M_pop", "Deaths_1M_pop", "TotalTests", "Tests_1M_pop", "WHO_Region"))
UNION ALL
SELECT 'country_latest' AS "table", "column", rows, nulls FROM (
  SELECT CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE "Country_Region" IS NULL) AS BIGINT) AS "Country_Region",
  CAST(COUNT(*) FILTER (WHERE "Confirmed" IS NULL) AS BIGINT) AS "Confirmed",
  CAST(COUNT(*) FILTER (WHERE "Deaths" IS NULL) AS BIGINT) AS "Deaths",
  CAST(COUNT(*) FILTER (WHERE "Recovered" IS NULL) AS BIGINT) AS "Recovered",
  CAST(COUNT(*) FILTER (WHERE "Active" IS NULL) AS BIGINT) AS "Active",
  CAST(COUNT(*) FILTER (WHERE "New_cases" IS NULL) AS BIGINT) AS "New_cases",
  CAST(COUNT(*) FILTER (WHERE "New_deaths" IS NULL) AS BIGINT) AS "New_deaths",
  CAST(COUNT(*) FILTER (WHERE "New_recovered" IS NULL) AS BIGINT) AS "New_recovered",
  CAST(COUNT(*) FILTER (WHERE "Deaths_per_100_Cases" IS NULL) AS BIGINT) AS "Deaths_per_100_Cases",
  CAST(COUNT(*) FILTER (WHERE "Recovered_per_100_Cases" IS NULL) AS BIGINT) AS "Recovered_per_100_Cases",
  CAST(COUNT(*) FILTER (WHERE "Deaths_per_100_Recovered" IS NULL) AS BIGINT) AS "Deaths_per_100_Recovered",
  CAST(COUNT(*) FILTER (WHERE "Confirmed_last_week" IS NULL) AS BIGINT) AS "Confirmed_last_week",
  CAST(COUNT(*) FILTER (WHERE "Week_change" IS NULL) AS BIGINT) AS "Week_change",
  CAST(COUNT(*) FILTER (WHERE "Week_pct_increase" IS NULL) AS BIGINT) AS "Week_pct_increase",
  CAST(COUNT(*) FILTER (WHERE "WHO_Region" IS NULL) AS BIGINT) AS "WHO_Region"
  FROM country_latest
) UNPIVOT (nulls FOR "column" IN ("Country_Region", "Confirmed", "Deaths", "Recovered", "Active", "New_cases", "New_deaths", "New_recovered", "Deaths_per_100_Cases", "Recovered_per_100_Cases", "Deaths_per_100_Recovered", "Confirmed_last_week", "Week_change", "Week_pct_increase", "WHO_Region"))
UNION ALL
SELECT 'world_daily' AS "table", "column", rows, nulls FROM (
  SELECT CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE "Date" IS NULL) AS BIGINT) AS "Date",
  CAST(COUNT(*) FILTER (WHERE "Confirmed" IS NULL) AS BIGINT) AS "Confirmed",
  CAST(COUNT(*) FILTER (WHERE "Deaths" IS NULL) AS BIGINT) AS "Deaths",
  CAST(COUNT(*) FILTER (WHERE "Recovered" IS NULL) AS BIGINT) AS "Recovered",
  CAST(COUNT(*) FILTER (WHERE "Active" IS NULL) AS BIGINT) AS "Active",
  CAST(COUNT(*) FILTER (WHERE "New_cases" IS NULL) AS BIGINT) AS "New_cases",
  CAST(COUNT(*) FILTER (WHERE "New_deaths" IS NULL) AS BIGINT) AS "New_deaths",
  CAST(COUNT(*) FILTER (WHERE "New_recovered" IS NULL) AS BIGINT) AS "New_recovered",
  CAST(COUNT(*) FILTER (WHERE "Deaths_per_100_Cases" IS NULL) AS BIGINT) AS "Deaths_per_100_Cases",
  CAST(COUNT(*) FILTER (WHERE "Recovered_per_100_Cases" IS NULL) AS BIGINT) AS "Recovered_per_100_Cases",
  CAST(COUNT(*) FILTER (WHERE "Deaths_per_100_Recovered" IS NULL) AS BIGINT) AS "Deaths_per_100_Recovered",
  CAST(COUNT(*) FILTER (WHERE "No_of_countries" IS NULL) AS BIGINT) AS "No_of_countries"
  FROM world_daily
) UNPIVOT (nulls FOR "column" IN ("Date", "Confirmed", "Deaths", "Recovered", "Active", "New_cases", "New_deaths", "New_recovered", "Deaths_per_100_Cases", "Recovered_per_100_Cases", "Deaths_per_100_Recovered", "No_of_countries"))
