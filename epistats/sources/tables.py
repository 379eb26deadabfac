"""Named source tables of a landed dataset.

A dataset folder holds one Parquet table per extract, stored as
``<folder>/<name>.parquet`` (a file or a folder of part files). Readers here
only open the files; column pruning and filter pushdown happen when a model
selects from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epistats import schemas

DAILY_COUNTRY = "daily_country"
COUNTY_DAILY = "county_daily"
COUNTRY_SNAPSHOT = "country_snapshot"
COUNTRY_LATEST = "country_latest"
WORLD_DAILY = "world_daily"

# The five extracts of the case-count dataset, in the order they are landed.
DATASET_TABLES = (DAILY_COUNTRY, COUNTY_DAILY, COUNTRY_SNAPSHOT, COUNTRY_LATEST, WORLD_DAILY)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside dataset ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open table ``name`` of dataset ``folder``.

    Tables with a declared schema are read with it. A declared column that the
    files lack, for one because it was renamed, raises; it would read as NULL.
    """
    declared = schemas.DECLARED.get(name)
    stored = stored_table(spark, folder, name)
    if declared is None:
        return stored
    missing = {c.lower() for c in declared.names} - {c.lower() for c in stored.columns}
    if missing:
        raise ValueError(f"table {name} lacks columns {sorted(missing)}; it has {stored.columns}")
    return spark.read.schema(declared).parquet(table_path(folder, name))


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` with columns named and typed as its files have them."""
    return spark.read.parquet(table_path(folder, name))


def daily_country(spark: SparkSession, folder: str) -> DataFrame:
    """Daily report rows per country and sub-national area."""
    return read_table(spark, folder, DAILY_COUNTRY)


def county_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily running totals per county of the federal country."""
    return read_table(spark, folder, COUNTY_DAILY)


def county_population(spark: SparkSession, folder: str) -> DataFrame:
    """Residents per county of the federal country."""
    return stored_table(spark, folder, "county_population")


def country_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest totals and population per country."""
    return read_table(spark, folder, COUNTRY_SNAPSHOT)


def country_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest per-country summary."""
    return read_table(spark, folder, COUNTRY_LATEST)


def world_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Global totals per day from the separate world extract."""
    return read_table(spark, folder, WORLD_DAILY)
