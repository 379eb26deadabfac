"""Whole runs: build the models and run their tests; the scheduled daily refresh.

A run composes the pieces of this package in dependency order. Every step
is idempotent, so a run that stopped anywhere can simply be started again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistats.plans import checks, models
from epistats.session import shared_folder
from epistats.sources.catalog import materialize, register_dataset, replace_rows
from epistats.sources.lake import land_archive

# The column tests declared on the starter models: (model, column, test).
STARTER_TESTS = (
    ("starter_first", "id", "unique"),
    ("starter_first", "id", "not_null"),
    ("starter_second", "id", "unique"),
    ("starter_second", "id", "not_null"),
)


def build_models(spark: SparkSession, daily: DataFrame, snapshot: DataFrame) -> dict[str, DataFrame]:
    """Build country_profile, country_weekly and country_monthly as session views.

    The monthly model reads the profile through its view, as its upstream model.
    """
    profile = materialize(models.country_profile(snapshot), "country_profile", "view")
    weekly = materialize(models.country_weekly(daily), "country_weekly", "view")
    monthly = materialize(
        models.country_monthly(daily, spark.table("country_profile")), "country_monthly", "view"
    )
    return {"country_profile": profile, "country_weekly": weekly, "country_monthly": monthly}


# The columns that identify a row of each model.
MODEL_KEYS = {
    "country_profile": ("WHO_Region", "Country", "Continent"),
    "country_weekly": ("Week_date", "Country", "WHO_Region"),
    "country_monthly": ("Month_date", "Country", "WHO_Region", "Population_Category", "New_Population", "Population_COVID_ratio"),
}


def publish_models(built: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]], namespace: str, folder: str) -> DataFrame:
    """Store each model as the catalog table ``<namespace>.<model>``, and its rows without a key as ``<model>_rejected``.

    A row is rejected when one of the model's ``keys`` is NULL; both tables have
    the model's columns and values. Each model is computed once. Publishing again
    replaces the rows of both tables, and readers of either find one whole load at
    any time. Returns (model, stored, rejected) with the row counts of the tables.
    """
    counts = []
    for model, df in built.items():
        shared_folder(df.sparkSession)
        parts = zip((model, f"{model}_rejected"), checks.not_null_rows(df.checkpoint(), *keys[model]))
        stored, rejected = (replace_rows(rows, f"{namespace}.{name}", f"{folder.rstrip('/')}/{name}").agg(F.count("*")) for name, rows in parts)
        counts.append(stored.toDF("stored").crossJoin(rejected.toDF("rejected")).select(F.lit(model).alias("model"), "stored", "rejected"))
    return reduce(DataFrame.unionAll, counts)


def column_tests(built: Mapping[str, DataFrame], unique: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """(model, column, test, failures, passed) for 'not_null' on every column and 'unique' on the (model, column) named.

    One pass over each model counts the NULLs of all its columns. A failed
    test is a row like any other and stops nothing.
    """
    results = [
        checks.null_profile(df, name).select(F.col("table").alias("model"), "column", F.lit("not_null").alias("test"), F.col("nulls").alias("failures"))
        for name, df in built.items()
    ]
    results += [
        checks.test_failures(built[model], column, "unique").select(
            F.lit(model).alias("model"), F.lit(column).alias("column"), F.lit("unique").alias("test"), "failures"
        )
        for model, column in unique
    ]
    return reduce(DataFrame.unionByName, results).withColumn("passed", F.col("failures") == 0)


def run_models_and_tests(
    spark: SparkSession, daily: DataFrame, snapshot: DataFrame, starter_location: str
) -> DataFrame:
    """Build all models, store the starter table, run the column tests.

    Returns one row per test (model, column, test, failures); a failing test
    is reported, not raised. The first starter model is stored as a table at
    ``starter_location``; the second is a view over it.
    """
    build_models(spark, daily, snapshot)
    materialize(models.starter_first(spark), "starter_first", "table", starter_location)
    materialize(models.starter_second(spark.table("starter_first")), "starter_second", "view")
    results = [
        checks.test_failures(spark.table(model), column, test).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column"),
            F.lit(test).alias("test"),
            F.col("failures").cast("long").alias("failures"),
        )
        for model, column, test in STARTER_TESTS
    ]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def daily_refresh(
    spark: SparkSession, archive: str, lake: str, dataset: str, namespace: str
) -> DataFrame:
    """The scheduled daily run: land once, register, build the three models.

    Returns one row per produced object (name, kind 'table' or 'model', rows).
    Landing skips a dataset whose manifest is committed and redoes an
    incomplete one; registration keeps tables that already exist; the models
    are views. Starting the run again after a stop therefore gives the same
    output and never duplicates rows.
    """
    land_archive(spark, archive, lake, dataset)
    registered = register_dataset(spark, namespace, f"{lake.rstrip('/')}/{dataset}", if_exists="keep")
    tables = registered.select(
        F.col("table").alias("object"), F.lit("table").alias("kind"), "rows"
    )
    built = build_models(
        spark, spark.table(f"{namespace}.daily_country"), spark.table(f"{namespace}.country_snapshot")
    )
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("object"), F.lit("model").alias("kind"), "rows"
        )
        for name, df in built.items()
    ]
    out = tables
    for c in counts:
        out = out.unionByName(c)
    return out
