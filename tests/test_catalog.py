"""Tables in the catalog: folders that are partitions, and refreshes that readers don't notice until they are complete."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from epistats.sources import catalog, lake


@pytest.fixture
def namespace(spark, scratch):
    folder = tempfile.mkdtemp(prefix="catalog-", dir=scratch)
    name = os.path.basename(folder).replace("-", "_").lower()
    catalog.create_namespace(spark, name, f"{folder}/{name}.db")
    return name, folder


def _days(spark, begin: str, end: str):
    return spark.sql(f"SELECT explode(sequence(date'{begin}', date'{end}')) AS day").withColumn("month", F.trunc("day", "month"))


def test_partitioned_table_has_all_rows_and_reads_one_folder(spark, namespace):
    name, folder = namespace
    lake.write_table(_days(spark, "2020-01-01", "2020-03-31").repartition(5), f"{folder}/ds/days", partition_by=["month"])
    assert all(len([f for f in os.listdir(f"{folder}/ds/days/{m}") if f.endswith(".parquet")]) == 1 for m in os.listdir(f"{folder}/ds/days") if "=" in m)
    table = catalog.register_external(spark, f"{name}.days", f"{folder}/ds/days")
    assert table.count() == 91 and dict(table.dtypes) == {"day": "date", "month": "date"}
    assert [os.path.basename(os.path.dirname(f)) for f in table.where("month = date'2020-02-01'").inputFiles()] == ["month=2020-02-01"]

    lake.write_table(_days(spark, "2020-04-01", "2020-04-02"), f"{folder}/ds/days", "append", ["month"])
    for _ in range(2):
        catalog.refresh_partitions(spark, f"{name}.days")
        assert spark.table(f"{name}.days").count() == 93
    os.rename(f"{folder}/ds/days/month=2020-01-01", f"{folder}/january")
    catalog.refresh_partitions(spark, f"{name}.days")
    assert spark.table(f"{name}.days").count() == 62
    spark.sql(f"DROP TABLE {name}.days")
    assert spark.read.parquet(f"{folder}/ds/days").count() == 62
    counts = catalog.register_dataset(spark, name, f"{folder}/ds").collect()
    assert [(r["table"], r["rows"]) for r in counts] == [("days", 62)]


def test_refresh_shows_one_whole_load_at_any_time(spark, namespace):
    name, folder = namespace
    table = f"{name}.n"
    first = catalog.replace_rows(spark.range(10), table, f"{folder}/n")
    read_before = spark.table(table)
    stops = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") < 700, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        catalog.replace_rows(stops, table, f"{folder}/n")
    assert spark.table(table).count() == first.count() == 10
    catalog.replace_rows(spark.table(table).union(spark.range(5)), table, f"{folder}/n")
    assert spark.table(table).count() == 15 and spark.newSession().table(table).count() == 15
    assert read_before.count() in (10, 15)
    with pytest.raises(ValueError, match="has columns"):
        catalog.replace_rows(spark.range(1).withColumn("more", F.lit(1)), table, f"{folder}/n")
    catalog.replace_rows(spark.range(0), table, f"{folder}/n")
    assert spark.table(table).count() == 0
