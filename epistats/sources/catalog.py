"""Catalog: namespaces, external tables and stored models.

Tables are unmanaged: the catalog records a location and the schema stored
in the Parquet files, and dropping a table never deletes data. Of a table in
folders, such as one a month, the catalog knows every folder, so a query that asks
for one month lists and reads only that. Models are session views by default; a
model stored as a table is written to an explicit location, so a leftover
warehouse folder can never block it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistats.sources.lake import subfolders


def _q(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create ``namespace`` if it does not exist, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(namespace)}{where}")


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(table)}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def _plain(location: str) -> str:
    return re.sub("^file:/*", "/", location).rstrip("/")


def register_external(
    spark: SparkSession, name: str, location: str, source: str = "parquet", replace: bool = False
) -> DataFrame:
    """Register the table at ``location`` as ``name`` and return it read through the catalog.

    Without ``replace`` an existing name is an error;
    with it the old definition is dropped first (its data stays where it is).
    Folders of a partitioned table are found; call ``refresh_partitions`` when
    others have been added.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    spark.catalog.createTable(name, path=location, source=source)
    refresh_partitions(spark, name)
    return spark.table(name)


def refresh_partitions(spark: SparkSession, name: str) -> None:
    """Make the partitions that the catalog knows of table ``name`` those whose folders exist; does nothing if it has none."""
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"MSCK REPAIR TABLE {_q(name)} SYNC PARTITIONS")


def refresh_session(spark: SparkSession, namespace: str) -> None:
    """Make ``spark`` see what other sessions have stored in the tables of ``namespace``, also through views over them.

    A session remembers the files of tables that it has read.
    """
    for table in spark.catalog.listTables(namespace):
        if table.tableType != "VIEW" and not table.isTemporary:
            spark.catalog.refreshTable(f"{_q(namespace)}.{_q(table.name)}")


def replace_rows(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Full refresh of table ``name`` with the rows of ``df``, without a moment at which readers find less than one whole load.

    Every load gets a folder of its own below ``folder``. The table points to
    the one before until the new one is complete, then to that. A refresh that
    stops leaves the table as it was, and the next one starts afresh. Earlier
    loads stay, for queries that are still reading them; delete their folders
    when none is. Other sessions that have read the table see the new load after ``refresh_session``.

    ``df`` may read the table itself. An existing table must have the same columns
    and no partitions. A name that is new is registered.
    """
    spark = df.sparkSession
    load = f"{folder.rstrip('/')}/load-{uuid.uuid4().hex}"
    exists = spark.catalog.tableExists(name)
    if exists:
        old = spark.table(name)
        if [(f.name, f.dataType) for f in old.schema] != [(f.name, f.dataType) for f in df.schema]:
            raise ValueError(f"{name} has columns {old.dtypes}, the new rows {df.dtypes}")
        if any(c.isPartition for c in spark.catalog.listColumns(name)):
            raise ValueError(f"{name} is partitioned; overwrite its partitions instead")
    df.write.parquet(load)
    if exists:
        spark.sql(f"ALTER TABLE {_q(name)} SET LOCATION '{load}'")
        spark.catalog.refreshTable(name)
        return spark.table(name)
    return register_external(spark, name, load)


def register_dataset(
    spark: SparkSession,
    namespace: str,
    dataset: str,
    if_exists: str = "error",
    namespace_location: str | None = None,
) -> DataFrame:
    """Register every landed table under ``dataset`` as ``<namespace>.<folder>``.

    ``if_exists`` is 'error' (any existing name fails the whole call before
    anything is registered) or 'keep' (existing tables stay as they are, which
    makes a restarted run idempotent; one that points elsewhere is an error). Returns one row per table: namespace,
    table, location and its row count read through the catalog (evaluated
    lazily as one count per table).
    """
    create_namespace(spark, namespace, namespace_location)
    base = dataset.rstrip("/")
    found = subfolders(base)
    taken = [t for t in found if spark.catalog.tableExists(f"{namespace}.{t}")]
    if taken and if_exists == "error":
        raise ValueError(f"tables already exist in {namespace}: {taken}")
    for t in taken:
        kept = _location(spark, f"{namespace}.{t}")
        if _plain(kept) != _plain(f"{base}/{t}"):
            raise ValueError(f"{namespace}.{t} is registered at {kept}, not at {base}/{t}")
    for t in found:
        if t not in taken:
            register_external(spark, f"{namespace}.{t}", f"{base}/{t}")
    counts = [
        spark.table(f"{namespace}.{t}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(namespace).alias("namespace"),
            F.lit(t).alias("table"),
            F.lit(f"{base}/{t}").alias("location"),
            "rows",
        )
        for t in found
    ]
    if not counts:
        return spark.createDataFrame([], "namespace string, table string, location string, rows long")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def materialize(df: DataFrame, name: str, kind: str = "view", location: str | None = None) -> DataFrame:
    """Store a model as a session view or as a table at an explicit location.

    A view is re-evaluated on every read, so late rows in the sources show
    up the next time it is read. A table is written once (overwrite) and
    read back from storage.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if not location:
            raise ValueError("a stored table needs an explicit location")
        df.write.mode("overwrite").option("path", location).saveAsTable(name)
        return df.sparkSession.table(name)
    raise ValueError(f"unknown materialization {kind!r}")
