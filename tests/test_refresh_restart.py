"""The daily refresh gives the same result however often it is restarted."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pyarrow.csv as pacsv
import pyarrow.parquet as pq

from epistats.plans import runs
from epistats.sources import catalog, lake


def _archive(root: str, folder: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="zip-", dir=root), "covid.zip")
    with zipfile.ZipFile(path, "w") as z:
        for t in ("daily_country", "country_snapshot"):
            csv_path = os.path.join(os.path.dirname(path), f"{t}.csv")
            pacsv.write_csv(pq.read_table(os.path.join(folder, f"{t}.parquet")), csv_path)
            z.write(csv_path, arcname=f"{t}.csv")
    return path


def _run(spark, archive, lake_dir, namespace):
    catalog.create_namespace(spark, namespace, f"{lake_dir}/{namespace}.db")
    return sorted(tuple(r) for r in runs.daily_refresh(spark, archive, lake_dir, "covid", namespace).collect())


def test_refresh_is_restartable(spark, scratch, data_root):
    archive = _archive(scratch, f"{data_root}/sf0.001")
    fresh_lake = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    expected = _run(spark, archive, fresh_lake, "refresh_fresh")
    assert [o for o, _, _ in expected] == sorted(
        ["country_monthly", "country_profile", "country_snapshot", "country_weekly", "daily_country"]
    )

    # Stopped after landing, before registration and models.
    resumed_lake = tempfile.mkdtemp(prefix="lake-", dir=scratch)
    lake.land_archive(spark, archive, resumed_lake, "covid").collect()
    assert _run(spark, archive, resumed_lake, "refresh_resumed") == expected

    # Started again after it had finished: nothing is landed or registered twice.
    assert _run(spark, archive, resumed_lake, "refresh_resumed") == expected
    assert spark.table("refresh_resumed.daily_country").count() == dict((o, n) for o, _, n in expected)["daily_country"]
