"""Streaming jobs over small invented feeds delivered as micro-batch files.

Each feed is cut into batch files; the first half is processed, the query
stops, and the rest is processed from the same checkpoint. Results must equal
the batch answers over the whole feed: copies across batches count once,
late rows count under their own date, and a later row can retract an alert.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epistats.functions import week_start
from epistats.plans import county as county_plans
from epistats.schemas import COUNTY_DAILY, DAILY_COUNTRY
from epistats.streaming import surge_alerts, weekly_totals

D0 = dt.date(2020, 3, 1)


def _daily_feed() -> list[list[tuple]]:
    """Invented daily rows in four batches: copies across batches and rows 35 days late."""
    def row(day, country, area, conf, new, deaths=1):
        return (D0 + dt.timedelta(days=day), country, area, conf, deaths, None, None, new, None, None, "Europe")

    batches = [[], [], [], []]
    for day in range(60):
        b = min(day // 15, 3)
        batches[b].append(row(day, "Alpha", None, 10 * day, 10))
        batches[b].append(row(day, "Bravo", "North 0000001", 5 * day, 5, None))
    batches[2].append(row(20, "Alpha", None, 200, 10))          # copy of a row from batch 1
    batches[3].append(row(10, "Alpha", None, 100, 10))          # copy from batch 0
    batches[3].append(row(21, "Cedar", "  Bay 0000002", 3, 3))   # 35+ days behind the newest date
    batches[3].append(row(21, "Cedar", "  Bay 0000002", 3, 3))   # and its copy in the same batch
    return batches


def _county_feed() -> list[list[tuple]]:
    """Invented county rows; a late report on day 7 retracts county 1's alert on day 14."""
    def row(uid, day, conf):
        return (uid, "US", "USA", 840, 1001.0, "Adams", "Ohio", "US", 39.0, -83.0, "Adams, Ohio, US",
                D0 + dt.timedelta(days=day), conf, 0)

    batches = [[], [], [], []]
    for day in range(1, 30):
        if day != 7:
            conf = 0 if day < 14 else 100 + 10 * (day - 14)
            batches[min(day // 8, 3)].append(row(1, day, conf))
        batches[min(day // 8, 3)].append(row(2, day, day * day))
    batches[3].append(row(1, 7, 80))        # late report: 22 days behind the newest date
    batches[3].append(row(2, 5, 25))        # copy of an earlier report
    return batches


def _write_batches(folder: str, schema, batches: list[list[tuple]]) -> list[str]:
    arrow_schema = pa.schema(
        [(f.name, {"date": pa.date32(), "string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}[f.dataType.simpleString()]) for f in schema.fields]
    )
    files = []
    for i, rows in enumerate(batches):
        cols = list(zip(*rows))
        table = pa.table({f.name: list(cols[j]) for j, f in enumerate(schema.fields)}, schema=arrow_schema)
        path = os.path.join(folder, f"staged-{i}.parquet")
        pq.write_table(table, path)
        files.append(path)
    return files


def _two_legs(spark, schema, files, inbox, start):
    os.makedirs(inbox, exist_ok=True)
    base = time.time() - 600
    half = len(files) // 2
    for leg in (range(0, half), range(half, len(files))):
        for i in leg:
            dst = os.path.join(inbox, f"batch-{i:03d}.parquet")
            os.replace(files[i], dst)
            os.utime(dst, (base + i, base + i))
        query = start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox))
        query.awaitTermination()
        assert query.exception() is None


def _as_df(spark, schema, batches):
    return spark.createDataFrame([r for b in batches for r in b], schema)


def test_weekly_totals_stream_matches_batch(spark, scratch):
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    batches = _daily_feed()
    files = _write_batches(work, DAILY_COUNTRY, batches)
    store = f"{work}/weekly"
    _two_legs(
        spark, DAILY_COUNTRY, files, f"{work}/inbox",
        lambda s: weekly_totals.start_weekly_totals(s, store, f"{work}/cp"),
    )
    got = weekly_totals.weekly_totals(spark, store)
    distinct = _as_df(spark, DAILY_COUNTRY, batches).distinct()
    expected = distinct.groupBy(week_start("Date").alias("Week_date"), F.col("Country_region").alias("Country")).agg(
        F.sum("New_cases").alias("new_cases"), F.sum("New_deaths").alias("new_deaths"), F.count(F.lit(1)).alias("rows")
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    bravo = got.where(F.col("Country") == "Bravo").collect()
    assert all(r["new_deaths"] is None for r in bravo)


def test_later_batches_leave_stored_sums_alone(spark, scratch):
    # Invented reports of one week: the second batch repeats a row of the first and brings one of its own.
    store = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    one, other = ((D0, "Alpha", area, 1, 0, 0, 1, 5, None, 0, "Europe") for area in ("North", "South"))
    stored = []
    for rows in ([one], [one, other]):
        _as_df(spark, DAILY_COUNTRY, [rows]).write.mode("append").parquet(f"{store}/inbox")
        stream = spark.readStream.schema(DAILY_COUNTRY).parquet(f"{store}/inbox")
        weekly_totals.start_weekly_totals(stream, store, f"{store}/cp").awaitTermination()
        stored.append(set(spark.read.parquet(f"{store}/{weekly_totals.TOTALS}").inputFiles()))
    assert stored[0] < stored[1]
    assert [tuple(r)[1:] for r in weekly_totals.weekly_totals(spark, store).collect()] == [("Alpha", 10, None, 2)]


def test_surge_alerts_stream_matches_batch_and_retracts(spark, scratch):
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    batches = _county_feed()
    files = _write_batches(work, COUNTY_DAILY, batches)
    log = f"{work}/alerts"
    _two_legs(
        spark, COUNTY_DAILY, files, f"{work}/inbox",
        lambda s: surge_alerts.start_surge_alerts(s, log, f"{work}/cp"),
    )
    got = surge_alerts.current_alerts(spark, log)
    expected = county_plans.county_surge_alerts(_as_df(spark, COUNTY_DAILY, batches))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    day14 = D0 + dt.timedelta(days=14)
    raised = spark.read.parquet(log).where((F.col("UID") == 1) & (F.col("day") == F.unix_date(F.lit(day14)))).collect()
    assert {r["is_alert"] for r in raised} == {True, False}
    assert got.where((F.col("UID") == 1) & (F.col("Date") == F.lit(day14))).count() == 0


def test_counties_of_one_group_keep_apart(monkeypatch, spark, scratch):
    # Invented totals of forty counties, all in one group, over three batches with late days and copies.
    monkeypatch.setattr(surge_alerts, "BLOCKS", 1)
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    template = _county_feed()[0][0]
    rows = [(uid, *template[1:11], D0 + dt.timedelta(days=d), uid * 9 + d * d * (uid % 7), 0) for uid in range(1, 41) for d in range(0, 40, 1 + uid % 3)]
    batches = [[r for i, r in enumerate(rows) if i * i % 7 in some] for some in ({0, 1}, {2, 1}, {4})]
    log = f"{work}/alerts"
    _two_legs(spark, COUNTY_DAILY, _write_batches(work, COUNTY_DAILY, batches), f"{work}/inbox", lambda s: surge_alerts.start_surge_alerts(s, log, f"{work}/cp"))
    got, expected = surge_alerts.current_alerts(spark, log), county_plans.county_surge_alerts(spark.createDataFrame(rows, COUNTY_DAILY))
    assert sorted(got.collect()) == sorted(expected.collect()) and got.count() > 40


def test_alert_values_telescoping():
    import numpy as np

    days = np.array([1, 2, 5, 9], dtype=np.int64)
    totals = np.array([10, 20, 50, 90], dtype=np.int64)
    new_7d, prev_7d = surge_alerts.alert_values(days, totals, np.array([9, 5]))
    assert new_7d.tolist() == [90 - 20, 50 - 0] and prev_7d.tolist() == [20 - 0, 0]


def test_a_county_silent_for_months_raises_no_false_alert(spark, scratch):
    # Invented rows: county 1 reports 1,000 in March and the same total five months later, while county 2 goes on.
    work = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    template = _county_feed()[0][0]

    def row(uid, day, total):
        return (uid, *template[1:11], D0 + dt.timedelta(days=day), total, 0)

    batches = [[row(1, 0, 1000), row(2, 0, 1)], [row(2, d, 1) for d in range(1, 80)], [row(2, d, 1) for d in range(80, 150)], [row(1, 150, 1000), row(2, 150, 1)]]
    log = f"{work}/alerts"
    _two_legs(spark, COUNTY_DAILY, _write_batches(work, COUNTY_DAILY, batches), f"{work}/inbox", lambda s: surge_alerts.start_surge_alerts(s, log, f"{work}/cp"))
    assert [(r.UID, r.Date) for r in surge_alerts.current_alerts(spark, log).collect()] == [(1, D0)]
