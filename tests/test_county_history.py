"""Forecasts, linked groups and load history on small made-up rows and held-out days."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epistats import jobs
from epistats.operators.groups import linked_groups
from epistats.plans import forecast, history
from epistats.plans.county import county_days, with_daily_new
from epistats.sources import tables


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_forecast_beats_the_mean_of_the_last_week(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    county = tables.county_daily(spark, folder)
    cutoff = county.agg(F.max("Date")).first()[0] - dt.timedelta(days=14)
    found = {(r["UID"], r["Date"]): r["forecast"] for r in jobs.forecast_county_cases(spark, folder).collect()}
    days = sorted((r["UID"], r["Date"], r["new_confirmed"]) for r in with_daily_new(county_days(county)).collect())
    early = {}
    for uid, date, n in days:
        if date <= cutoff:
            early.setdefault(uid, []).append(n)
    assert len(found) == 14 * len(early) and min(found.values()) >= 0
    later = [(uid, date, n) for uid, date, n in days if date > cutoff and uid in early]
    plain = sum(abs(sum(early[uid][-7:]) / len(early[uid][-7:]) - n) for uid, _, n in later)
    assert sum(abs(found[uid, date] - n) for uid, date, n in later) < 0.9 * plain
    again = forecast.forecast_new_cases(county.where(F.col("Date") <= F.lit(cutoff)).union(county.limit(50)).where(F.col("Date") <= F.lit(cutoff)), cutoff)
    assert {(r["UID"], r["Date"]): r["forecast"] for r in again.collect()} == pytest.approx(found)


def test_linked_groups_of_chains_stars_and_pairs(spark):
    rng = random.Random(10)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 240)] + [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)] + [(5, 5)]
    root = {n: n for link in links for n in link}
    for _ in range(100):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    rows = spark.createDataFrame(links, "a long, b long")
    assert dict(linked_groups(rows).collect()) == root
    pairs = linked_groups(rows.select(F.struct(F.lit("w"), F.col("a").alias("n")).alias("a"), F.struct(F.lit("w"), F.col("b").alias("n")).alias("b")))
    assert {r["node"][1]: r["group"][1] for r in pairs.collect()} == root
    assert linked_groups(rows.limit(0)).count() == 0


def test_a_long_chain_in_any_order_is_one_group(spark):
    """Its many rounds used to end in ever larger size estimates, which filled the driver's memory."""
    node = lambda i: F.struct(F.lit("w"), F.expr(f"pmod({i} * 7919, 3001)").alias("n"))
    groups = linked_groups(spark.range(3000).select(node("id").alias("a"), node("(id + 1)").alias("b")))
    assert groups.select("group.n").distinct().collect() == [(0,)] and groups.count() == 3001


def test_history_follows_returns_and_corrections(spark):
    day = [dt.date(2020, 1, 5) + dt.timedelta(days=7 * i) for i in range(4)]
    loads = [{1: 5, 2: 7, 3: None}, {1: 5, 2: 8, 3: None}, {1: 5, 3: 4}, {1: 6, 2: 8, 3: 4}]
    rows = [(day[i], uid, n, 0) for i, load in enumerate(loads) for uid, n in load.items()]
    all_loads = spark.createDataFrame(rows, "load date, UID long, Confirmed long, Deaths long")
    whole = history.history_of(all_loads)
    expected = [(1, 0, 3, 5), (1, 3, None, 6), (2, 0, 1, 7), (2, 1, 2, 8), (2, 3, None, 8), (3, 0, 2, None), (3, 2, None, 4)]
    expected = Counter((uid, day[a], None if b is None else day[b], n, 0) for uid, a, b, n in expected)
    assert Counter(map(tuple, whole.collect())) == expected

    def applied(to, load):
        return history.with_load(to, spark.createDataFrame([(uid, n, 0) for uid, n in load.items()], "UID long, Confirmed long, Deaths long"), day[3])

    first = history.history_of(all_loads.where(F.col("load") < F.lit(day[3])))
    wrong = applied(first, {1: 5, 4: 1})
    assert Counter(map(tuple, applied(wrong, loads[3]).collect())) == expected
    assert Counter(map(tuple, applied(whole, loads[3]).collect())) == expected
