"""Operators against brute-force answers on small invented frames, and plan shapes."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from epistats.operators.ranking import number_within, number_within_large_groups, order_key, top_k_within
from epistats.operators.rows import distinct_rows
from epistats.operators.series import fill_days, gap_dates, previous_report

D = dt.date


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_group_numbering_equals_window_under_skew(spark):
    rnd = random.Random(7)
    # One hot group holds most rows; ties on the measure are broken by id.
    rows = [("hot", i, rnd.randint(0, 50)) for i in range(3000)]
    rows += [(f"g{k}", i, rnd.randint(0, 50)) for k in range(20) for i in range(rnd.randint(1, 30))]
    rows += [(None, i, rnd.randint(0, 5)) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    order = [order_key("v", True), order_key("id")]
    expected = number_within(df, ["g"], order)
    got = number_within_large_groups(df, ["g"], order, slices=11)
    assert got.count() == df.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    hot = got.where(F.col("g") == "hot").agg(F.min("rn"), F.max("rn"), F.countDistinct("rn")).collect()[0]
    assert tuple(hot) == (1, 3000, 3000)


def test_top_k_plans_a_group_limit_before_the_shuffle(spark):
    df = spark.createDataFrame([(k % 3, k) for k in range(100)], "g long, v long")
    best = top_k_within(df, ["g"], [order_key("v", True)], 2)
    assert sorted((r["g"], r["v"]) for r in best.collect()) == [(0, 96), (0, 99), (1, 94), (1, 97), (2, 95), (2, 98)]
    assert "WindowGroupLimit" in _plan(best)


def test_distinct_rows_collapse_copies_before_clustering(spark):
    # One row repeated many times stands for a hot group of copies.
    df = spark.createDataFrame([("a", 1)] * 500 + [("b", 2), (None, 3), (None, 3)], "k string, v long")
    clustered = distinct_rows(df, cluster_by=["k"])
    w = clustered.withColumn("m", F.max("v").over(Window.partitionBy("k")))
    assert sorted((r["k"] or "", r["v"]) for r in w.collect()) == [("", 3), ("a", 1), ("b", 2)]
    final = _plan(w).split("== Initial Plan ==")[0]
    # Partial de-duplication runs before the first exchange; the window adds no exchange of its own.
    assert final.count("Exchange hashpartitioning") == 2
    first_exchange = final.rsplit("Exchange hashpartitioning", 1)[1]
    assert "HashAggregate" in first_exchange


def test_gap_dates_and_fill_days(spark):
    days = spark.createDataFrame(
        [("a", D(2020, 1, 1), 5), ("a", D(2020, 1, 4), 7), ("b", D(2020, 1, 2), 1), ("b", D(2020, 1, 3), 2)],
        "k string, Date date, v long",
    )
    gaps = sorted((r["k"], r["Date"]) for r in gap_dates(days.select("k", "Date"), ["k"]).collect())
    assert gaps == [("a", D(2020, 1, 2)), ("a", D(2020, 1, 3))]
    filled = sorted(tuple(r) for r in fill_days(days, ["k"], ["v"]).collect())
    assert filled == [
        ("a", D(2020, 1, 1), 5, False),
        ("a", D(2020, 1, 2), 0, True),
        ("a", D(2020, 1, 3), 0, True),
        ("a", D(2020, 1, 4), 7, False),
        ("b", D(2020, 1, 2), 1, False),
        ("b", D(2020, 1, 3), 2, False),
    ]


def test_previous_report_takes_largest_value_of_previous_date(spark):
    rows = spark.createDataFrame(
        [("a", D(2020, 1, 1), 5), ("a", D(2020, 1, 1), 9), ("a", D(2020, 1, 1), 9), ("a", D(2020, 1, 5), 3),
         ("a", D(2020, 1, 5), 4), ("b", D(2020, 1, 2), 1)],
        "k string, Date date, Confirmed long",
    )
    got = sorted(
        (r["k"], r["Date"], r["Confirmed"], r["prev_date"], r["prev_Confirmed"])
        for r in previous_report(rows, ["k"], "Confirmed").collect()
    )
    assert got == [
        ("a", D(2020, 1, 1), 5, None, None),
        ("a", D(2020, 1, 1), 9, None, None),
        ("a", D(2020, 1, 5), 3, D(2020, 1, 1), 9),
        ("a", D(2020, 1, 5), 4, D(2020, 1, 1), 9),
        ("b", D(2020, 1, 2), 1, None, None),
    ]


def test_scale_settings_size_partitions():
    from epistats.session import TARGET_PARTITION_BYTES, scale_settings

    hundred_tb = 100 * 1024**4
    s = scale_settings(hundred_tb, cores=8000)
    assert int(s["spark.sql.shuffle.partitions"]) == hundred_tb // TARGET_PARTITION_BYTES
    assert int(scale_settings(10 * 1024**2, cores=8)["spark.sql.shuffle.partitions"]) == 16
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_doubling_days_match_brute_force(spark):
    from epistats.operators.series import doubling_days_per_series

    rnd = random.Random(3)
    rows = []
    for key in ("a", "b", "c"):
        total = 0
        for day in range(80):
            if rnd.random() < 0.2:
                continue  # a day without a report
            total = max(0, total + rnd.randint(-30, 60))  # corrections make totals fall
            rows.append((key, D(2020, 3, 1) + dt.timedelta(days=day), total))
    series = spark.createDataFrame(rows, "k string, Date date, Confirmed long")
    got = {(r["k"], r["Date"]): r["doubling_days"] for r in doubling_days_per_series(series, "k", "string").collect()}
    for key, day, total in rows:
        earlier = [d for k, d, t in rows if k == key and d < day and 2 * t <= total]
        want = (day - max(earlier)).days if total > 0 and earlier else None
        assert got[(key, day)] == want, (key, day, total)


def test_null_profile_counts_only_nulls(spark):
    from epistats.plans.checks import null_profile

    df = spark.createDataFrame(
        [(float("nan"), "", None), (float("inf"), None, 1), (None, "x", 2), (1.0, "y", None)],
        "`a.b` double, s string, n long",
    )
    got = {(r["table"], r["column"]): (r["rows"], r["nulls"]) for r in null_profile(df, "t").collect()}
    assert got == {("t", "a.b"): (4, 1), ("t", "s"): (4, 1), ("t", "n"): (4, 2)}
