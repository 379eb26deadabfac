"""Stored summaries, bootstrap intervals and spelling matches against exact or plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from epistats import jobs
from epistats.operators import spelling
from epistats.plans import reports
from epistats.plans.county import county_days, with_daily_new
from epistats.sources import tables


def test_activity_of_every_span_is_near_the_exact_one(spark, data_root):
    folder = f"{data_root}/sf0.01"
    days = defaultdict(list)
    for r in with_daily_new(county_days(tables.county_daily(spark, folder))).collect():
        days[r["Province_State"]].append((r["Date"].replace(day=1), r["UID"], r["new_confirmed"]))
    rows = jobs.county_activity_any_span(spark, folder).collect()
    months = {m for d in days.values() for m, _, _ in d}
    assert {r["first_month"] for r in rows} == months and len(rows) == len({(r[0], r[1], r[2]) for r in rows})
    spans = 0
    for state, own in days.items():
        spans += sum(any(a <= m <= b for m, _, _ in own) for a in months for b in months if a <= b)
    assert len(rows) == spans
    for r in rows:
        inside = [(uid, n) for m, uid, n in days[r["Province_State"]] if r["first_month"] <= m <= r["last_month"]]
        exact = len({uid for uid, n in inside if n > 0})
        assert abs(r["counties_estimate"] - exact) <= 0.05 * exact
        values = np.sort([n for _, n in inside])
        for name, q in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            low, high = np.searchsorted(values, r[name]) + 1, np.searchsorted(values, r[name], side="right")
            aim, allowed = math.ceil(q * len(values)), 0.02 * len(values) + 1
            assert low <= high and low - allowed <= aim <= high + allowed


def test_band_intervals_are_those_of_drawing_with_replacement(spark):
    rng = np.random.default_rng(8)
    bands = {"Small": rng.lognormal(-4, 1, 10), "Medium": rng.normal(0.02, 0.004, 60), "Large": np.array([0.5]), "Two": np.array([0.1, 0.2])}
    rows = [(band, f"{band}{i}", round(float(x), 5)) for band, values in bands.items() for i, x in enumerate(values)]
    profile = spark.createDataFrame([*rows, ("Small", "none", None)], "Population_Category string, Country string, r double")
    profile = profile.select("Population_Category", "Country", F.lit("r").alias("WHO_Region"), F.lit(None).cast("string").alias("Continent"), F.col("r").cast("decimal(26,5)").alias("Population_COVID_ratio"))
    found = sorted(reports.band_ratio_intervals(profile).collect())
    assert found == sorted(reports.band_ratio_intervals(profile.repartition(5, "Country")).collect())
    for r in found:
        values = np.round(bands[r["Population_Category"]], 5)
        assert r["countries"] == len(values) and math.isclose(r["mean_ratio"], values.mean())
        assert values.min() - 1e-12 <= r["low"] <= r["high"] <= values.max() + 1e-12
        if len(values) >= 10:
            low, high = np.quantile(rng.choice(values, (100_000, len(values))).mean(axis=1), [0.025, 0.975])
            assert abs(r["low"] - low) < 0.12 * (high - low) and abs(r["high"] - high) < 0.12 * (high - low)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BEGINNING", 4)
    rng = random.Random(9)
    names = [("s" + str(i % 2), "".join(rng.choices("abü", k=rng.randint(0, 9)))) for i in range(300)]
    listed, known = names[:150] + [("s0", None)], names[150:] + [("s1", None)]
    found = spelling.nearest_names(spark.createDataFrame(listed, "s string, a string"), spark.createDataFrame(known, "s string, b string"), "a", "b", ["s"])
    expected = set()
    for state, a in set(listed[:-1]):
        near = [(_edits(a, b), b) for s, b in set(known[:-1]) if s == state]
        expected |= {(state, a, b, n) for n, b in near if n == min(near)[0] and n <= 2}
    assert sorted(map(tuple, found.collect())) == sorted(expected)
