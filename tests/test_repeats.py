"""Repeated keys are found exactly, and keys that occur once hardly reach the shuffle."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from epistats.operators import repeats


@pytest.mark.parametrize("cells", [8, 1024, 1 << 20])
def test_repeated_keys_are_exact_at_every_size(spark, cells):
    rows = [(i % 700, None if i % 50 == 0 else str(i % 3)) for i in range(1000)] + [(None, "1")] * 3 + [(5000, "")] * 2
    df = spark.createDataFrame(rows, "a long, b string").repartition(5)
    expected = {k: n for k, n in Counter(rows).items() if n > 1 and None not in k}
    assert {(r.a, r.b): r["rows"] for r in repeats.repeated_keys(df, "a", "b", cells=cells).collect()} == expected
    assert repeats.repeated_keys(df.limit(0), "a", cells=cells).count() == 0


def test_only_candidates_are_grouped(spark):
    df = spark.range(200_000).union(spark.range(100)).withColumn("name", F.concat(F.lit("n"), "id"))
    left = repeats.candidates(df, "name", cells=1 << 22)
    assert 200 <= left.count() < 2_000  # of 200,100 rows, 200 of them repeated


def test_cells_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        repeats.candidates(spark.range(3), "id", cells=1000)
