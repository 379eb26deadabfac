"""History of an extract that every load overwrites: one row per version, with the time it was valid."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions import week_start


def weekly_loads(county: DataFrame) -> DataFrame:
    """(load, UID, Confirmed, Deaths): for each Sunday-start week the latest totals of every county that reported in it."""
    latest = F.max(F.struct("Date", "Confirmed", "Deaths")).alias("last")
    return county.groupBy(week_start("Date").alias("load"), "UID").agg(latest).select("load", "UID", "last.Confirmed", "last.Deaths")


def history_of(loads: DataFrame, key: str = "UID", values: Sequence[str] = ("Confirmed", "Deaths")) -> DataFrame:
    """(``key``, valid_from, valid_to, *``values``) of all ``loads``, dated by their column load.

    A version lasts over successive loads that hold the key with the same
    values. valid_to is the next load's date, NULL while the last load has it. A
    key that is missing from a load and returns starts a new version.
    """
    dates = loads.select("load").distinct()
    dates = dates.withColumn("next", F.lead("load").over(Window.orderBy("load")))  # one row for each load
    by_key = Window.partitionBy(key).orderBy("load")
    same = [F.col(v).eqNullSafe(F.lag(v).over(by_key)) for v in values]
    goes_on = F.lag("next").over(by_key).eqNullSafe(F.col("load"))
    for s in same:
        goes_on &= s
    runs = loads.join(dates, "load").withColumn("new", F.when(goes_on, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("new").over(by_key)).groupBy(key, "run", *values)
    return runs.agg(F.min("load").alias("valid_from"), F.max(F.struct("load", "next")).alias("end")).select(key, "valid_from", F.col("end.next").alias("valid_to"), *values)


def with_load(history: DataFrame, load: DataFrame, date: dt.date, key: str = "UID", values: Sequence[str] = ("Confirmed", "Deaths")) -> DataFrame:
    """``history`` after one more ``load`` (``key``, *``values``), which must be the latest.

    Versions that the load doesn't hold end at ``date``; what it holds anew begins
    there. What an earlier run of the same load did is undone first, so applying
    it again changes nothing, and a corrected load takes the place of the first.
    """
    at = F.lit(date)
    before = history.where(F.col("valid_from") < at).withColumn("valid_to", F.when(F.col("valid_to") < at, F.col("valid_to")))
    held = load.select(F.col(key).alias("_key"), *(F.col(v).alias(f"_{v}") for v in values)).distinct()
    same = F.col("valid_to").isNull() & (F.col(key) == F.col("_key"))
    for v in values:
        same &= F.col(v).eqNullSafe(F.col(f"_{v}"))
    ended = before.join(held, same, "left").withColumn("valid_to", F.when(F.col("_key").isNull(), F.coalesce("valid_to", at)))
    begun = held.join(before, same, "left_anti").select(F.col("_key").alias(key), at.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), *(F.col(f"_{v}").alias(v) for v in values))
    return ended.select(*begun.columns).union(begun)
