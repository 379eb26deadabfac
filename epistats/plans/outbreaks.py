"""Outbreaks: neighbouring counties with high incidence, week by week."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.functions import week_start
from epistats.operators.groups import linked_groups
from epistats.plans.county import county_days, with_daily_new

EARTH_KM = 6371.0


def _distance_km(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places in degrees."""
    a, b = F.radians(lat), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def _with_cells(hot: DataFrame, km: float) -> tuple[DataFrame, float, float]:
    """``hot`` with each place as a point ``at`` in space and the cube ``cell`` that it lies in; also the cubes' side and the chord of ``km``.

    Cubes are so small that any two places in one are at most ``km`` apart. A county without a place has a cell of its own.
    """
    lat, lon = F.radians("Lat"), F.radians("Long_")
    chord = 2 * EARTH_KM * math.sin(min(km / (2 * EARTH_KM), math.pi / 2))
    side = chord / math.sqrt(3) * (1 - 1e-6)
    at = F.array(*(EARTH_KM * x for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))))
    hot = hot.withColumn("at", F.when(~F.isnan(F.col("Lat") + F.col("Long_")), at))
    cell = F.array(*(F.floor(F.col("at")[axis] / side) for axis in range(3)))
    return hot.withColumn("cell", F.when(F.col("at").isNotNull(), cell).otherwise(F.array("UID"))), side, chord


def _linked_cells(hot: DataFrame, side: float, chord: float, km: float) -> DataFrame:
    """Links (a, b) between cells of a week that hold two counties at most ``km`` apart.

    Each county asks only the cells that its circle touches, and each of them only until one county there is near enough.
    """
    steps = [step for step in itertools.product(range(-2, 3), repeat=3) if step > (0, 0, 0)]
    asked = hot.where("at is not null").withColumn("step", F.explode(F.array(*(F.array(*map(F.lit, step)) for step in steps))))
    asked = asked.withColumn("other", F.array(*(F.col("cell")[axis] + F.col("step")[axis] for axis in range(3))))
    gap, middle = F.lit(0.0), F.lit(0.0)
    for axis in range(3):
        low, place = F.col("other")[axis] * side, F.col("at")[axis]
        gap += F.pow(F.greatest(low - place, place - low - side, F.lit(0.0)), 2)
        middle += F.pow(low + side / 2, 2)
    # cubes that the globe's surface doesn't cross hold no county
    asked = asked.where((gap <= chord**2 * (1 + 1e-6)) & (F.abs(F.sqrt(middle) - EARTH_KM) <= side))
    asked = asked.select("Week_date", "cell", "other", "Lat", "Long_").alias("l")
    near = _distance_km(*map(F.col, ("l.Lat", "l.Long_", "r.Lat", "r.Long_"))) <= km
    found = asked.join(hot.alias("r"), (F.col("l.Week_date") == F.col("r.Week_date")) & (F.col("l.other") == F.col("r.cell")) & near, "left_semi")
    return found.select(F.struct("Week_date", "cell").alias("a"), F.struct("Week_date", F.col("other").alias("cell")).alias("b"))


def hot_counties(county: DataFrame, population: DataFrame, per_100k: int) -> DataFrame:
    """(Week_date, UID, new_cases, Lat, Long_) of counties with at least ``per_100k`` new cases per 100,000 residents in a Sunday-start week."""
    weekly = with_daily_new(county_days(county)).groupBy(week_start("Date").alias("Week_date"), "UID").agg(F.sum("new_confirmed").alias("new_cases"))
    places = county.groupBy("UID").agg(F.max(F.struct("Date", "Lat", "Long_")).alias("p")).select("UID", "p.Lat", "p.Long_")
    weekly = weekly.join(population.where("Population > 0").select("UID", "Population"), "UID")
    return weekly.where(F.col("new_cases") * 100_000 >= per_100k * F.col("Population")).drop("Population").join(places, "UID")


def weekly_outbreak_groups(county: DataFrame, population: DataFrame, per_100k: int = 100, km: float = 50.0) -> DataFrame:
    """Hot counties of each week, joined to groups where they are at most ``km`` apart, directly or over others.

    Counties of one small cell always belong together, so that links are sought
    between cells, and their number follows the area and not the square of the
    counties in it. A county without a hot neighbour is a group of its own. Columns:
    Week_date, UID, new_cases, group_id (the group's smallest UID), counties and
    group_cases (the group's totals).
    """
    hot, side, chord = _with_cells(hot_counties(county, population, per_100k), km)
    hot = hot.checkpoint()
    groups = linked_groups(_linked_cells(hot, side, chord, km)).select("node.*", "group")
    rows = hot.select("Week_date", "UID", "new_cases", "cell").join(groups, ["Week_date", "cell"], "left")
    rows = rows.withColumn("group", F.coalesce("group", F.struct("Week_date", "cell")))
    totals = rows.groupBy("group").agg(F.min("UID").alias("group_id"), F.count("*").alias("counties"), F.sum("new_cases").alias("group_cases"))
    return rows.join(totals, "group").select("Week_date", "UID", "new_cases", "group_id", "counties", "group_cases")
