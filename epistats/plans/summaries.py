"""County activity over any span of days, answered from small stored summaries.

Distinct counts and quantiles of a span can't be added up from those of its days.
Sketches can be merged instead: one for which counties had new cases, one for how
many cases they had. They are stored per state and day; any span is then a merge
of a few rows, and the feed isn't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.plans.county import county_days, with_daily_new

QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}
# Relative error of distinct counts 0.8 %, one standard deviation.
COUNT_REGISTERS = 14
# Rank error of quantiles about 0.4 %.
QUANTILE_SIZE = 800


def daily_summaries(county: DataFrame) -> DataFrame:
    """(Province_State, Date, active, cases): a sketch of the counties with new cases that day, and one of all counties' new cases."""
    active = F.when(F.col("new_confirmed") > 0, F.col("UID"))
    return with_daily_new(county_days(county)).groupBy("Province_State", "Date").agg(
        F.hll_sketch_agg(active, COUNT_REGISTERS).alias("active"), F.kll_sketch_agg_bigint("new_confirmed", QUANTILE_SIZE).alias("cases")
    )


def _merged(summaries: DataFrame, *by) -> DataFrame:
    return summaries.groupBy("Province_State", *by).agg(F.hll_union_agg("active").alias("active"), F.kll_merge_agg_bigint("cases").alias("cases"))


def monthly_summaries(summaries: DataFrame) -> DataFrame:
    """Daily summaries merged to one for each month, with the month's first day as Date."""
    return _merged(summaries, F.trunc("Date", "month").alias("Date"))


def activity(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """(Province_State, first, last, counties_estimate, q50, q90, q99) for ``spans`` (first, last, Date), which list each Date of a span.

    The Dates of summaries and spans are days, or months' first days. A span
    without a county-day of a state has no row for it.
    """
    found = _merged(summaries.join(spans, "Date"), "first", "last")
    quantiles = [F.kll_sketch_get_quantile_bigint("cases", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return found.select("Province_State", "first", "last", F.hll_sketch_estimate("active").cast("double").alias("counties_estimate"), *quantiles)


def month_spans(summaries: DataFrame) -> DataFrame:
    """(first, last, Date) for every span from one month to the same or a later one, among the months from the first to the last Date."""
    months = summaries.agg(F.sequence(F.trunc(F.min("Date"), "month"), F.trunc(F.max("Date"), "month"), F.expr("interval 1 month")).alias("all"))
    spans = months.select(F.explode("all").alias("first"), "all").select("first", F.explode("all").alias("last")).where("first <= last")
    return spans.withColumn("Date", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))))
