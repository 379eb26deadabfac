"""Report queries behind the dashboard questions.

Which countries hold the largest share of cases, what share of cases died,
how cases grew over time, which continents carry the fewest cases and how
cases per head compare across population bands. Inputs are the daily feed or
the country profile (``models.country_profile``).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistats.operators.ranking import number_within, order_key, top_k


def _pct(numerator, denominator):
    """100 * numerator / denominator in doubles; NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def confirmed_share(daily: DataFrame, measure: str = "Confirmed") -> DataFrame:
    """Countries by summed ``measure`` with their percent of the world total.

    Every row counts, repeats included, and running totals are summed over
    days as the published figures are. The per-country sums come from one
    partial/final aggregate; the world total and the rank are taken over that
    result, which has one row per country.
    """
    per_country = daily.groupBy(F.col("Country_region").alias("Country")).agg(
        F.sum(measure).alias("Confirmed")
    )
    whole = Window.partitionBy()
    with_total = per_country.withColumn("_total", F.sum("Confirmed").over(whole))
    ranked = number_within(
        with_total, [], [order_key("Confirmed", True), order_key("Country")], "rank"
    )
    return ranked.select(
        "rank",
        "Country",
        "Confirmed",
        _pct(F.col("Confirmed"), F.col("_total")).alias("share_pct"),
    )


def death_ratio(daily: DataFrame, deaths: str = "Deaths", confirmed: str = "Confirmed") -> DataFrame:
    """One row: summed deaths over summed confirmed cases, times 100, unrounded."""
    return daily.agg(
        F.sum(deaths).alias("Deaths"), F.sum(confirmed).alias("Confirmed")
    ).select(
        "Deaths",
        "Confirmed",
        F.when(F.col("Confirmed") != 0, _pct(F.col("Deaths"), F.col("Confirmed"))).alias(
            "death_ratio_pct"
        ),
    )


def global_trend(daily: DataFrame) -> DataFrame:
    """World sums of Confirmed and Deaths per report date."""
    return daily.groupBy("Date").agg(
        F.sum("Confirmed").alias("Confirmed"), F.sum("Deaths").alias("Deaths")
    )


def continent_totals(profile: DataFrame) -> DataFrame:
    """Continents by summed TotalCases, fewest first; NULL continents dropped."""
    g = (
        profile.where(F.col("Continent").isNotNull())
        .groupBy("Continent")
        .agg(F.sum("TotalCases").alias("TotalCases"))
    )
    ranked = number_within(g, [], [order_key("TotalCases"), order_key("Continent")], "rank")
    return ranked.select("rank", "Continent", "TotalCases")


def ratio_by_band(profile: DataFrame) -> DataFrame:
    """Profile rows, rows with a ratio and the mean ratio per population band."""
    return profile.groupBy("Population_Category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("Population_COVID_ratio").alias("rows_with_ratio"),
        F.try_divide(
            F.sum("Population_COVID_ratio").cast("double"), F.count("Population_COVID_ratio")
        ).alias("mean_ratio"),
    )


# A Poisson variate with mean 1 is the number of these that lie below a uniform one.
_POISSON = [sum(math.exp(-1) / math.factorial(k) for k in range(n + 1)) for n in range(16)]


def band_ratio_intervals(profile: DataFrame, draws: int = 4000, level: float = 0.95) -> DataFrame:
    """Mean cases per head of each population band, with the interval that holds ``level`` of its bootstrap means.

    In every draw each country counts as often as a Poisson variate says, which
    stands for drawing with replacement but needs no second pass. The variates
    come from hashes of the country's key and the draw, so neither the order of
    the rows nor their partitions matter. Countries without a ratio don't count.
    """
    rated = profile.where(F.col("Population_COVID_ratio").isNotNull()).select("Population_Category", F.col("Population_COVID_ratio").alias("ratio"), "WHO_Region", "Country", "Continent")
    draw = rated.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
    uniform = F.shiftrightunsigned(F.xxhash64("WHO_Region", "Country", "Continent", "draw"), 11) / F.lit(float(1 << 53))
    times = reduce(lambda a, b: a + b, (F.when(uniform >= below, 1).otherwise(0) for below in _POISSON))
    sums = draw.withColumn("times", times).groupBy("Population_Category", "draw").agg(F.sum(F.col("ratio") * F.col("times")).alias("total"), F.sum("times").alias("n"))
    means = sums.where("n > 0").withColumn("mean", F.col("total").cast("double") / F.col("n"))
    ends = means.groupBy("Population_Category").agg(F.percentile("mean", F.lit((1 - level) / 2)).alias("low"), F.percentile("mean", F.lit((1 + level) / 2)).alias("high"))
    bands = rated.groupBy("Population_Category").agg(F.count("*").alias("countries"), (F.sum("ratio").cast("double") / F.count("*")).alias("mean_ratio"))
    return bands.join(ends, "Population_Category").select("Population_Category", "countries", "mean_ratio", "low", "high")


def top_ratio(profile: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most cases per head, numbered 1..k."""
    order = [
        order_key("Population_COVID_ratio", True),
        order_key("Country"),
        order_key("WHO_Region"),
        order_key("Continent"),
    ]
    best = top_k(profile.where(F.col("Population_COVID_ratio").isNotNull()), order, k)
    return best.select(
        "rank",
        "Country",
        "WHO_Region",
        "Continent",
        "Population",
        "TotalCases",
        "Population_COVID_ratio",
    )


def weekly_top_k(weekly: DataFrame, k: int = 3) -> DataFrame:
    """The weekly ranking cut to its first ``k`` rows per week."""
    return weekly.where(F.col("rn") <= F.lit(k))


def region_continent_rollup(profile: DataFrame) -> DataFrame:
    """Profile case and death totals by (region, continent), by region and for the world.

    A single ``rollup`` aggregate; ``grouping_id`` tells a rolled-up NULL from
    a NULL key value, and names the level of each row.
    """
    g = profile.rollup("WHO_Region", "Continent").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("countries"),
        F.sum("TotalCases").alias("TotalCases"),
        F.sum("TotalDeaths").alias("TotalDeaths"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("region_continent"))
        .when(F.col("_gid") == 1, F.lit("region"))
        .otherwise(F.lit("world"))
    )
    return g.select(
        level.alias("level"), "WHO_Region", "Continent", "countries", "TotalCases", "TotalDeaths"
    )


def ratio_population_regression(profile: DataFrame) -> DataFrame:
    """Least-squares fit of cases per head on log10(population) across countries.

    One row: rows used, intercept, slope and r2. Uses Spark's built-in
    regression aggregates, a single pass with map-side partial aggregation.
    """
    used = profile.where(
        F.col("Population_COVID_ratio").isNotNull() & (F.col("Population") > 0)
    ).select(
        F.col("Population_COVID_ratio").cast("double").alias("y"),
        F.log10(F.col("Population").cast("double")).alias("x"),
    )
    return used.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r2"),
    )


QUANTILE_ACCURACY = 10_000


def approx_new_cases_quantiles(daily: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of daily new cases per region.

    ``percentile_approx`` keeps a mergeable quantile summary per region on each
    task, so the per-region state is bounded by ``accuracy`` and the rank error
    is at most n / ``accuracy``.
    """
    q = F.percentile_approx("New_cases", [0.5, 0.9, 0.99], accuracy)
    return daily.groupBy("WHO_Region").agg(q.alias("_q")).select(
        "WHO_Region",
        F.col("_q")[0].cast("long").alias("q50"),
        F.col("_q")[1].cast("long").alias("q90"),
        F.col("_q")[2].cast("long").alias("q99"),
    )


def approx_heavy_countries(daily: DataFrame, share: float = 0.01) -> DataFrame:
    """Countries sending at least ``share`` of all daily report rows, with their row counts.

    The per-country counts come from one partial/final aggregate, which is
    exact and already as cheap as a sketch: the map side emits one row per
    country and task. The threshold is compared against the total of those
    counts, taken over the per-country result (one row per country).
    """
    counts = daily.groupBy(F.col("Country_region").alias("Country")).agg(
        F.count(F.lit(1)).alias("rows_estimate")
    )
    total = F.sum("rows_estimate").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .where(F.col("rows_estimate").cast("double") >= F.lit(share) * F.col("_n").cast("double"))
        .select("Country", "rows_estimate")
    )
