"""Daily time-series helpers: calendar gaps, filled days, previous reports.

All of them work per series key (a country, an area or a county) with window
functions, so the only exchange is the one that clusters rows by that key.
A series holds at most one row per calendar day, so a window partition never
grows with the size of the data, only with the length of the calendar.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Sequence

import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistats.functions import day_number


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def gap_dates(days: DataFrame, keys: Sequence[str], date: str = "Date") -> DataFrame:
    """(keys, date) for every calendar date strictly between two reported dates.

    ``days`` must hold distinct (keys, date) pairs. Uses ``lead`` over each
    series and explodes only the missing dates, so no calendar table or join
    is needed.
    """
    w = Window.partitionBy(*keys).orderBy(date)
    nxt = days.select(*keys, date, F.lead(date).over(w).alias("_next"))
    gaps = nxt.where(F.datediff("_next", date) > 1)
    return gaps.select(
        *keys,
        F.explode(F.sequence(F.date_add(date, 1), F.date_sub("_next", 1))).alias(date),
    )


def fill_days(
    series: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    date: str = "Date",
    fill: Sequence[str] = (),
) -> DataFrame:
    """Complete each series to one row per calendar day from its first to last date.

    ``series`` has one row per (keys, date). A missing day gets 0 for each
    column of ``values`` and, for each column of ``fill``, the value of the
    latest reported day. A boolean ``filled`` column marks the added rows.
    One window per series plus an explode; no join.
    """
    w = Window.partitionBy(*keys).orderBy(date)
    with_next = series.withColumn("_next", F.lead(date).over(w))
    span = F.sequence(F.col(date), F.coalesce(F.date_sub("_next", 1), F.col(date)))
    exploded = with_next.select(
        *keys,
        F.col(date).alias("_reported"),
        *_cols(values),
        *_cols(fill),
        F.explode(span).alias("_day"),
    )
    is_reported = F.col("_day") == F.col("_reported")
    return exploded.select(
        *keys,
        F.col("_day").alias(date),
        *[F.when(is_reported, F.col(v)).otherwise(F.lit(0)).alias(v) for v in values],
        *_cols(fill),
        (~is_reported).alias("filled"),
    )


def previous_report(
    rows: DataFrame,
    keys: Sequence[str],
    measure: str,
    date: str = "Date",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Distinct (keys, date, measure, *carry) with the series' previous report.

    ``prev_date`` is the latest date of the same series before the row's date
    (NULL on the first date); ``prev_<measure>`` is the largest ``measure``
    among the rows of that date. Each (series, date) is reduced by one
    partial/final aggregate to its largest value and the set of its distinct
    (measure, *carry) values, so the window that looks one date back runs
    over one row per series and date however many rows a series sends; the
    sets are exploded afterwards. No join is needed.
    """
    per_date = rows.groupBy(*keys, date).agg(
        F.max(measure).alias("_day_max"),
        F.collect_set(F.struct(measure, *carry)).alias("_values"),
    )
    w = Window.partitionBy(*keys).orderBy(date)
    # The window is evaluated in its own projection, before the explode, so the
    # lag looks at the previous date rather than at a sibling value.
    with_prev = per_date.select(
        *keys,
        date,
        "_values",
        F.lag(date).over(w).alias("prev_date"),
        F.lag("_day_max").over(w).alias(f"prev_{measure}"),
    )
    exploded = with_prev.select(*keys, date, F.explode("_values").alias("_v"), "prev_date", f"prev_{measure}")
    return exploded.select(*keys, date, "_v.*", "prev_date", f"prev_{measure}")


def median_of_sorted(sorted_values: Column, n: int) -> Column:
    """Median of a sorted array of ``n`` numbers as a double (mean of the middle two if even).

    NULL when the array is shorter than ``n``, so it is safe to evaluate before
    a size filter (Spark does not promise predicate order).
    """
    if n % 2:
        return F.try_element_at(sorted_values, F.lit(n // 2 + 1)).cast("double")
    lo = F.try_element_at(sorted_values, F.lit(n // 2)).cast("double")
    hi = F.try_element_at(sorted_values, F.lit(n // 2 + 1)).cast("double")
    return (lo + hi) / F.lit(2.0)


def _doubling_scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Days back to the latest earlier day whose total was at most half, per series.

    Input rows arrive clustered by series key and sorted by (key, day), split
    into Arrow batches at arbitrary points, so the scan state is carried from
    one batch to the next and reset when the key changes. For each series it
    keeps a stack of earlier (day, total) pairs with strictly increasing
    totals: an older day with a total at least as large as a newer one can
    never be the latest qualifying day, so it is dropped. The qualifying pairs
    form a prefix of the stack, found by bisection: O(n log n) per series.
    """
    current = object()
    stack_days: list[int] = []
    stack_twice: list[int] = []
    stack_totals: list[int] = []
    for pdf in batches:
        keys = pdf.iloc[:, 0].tolist()
        result = []
        for key, day, total in zip(keys, pdf["day"].tolist(), pdf["Confirmed"].tolist()):
            if key != current:
                current = key
                stack_days, stack_twice, stack_totals = [], [], []
            k = bisect.bisect_right(stack_twice, total) if total > 0 else 0
            result.append(day - stack_days[k - 1] if k > 0 else None)
            while stack_totals and stack_totals[-1] >= total:
                stack_totals.pop()
                stack_twice.pop()
                stack_days.pop()
            stack_days.append(day)
            stack_totals.append(total)
            stack_twice.append(2 * total)
        yield pdf.assign(doubling_days=pd.array(result, dtype="Int32"))


def doubling_days_per_series(series: DataFrame, key: str, key_type: str) -> DataFrame:
    """Add ``doubling_days`` to a (key, Date, Confirmed) series with one row per key and date.

    For each key and date d with total C(d) > 0: d minus the latest earlier
    date d' with 2 * C(d') <= C(d); NULL otherwise. Rows are clustered by key
    and sorted by (key, day) with one exchange, then scanned once per
    partition; a series is never split across tasks and holds at most one row
    per calendar day.
    """
    prepared = series.select(key, day_number("Date").alias("day"), "Confirmed")
    ordered = prepared.repartition(key).sortWithinPartitions(key, "day")
    out = ordered.mapInPandas(
        _doubling_scan, f"{key} {key_type}, day int, Confirmed long, doubling_days int"
    )
    return out.select(key, F.date_from_unix_date("day").alias("Date"), "Confirmed", "doubling_days")
