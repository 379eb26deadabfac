"""County surge alerts from the county feed read as a stream.

An alert is raised for a county-day when the county's new cases of the last
seven days reach ``min_cases`` and at least ``factor`` times those of the
seven days before. Daily new cases are changes of the running total between
consecutive reports, so both sums telescope to differences of running totals
looked up "as of" a date:

    new_7d(D)  = C(D) - C_asof(D - 7)
    prev_7d(D) = C_asof(D - 7) - C_asof(D - 14)

where C_asof(x) is the total of the latest report on or before x (0 if none).

Counties are dealt over ``BLOCKS`` groups of ``applyInPandasWithState``, since a
call for each county would take far longer than its few numbers. A group's state
holds the day, total and alert mark of every report of its counties and a
version counter. A batch that brings new days recomputes every alert of their
county from its earliest new day on and emits each alert that holds, plus a
retraction for each earlier alert that no longer does. Nothing expires: a county
that was silent for months goes on from its last total, and a report may come
however late. The state grows by 21 bytes for each county and day.

The sink is an append-only alert log; ``current_alerts`` keeps the newest
version per county-day, which drops retracted alerts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

MIN_CASES = 50
FACTOR = 2

LOG_SCHEMA = "UID long, day int, new_7d long, prev_7d long, is_alert boolean, version long"
STATE_SCHEMA = "counties binary, days binary, totals binary, alerting binary, version long"
BLOCKS = 1024
# Numbers kept free for each county's days when the days of many counties stand in one order.
_SPAN = 1 << 34


def _asof(days: np.ndarray, totals: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Total of the latest day <= x for each x (0 before the first day)."""
    idx = np.searchsorted(days, x, side="right") - 1
    out = np.zeros(len(x), dtype=np.int64)
    ok = idx >= 0
    out[ok] = totals[idx[ok]]
    return out


def alert_values(days: np.ndarray, totals: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """new_7d and prev_7d for each target day (days must be sorted and unique)."""
    now = _asof(days, totals, targets)
    week_ago = _asof(days, totals, targets - 7)
    two_weeks_ago = _asof(days, totals, targets - 14)
    return now - week_ago, week_ago - two_weeks_ago


def _surge_state_fn(min_cases: int, factor: int):
    kinds = (np.int64, np.int32, np.int64, np.bool_)

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *stored, version = state.get if state.exists else (b"", b"", b"", b"", 0)
        known = [np.frombuffer(bytes(column), kind) for column, kind in zip(stored, kinds)]
        came = pd.concat([pdf[["UID", "day", "Confirmed"]] for pdf in batches])
        came = [came[column].astype(kind).to_numpy() for column, kind in zip(came.columns, kinds)] + [np.zeros(len(came), np.bool_)]
        columns = [np.concatenate(both) for both in zip(known, came)]
        # Reports by county and day; of copies the first to come stays.
        order = np.lexsort((columns[1], columns[0]))
        uid, day = columns[0][order], columns[1][order]
        first = np.append(True, (np.diff(uid) != 0) | (np.diff(day) != 0))
        uid, day, total, alerting = (column[order][first] for column in columns)
        new = order[first] >= len(known[0])
        if not new.any():
            return
        begins = np.flatnonzero(np.append(True, np.diff(uid) != 0))
        county = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(uid))))
        earliest = np.minimum.reduceat(np.where(new, day, np.iinfo(np.int32).max), begins)
        due = (day >= earliest[county]) & np.logical_or.reduceat(new, begins)[county]
        # All counties in one order, each with a total of 0 before its first day.
        place = county * _SPAN + day
        places, totals = np.insert(place, begins, np.arange(len(begins)) * _SPAN - _SPAN // 2), np.insert(total, begins, 0)
        new_7d, prev_7d = alert_values(places, totals, place[due])
        is_alert = (new_7d >= min_cases) & (new_7d >= factor * prev_7d)
        emit, version = is_alert | alerting[due], version + 1
        alerting[due] = is_alert
        state.update((*(column.tobytes() for column in (uid, day, total, alerting)), version))
        if emit.any():
            changed = {"UID": uid[due], "day": day[due], "new_7d": new_7d, "prev_7d": prev_7d, "is_alert": is_alert}
            yield pd.DataFrame({name: values[emit] for name, values in changed.items()}).assign(version=np.int64(version))

    return update


def start_surge_alerts(
    stream: DataFrame,
    log_table: str,
    checkpoint: str,
    min_cases: int = MIN_CASES,
    factor: int = FACTOR,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that appends alert versions for the county ``stream`` to ``log_table``."""
    block = F.pmod(F.xxhash64("UID"), F.lit(BLOCKS)).alias("block")
    reports = stream.select(block, "UID", F.unix_date("Date").alias("day"), "Confirmed")
    alerts = reports.groupBy("block").applyInPandasWithState(
        _surge_state_fn(min_cases, factor),
        LOG_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", log_table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, log_table: str) -> DataFrame:
    """Alerts that hold now: the newest version of each county-day, if it is an alert."""
    log = spark.read.schema(LOG_SCHEMA).parquet(log_table)
    newest = log.groupBy("UID", "day").agg(
        F.max_by(F.struct("new_7d", "prev_7d", "is_alert"), "version").alias("_v")
    )
    return newest.where(F.col("_v.is_alert")).select(
        "UID",
        F.date_from_unix_date("day").alias("Date"),
        F.col("_v.new_7d").alias("new_7d"),
        F.col("_v.prev_7d").alias("prev_7d"),
    )
