"""Row-level clean-up shared by the daily and county jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Drop exact repeats: rows equal in every column, NULL equal to NULL.

    The de-duplication is a partial/final aggregate: each task collapses its
    own copies before the shuffle, so even a row repeated millions of times
    crosses the network once per task. With ``cluster_by`` the distinct rows
    are then hash-partitioned on those columns, and later windows or
    aggregates keyed by them reuse that exchange. Use it with keys whose
    groups stay small once repeats are gone, such as a reporting area.
    """
    deduped = df.distinct()
    return deduped.repartition(*cluster_by) if cluster_by else deduped
