"""Numbering rows within groups with a fully specified order.

A plain ``row_number() OVER (PARTITION BY p ORDER BY m DESC)`` leaves ties
to chance; every ranking here takes explicit tie-break keys so that results
are stable across runs and partitionings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistats.session import shared_folder


def order_key(name: str, descending: bool = False) -> Column:
    """Sort key with NULLs last in either direction."""
    c = F.col(name)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def number_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "rn",
) -> DataFrame:
    """Add ``name`` = 1..n within each partition, in ``order_by`` order, as bigint.

    An empty ``partition_by`` numbers the whole frame in one task; use it only
    on results whose size is bounded (one row per country or continent).
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def top_k_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str = "rn",
) -> DataFrame:
    """The first ``k`` rows of each partition, numbered 1..k.

    Filtering a ``row_number`` on a constant lets Spark insert a
    ``WindowGroupLimit`` before the shuffle, so each map task forwards at most
    ``k`` rows per group and a hot group costs no more than a cold one.
    """
    return number_within(df, partition_by, order_by, name).where(F.col(name) <= F.lit(k))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole frame, numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its own
    best ``k``); only those ``k`` rows are then numbered.
    """
    best = df.orderBy(*order_by).limit(k)
    return number_within(best, [], order_by, name)


def number_by_ranges(
    df: DataFrame, period: str, measure: str, ties: Sequence[str], name: str = "rn"
) -> DataFrame:
    """Number the rows of each ``period`` by descending ``measure`` (an integer), then ``ties``, NULLs last.

    Fixed ranges of the measure, sixteen for each doubling, are numbered each by
    itself; a range's numbers go on from the rows in higher ranges. Their counts
    are a small table (periods x at most 2,000 ranges), broadcast for the join.
    Nothing is computed before the result is read, so it can be a view.
    """
    value = F.col(measure)
    size = F.floor(F.log2(F.abs(value) + 1) * 16).cast("int")
    ranged = df.withColumn("_range", F.when(value.isNull(), -(1 << 20)).when(value < 0, -size - 1).otherwise(size))
    higher = Window.partitionBy("_period").orderBy(F.desc("_above")).rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(F.col(period).alias("_period"), F.col("_range").alias("_above")).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(higher), F.lit(0))).drop("_rows")
    numbered = number_within(ranged, [period, "_range"], [order_key(measure, True), *map(order_key, ties)], name)
    same = F.col(period).eqNullSafe(F.col("_period")) & (F.col("_range") == F.col("_above"))
    return numbered.join(F.broadcast(counts), same).withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_above", "_period", "_before")


def number_within_large_groups(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "rn",
    slices: int | None = None,
) -> DataFrame:
    """``number_within`` for groups that can outgrow a task.

    A window numbers each group inside one task, so a group holding a large
    share of the rows becomes one long sort on one executor. Here the rows
    are instead range-partitioned on (group keys, order keys): every task
    holds a contiguous slice of the global order, and a hot group is spread
    over as many slices as its size needs. Within a slice, rows are sorted
    and given increasing ids; a small table with one row per (slice, group)
    (at most groups + slices rows) yields how many rows of each group lie in
    earlier slices. The number is that offset plus the row's place in its
    slice.

    ``order_by`` together with ``partition_by`` should order rows totally
    (include a unique tie-break key) so numbers are reproducible. The groups
    themselves must be few, as weeks and states are: their offsets are broadcast.
    """
    keys = [F.col(c).asc_nulls_last() for c in partition_by] + list(order_by)
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    with_id = ordered.withColumn("_rid", F.monotonically_increasing_id()).withColumn(
        "_slice", F.shiftright("_rid", 33)
    )
    # Range bounds come from sampling, so two evaluations could cut different
    # slices. The sliced rows are written once to the shared checkpoint folder
    # and both uses below read that copy, which also survives lost executors.
    shared_folder(df.sparkSession)
    with_id = with_id.checkpoint(eager=True)
    per_slice = with_id.groupBy("_slice", *partition_by).agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0).cast("long")))
    offsets = offsets.select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(c).alias(f"_o_{c}") for c in partition_by],
        "_first",
        "_before",
    )
    cond = F.col("_slice") == F.col("_o_slice")
    for c in partition_by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = with_id.join(F.broadcast(offsets), cond, "inner")
    number = (F.col("_before") + F.col("_rid") - F.col("_first") + F.lit(1)).cast("long")
    return joined.withColumn(name, number).drop(
        "_rid", "_slice", "_o_slice", "_first", "_before", *[f"_o_{c}" for c in partition_by]
    )
