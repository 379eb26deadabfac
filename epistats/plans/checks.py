"""Column tests: uniqueness and not-null, as failing-row queries.

A test passes when its query returns no rows. The row-returning forms are for
inspection; ``test_failures`` counts them for a run report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` found in two or more rows, with its row count.

    Values compare as exact strings (case, blanks and Unicode form matter);
    NULLs are never reported. One partial/final aggregate.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, all columns unchanged, repeats kept."""
    return df.where(F.col(column).isNull())


def not_null_rows(df: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The rows with a value in all of ``columns``, and the others; together they are all rows."""
    present = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in columns))
    return df.where(present), df.where(~present)


def test_failures(df: DataFrame, column: str, test: str) -> DataFrame:
    """One-row count of the failing rows of ``test`` ('unique' or 'not_null')."""
    if test == "unique":
        # The unique test fails once per offending value, not per row.
        return check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
    if test == "not_null":
        return check_not_null(df, column).agg(F.count(F.lit(1)).alias("failures"))
    raise ValueError(f"unknown column test {test!r}")


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows and NULL count of every column of ``df``, one output row per column.

    One aggregate pass computes all counts; the single result row is then
    unpivoted. NaN and infinities are values, not NULLs; empty strings too.
    Column names are reported exactly as stored.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(names)
    ]
    one = df.agg(*aggs)
    per_column = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(names)])
    )
    return one.select(F.col("_rows"), per_column.alias("_c")).select(
        F.lit(table).alias("table"),
        F.col("_c.column").alias("column"),
        F.col("_rows").alias("rows"),
        F.col("_c.nulls").alias("nulls"),
    )
