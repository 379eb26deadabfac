"""Weekly new cases and deaths per country, kept current from the daily feed stream.

Each micro-batch lands those rows in a lake table that it lacks (see ``lake_sink``),
and stores their sums per week and country under the batch's number. Readers add
these up, so no earlier report is summed again. A batch that runs again after a
stop replaces its own sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epistats.functions import week_start
from epistats.streaming import lake_sink

REPORTS, TOTALS = "reports", "totals"


def weekly_sums(reports: DataFrame) -> DataFrame:
    """Sums of distinct daily rows per week and country; ``new_deaths`` is NULL if all values are."""
    return reports.groupBy(week_start("Date").alias("Week_date"), F.col("Country_region").alias("Country")).agg(
        F.sum("New_cases").alias("new_cases"),
        F.sum("New_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("rows"),
    )


def start_weekly_totals(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that keeps the weekly totals under ``store`` current."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        months = lake_sink.store_batch(batch, batch_id, f"{store}/{REPORTS}", None, "Date")
        landed = lake_sink.landed(batch.sparkSession, f"{store}/{REPORTS}", months)
        if landed is None:
            return
        sums = weekly_sums(landed.where(F.col(lake_sink.BATCH) == batch_id)).withColumn(lake_sink.BATCH, F.lit(batch_id))
        sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(lake_sink.BATCH).parquet(f"{store}/{TOTALS}")

    return lake_sink.start(stream, refresh, checkpoint, available_now)


def weekly_totals(spark: SparkSession, store: str) -> DataFrame:
    """The current weekly totals."""
    sums = spark.read.parquet(f"{store}/{TOTALS}").groupBy("Week_date", "Country")
    return sums.agg(*(F.sum(c).alias(c) for c in ("new_cases", "new_deaths", "rows")))
