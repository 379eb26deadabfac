"""Cuts a corpus into shards of equal bytes, each a contiguous run of the documents in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistats.session import shared_folder


def shard_by_bytes(docs: DataFrame, shards: int = 16, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, size, text_crc32, shard, slot) of every row.

    The order is that of the ids (NULL first), then of the texts' checksums;
    rows alike in both are interchangeable. size is the text's UTF-8 bytes
    plus 1 (NULL and empty texts: 1). A document goes to the shard in whose
    equal share of all bytes its middle byte falls, so shards differ by about
    one document. slot counts a shard's documents from 0. Other columns don't
    matter, and no rows give no shards.

    Rows without their texts are dealt out by range. Each range's totals give
    the bytes and rows before it (one row per range), so that the running sums
    need no more than a range's rows in one task, however many share an id.
    """
    rows = docs.select(
        F.col(id).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),  # only parts rows that are alike
    )
    shared_folder(docs.sparkSession)
    ranged = rows.repartitionByRange("id", "text_crc32", "row").withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    ranges = ranges.select(
        "range",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )
    within = Window.partitionBy("range").orderBy("id", "text_crc32", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ranged.withColumns({"through": F.sum("size").over(within), "nth": F.count("*").over(within)})
        .join(F.broadcast(ranges), "range")
        .withColumn("middle", 2 * (F.col("bytes_before") + F.col("through")) - F.col("size"))
        .withColumn("shard", F.expr(f"cast(middle * {shards} div (2 * all_bytes) as int)"))
        .withColumn("nth", F.col("rows_before") + F.col("nth") - 1)
    )
    firsts = placed.groupBy("shard").agg(F.min("nth").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(F.col("id").alias(id), "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot"))
