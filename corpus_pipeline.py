"""Builds a training corpus from raw documents: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``folder`` holds
the tables documents, labels and benchmark. What a stage returns is written as
Parquet below the session's shared folder, and the next one reads it from there,
so lost executors cost no more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistats.llm import decontaminate, mixture, quality, shards, simhash
from epistats.llm.columns import unused
from epistats.session import work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose labelled neighbours mostly have good quality; texts without words stay."""
    score = quality.quality_scorer(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(score(F.col("text")) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by fingerprints that differ in four bits or fewer."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of whose words less than a twentieth stand in benchmark passages."""
    (hits,) = unused(docs.columns, "hits")
    found = decontaminate.with_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), name=hits)
    return found.where(~decontaminate.contaminated(F.col(hits))).drop(hits)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One and a half times the words, by source weights of 3, 1 and 2 in turn; a document appears as often as it is taken."""
    mixed, _ = mixture.mix(docs, mixture.in_turn(3, 1, 2), sources=F.array("source"))
    return mixture.repeated(mixed, docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document, copies included, in 16 shards of equal bytes."""
    return shards.shard_by_bytes(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; the result is the last one's."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{out}/{number}")
        docs = spark.read.parquet(path)
    return docs
