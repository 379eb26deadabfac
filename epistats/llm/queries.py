"""One function of (spark, folder) for each operator, over the tables in that folder with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistats.llm import block_topk, chat, decontaminate, divergence, html_text, mixture, ngrams, quality, repair, reputation, shards, simhash, token_counts

# Written url rules: which hosts and paths are allowed or blocked whatever their reputation.
URL_RULES = (
    reputation.Rule("org", "/", "allow"),
    reputation.Rule("example.org", "/es/", "block"),
    reputation.Rule("example.org", "/en/1", "block"),
    reputation.Rule("com", "/fr/", "allow"),
    reputation.Rule("com", "/de/", "block"),
)
# Below the reserved example domains, every name has an owner of its own.
SHARED_SUFFIXES = ("example.com", "example.net", "example.org")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(id: str, folds: int):
    return F.pmod(F.crc32(F.col(id).cast("string").cast("binary")), F.lit(folds))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words that stand in benchmark passages of 13 words; contaminated if they are a twentieth or more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    hit = decontaminate.with_hits(docs, _table(spark, folder, "benchmark"))
    return hit.select("doc_id", "hits").select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("hits")).alias("contaminated"),
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict by written rules, else by its host's reputation; a page is bad if its label says low quality or toxic."""
    labels = _table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    return reputation.judge_urls(_table(spark, folder, "pages"), labels, URL_RULES, SHARED_SUFFIXES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    score = quality.quality_scorer(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it is longer than a context of 1,024 tokens."""
    count = token_counts.token_counter(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document; sources weigh 3, 1 and 2 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed, sources = mixture.mix(docs, mixture.in_turn(3, 1, 2), sources=F.array("source"))
    aims = spark.createDataFrame([(s, size, float(target)) for s, (size, target) in sources.items()], "of string, source_size long, target double")
    taken = (F.col("_size") * F.col("_copies")).alias("taken")
    return mixed.join(F.broadcast(aims), F.col("source").eqNullSafe(F.col("of"))).select("doc_id", F.col("_size").alias("size"), "source_size", "target", taken)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of three words; a seventh of the documents is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 7) == 2
    model = ngrams.train(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), ngrams.scorer(model)("text").alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Each conversation formatted for training, and what its turns and its loss mask read back as."""
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_part("text")))
    back, learned = chat.read_turns("formatted"), chat.masked_text("formatted", "loss_spans")
    read = formatted.select("conv_id", "formatted", back.alias("turns"), learned.alias("learned"))
    turn = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", block_topk.scaled(F.col("embedding")).alias("vector"))
    return block_topk.top_k(vectors, F.col("vec_id") % 20 == 0)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of equal bytes."""
    placed = shards.shard_by_bytes(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over four words, and its group of those linked by four differing bits or fewer."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repaired_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each of ``conversations`` the faults of its turns, the cheapest edits and what the repaired text reads."""
    log = repair.repair_log(turns)
    counts = [F.sum(F.when(F.col("fault") == f, F.col("times")).otherwise(0)).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0))
    edits = F.sort_array(F.collect_list(F.struct("place", "edit", "times", F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text")).alias("said"))))
    found = log.groupBy("conv_id").agg(gaps.alias("gaps"), *counts, F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), edits.alias("edits"))
    letters = F.transform("edits", lambda e: F.repeat(e["edit"], e["times"].cast("int")))
    found = found.select("*", F.array_join(letters, "").alias("audit"), F.sha2(F.array_join("edits.said", "\n"), 256).alias("repaired_sha256")).drop("edits")
    none = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    out = conversations.select("conv_id").distinct().join(found, "conv_id", "left")
    return out.na.fill(none).na.fill({"audit": ""}).withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))


def differing_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far every source's words differ from those of the other sources in its language, and the terms that mark it."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text, without what surrounds it."""
    extract = html_text.main_text(html_text.default_model(spark))
    pages = _table(spark, folder, "pages").select("page_id", "url", extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
