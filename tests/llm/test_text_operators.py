"""Operators on texts against plain per-row versions, with odd rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epistats.llm import decontaminate, quality, simhash, token_counts

BLANKS = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _passages(docs, items, size: int) -> dict:
    """(words, hit words, items) of each document, window by window."""
    owners: dict[tuple, set[str]] = {}
    for name, text in items:
        words = _words(text, ALPHANUMERIC)
        for at in range(max(len(words) - size + 1, min(len(words), 1))):
            owners.setdefault(tuple(words[at : at + size]), set()).add("" if name is None else str(name))
    out = {}
    for name, text in docs:
        words, hit, found = _words(text, ALPHANUMERIC), set(), set()
        for length in {len(p) for p in owners}:
            for at in range(len(words) - length + 1):
                if own := owners.get(tuple(words[at : at + length])):
                    hit |= set(range(at, at + length))
                    found |= own
        out[name] = (len(words), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("pass_words", [500_000, 50])
def test_passages_match_word_by_word_search(spark, monkeypatch, pass_words):
    monkeypatch.setattr(decontaminate, "PASS_WORDS", pass_words)
    dice = random.Random(3)
    vocabulary = ["a", "B", "ab", "É", "c-d", "0", "long" * 9]
    docs = [(i, " ".join(dice.choices(vocabulary, k=dice.randint(0, 40)))) for i in range(150)] + [(900, None), (901, ""), (902, "a b " * 5000)]
    items = [(i, " ".join(dice.choices(vocabulary, k=dice.choice([0, 1, 4, 6, 9])))) for i in range(25)] + [(None, "a b"), (3, "c c"), (5, None)]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, n_hit string, items int")
    found = decontaminate.with_hits(frame, spark.createDataFrame(items, "item_id long, text string"), window=4)
    assert found.columns == [*frame.columns, "hits"]
    assert {r.doc_id: (r.hits.n_words, r.hits.n_hit, r.hits["items"]) for r in found.collect()} == _passages(docs, items, 4)


def test_passages_in_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.with_hits(docs, items).first().hits.n_hit == 0
    assert decontaminate.with_hits(docs.limit(0), items).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_match_the_library(tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read(), token_counts.whole_tokens(library))
    dice = random.Random(5)
    pieces = [" ", "  ", "\n", "\t", "a", "the", "'s", "'ll", "1", "é", "\u00a0", "\u3000", "\x1c", "\x85", "漢", "\U0003fc3b", "<|endoftext|>", "<|", "🙂", "\r\n"]
    texts = ["".join(dice.choices(pieces, k=dice.randint(0, 14))) for _ in range(20_000)] + ["x" * 30_000, "the " * 9_000]
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.count(None) == 0


def test_token_counts_of_a_column(spark, tokenizer_file):
    count = token_counts.token_counter(spark, tokenizer_file)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "the end")], "doc_id long, text string").select("doc_id", count("text").alias("n")).collect()
    assert {r.doc_id: r.n for r in rows} == {1: 0, 2: 0, 3: 2}


def _fingerprint(text: str | None) -> int:
    words = _words(text, BLANKS)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashed = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def _components(prints: dict[int, int], radius: int) -> dict[int, int]:
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    near, label = np.bitwise_count(values[:, None] ^ values) <= radius, np.arange(len(ids))
    while True:
        lower = np.array([label[row].min() for row in near])
        if (lower == label).all():
            return {i: ids[j] for i, j in zip(ids, label)}
        label = lower


def test_near_duplicates_match_all_pairs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    prints = {r.doc_id: _fingerprint(r.text) for r in docs.select("doc_id", "text").collect()}
    expected = _components(prints, 4)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], expected[i]) for i in prints}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


@pytest.fixture
def small_batches(spark):
    """Tasks get rows in small batches, so that a shard of a test's size spans many."""
    spark.conf.set(name := "spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    yield
    spark.conf.unset(name)


@pytest.mark.parametrize("tree_size", [16384, 20])
def test_links_of_large_shards_join_the_same_groups(spark, small_batches, tree_size):
    dice = random.Random(7)
    centres = [dice.getrandbits(64) for _ in range(4)]
    values = {c for c in centres} | {centres[i % 4] ^ 1 << dice.randrange(64) ^ 1 << dice.randrange(64) ^ 1 << dice.randrange(64) for i in range(300)}
    prints = dict(enumerate(sorted(values)))
    frame = spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in prints.items()], "fp long, doc long")
    root = {r.node: r.root for r in simhash.connected(simhash.near_links(frame, 4, tree_size)).collect()}
    assert {i: root.get(i, i) for i in prints} == _components(prints, 4)


def test_large_shards_fall_apart_into_finer_ones(spark, small_batches, monkeypatch):
    """Fingerprints that share two blocks and little else meet in finer shards; none is cut into parts that all meet."""
    dice, left = random.Random(3), []
    shared = simhash.shard_masks(4)[4]
    values = {dice.getrandbits(64) & ~shared for _ in range(2500)}
    values |= {v ^ (1 << dice.randrange(64) | 1 << dice.randrange(64)) & ~shared for v in sorted(values)[:500]}
    searched = simhash._searched
    monkeypatch.setattr(simhash, "_searched", lambda *given: left.append(searched(*given)) or left[-1])
    prints = dict(enumerate(sorted(values)))
    frame = spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in prints.items()], "fp long, doc long")
    root = {r.node: r.root for r in simhash.connected(simhash.near_links(frame, 4, 256)).collect()}
    assert {i: root.get(i, i) for i in prints} == _components(prints, 4)
    assert [parts.isEmpty() for _, parts in left] == [False, True]


@pytest.mark.parametrize("max_bits", [0, 1, 4, 7])
def test_near_fingerprints_share_a_finer_shard_of_every_shard_they_share(max_bits):
    dice = random.Random(max_bits)
    for _ in range(200):
        differing = sum(1 << bit for bit in dice.sample(range(64), max_bits))
        together = [m for m in simhash.shard_masks(max_bits) if not m & differing]
        assert together and all(any(not f & differing for f in simhash.finer_masks(m, max_bits)) for m in together)


def test_near_duplicates_without_ids_and_with_repeated_rows(spark):
    rows = [(4, "a b c d e"), (2, "a b c d e"), (2, "a b c d e"), (7, None), (8, ""), (None, "only here"), (None, "only here"), (None, "a b c d e")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted([(4, 2), (2, 2), (2, 2), (7, 7), (8, 7), (None, None), (None, None), (None, 2)], key=str)
    assert sorted(((r.doc_id, r.text) for r in simhash.without_near_duplicates(docs).collect()), key=str) == sorted([(2, "a b c d e"), (7, None), (None, "only here")], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality is not null")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    score = quality.quality_scorer(docs, labels.where(~held_out))
    rows = docs.join(labels.where(held_out), "doc_id").select(score("text").alias("score"), "quality").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    for label in (0, 1):
        own = [(r.score >= 0.3) == bool(label) for r in rows if r.quality == label]
        assert sum(own) / len(own) > 0.95


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "fine words"), (3, "fine words"), (4, "!! ## !!")], "doc_id long, text string")
    none = quality.quality_scorer(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(none("text")).collect()] == [0.5] * 5
    some = quality.quality_scorer(docs, spark.createDataFrame([(3, 1), (4, 0), (99, 1), (1, None)], "doc_id long, quality int"))
    scores = [r[0] for r in docs.select(some("text")).collect()]
    assert scores[0] == scores[1] == pytest.approx(2 / 3) and scores[2] == scores[3] > scores[4]


def test_quality_learns_from_one_document_of_each_id(spark, monkeypatch):
    learned, fit = [], quality.NeighbourVote.fit
    monkeypatch.setattr(quality.NeighbourVote, "fit", lambda counts, labels, *rest: learned.append(sorted(labels)) or fit(counts, labels, *rest))
    docs = spark.createDataFrame([(1, f"copy {i}") for i in range(50)] + [(2, "other words")], "doc_id long, text string")
    quality.quality_scorer(docs, spark.createDataFrame([(1, 1), (2, 0), (2, 0)], "doc_id long, quality int"))
    assert learned == [[0, 0, 1]]
