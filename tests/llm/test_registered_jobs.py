"""The jobs over whole tables against plain versions of what they promise."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from epistats.llm import queries

BLANK = "\x20\x09-\x0d"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


def _rows(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def test_contaminated_documents(spark, folder):
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(text or ""))

    windows = defaultdict(set)
    for item, text in _rows(spark, folder, "benchmark", "item_id", "text"):
        w = words(text)
        for i in range(max(len(w) - 12, 1) if w else 0):
            windows[tuple(w[i : i + 13])].add(str(item))
    expected = []
    for doc, text in _rows(spark, folder, "documents", "doc_id", "text"):
        w, hit, items = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.append((doc, len(w), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(w)))
    assert sorted(map(tuple, queries.contaminated_documents(spark, folder).collect())) == sorted(expected)


def test_near_duplicate_groups(spark, folder):
    prints = {}
    for doc, text in _rows(spark, folder, "documents", "doc_id", "text"):
        w = re.findall(f"[^{BLANK}]+", _lower(text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(max(len(w) - 3, 1) if w else 0)]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {d: d for d in prints}
    docs, changed = sorted(prints), True
    near = [(a, b) for i, a in enumerate(docs) for b in docs[i + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 4]
    while changed:
        changed = False
        for a, b in near:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert found == {d: (f"{prints[d]:016x}", root[d]) for d in docs}


def test_sharded_documents(spark, folder):
    texts = dict(_rows(spark, folder, "documents", "doc_id", "text"))
    rows = queries.sharded_documents(spark, folder).collect()
    assert len(rows) == len(_rows(spark, folder, "documents", "doc_id"))
    total, by_shard = Counter(), defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"] or 0) == (len(data) + 1, zlib.crc32(data))
        total[r["shard"]] += r["size"]
        by_shard[r["shard"]].append(r["slot"])
    assert sorted(by_shard) == list(range(16)) and all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert max(total.values()) - min(total.values()) <= 2 * max(r["size"] for r in rows)


def test_mixed_documents(spark, folder):
    docs = {d: (s, len(re.findall(f"[^{BLANK}]+", t or ""))) for d, s, t in _rows(spark, folder, "documents", "doc_id", "source", "text")}
    sizes = Counter()
    for source, size in docs.values():
        sizes[source] += size
    taken, targets = Counter(), {}
    for r in queries.mixed_documents(spark, folder).collect():
        source, size = docs[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size, sizes[source]) and 0 <= r["taken"] <= 2 * size
        taken[source] += r["taken"]
        targets[source] = r["target"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values())) and all(t <= 2 * sizes[s] + 1e-6 for s, t in targets.items())
    largest = max(size for _, size in docs.values())
    assert all(abs(taken[s] - targets[s]) <= largest for s in targets)


def test_held_out_parts_and_scores(spark, folder):
    for r in queries.document_quality(spark, folder).collect():
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)


def test_pipeline_keeps_clean_documents_once_mixed_and_sharded(spark, folder):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    bad = {r["doc_id"] for r in queries.contaminated_documents(spark, folder).where("contaminated").collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    copies = Counter(r["doc_id"] for r in rows)
    assert set(copies) <= set(docs) - bad and max(copies.values()) <= 2
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows) and {r["shard"] for r in rows} == set(range(16))
