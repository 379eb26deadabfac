"""Working columns never meet those of a table, and several passes over a benchmark give what one gives."""

from __future__ import annotations

import random

import pytest

from epistats.llm import decontaminate, mixture, simhash


def test_several_passes_give_the_same_hits_as_one(spark, monkeypatch):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(12)]
    items = [(str(i), " ".join(rng.choices(words, k=rng.randint(1, 6)))) for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 80)))) for i in range(50)] + [(50, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "7 AS _pass_0")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    one = sorted(decontaminate.with_hits(docs, benchmark, window=3).collect())
    monkeypatch.setattr(decontaminate, "PASS_WORDS", 40)
    several = decontaminate.with_hits(docs, benchmark, window=3)
    assert several.columns == ["doc_id", "text", "_pass_0", "hits"]
    assert sorted(several.collect()) == one
    assert any(len(r["hits"]["spans"]) > 1 for r in one)


def test_mix_keeps_columns_with_its_own_names(spark):
    rows = [(i, ["a", "b"][i % 2 :], "x y " * i, 7, 8) for i in range(1, 20)] + [(20, None, "z", 7, 8), (21, [], "z", 7, 8), (22, [None], "z", 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, text string, _size int, _set int")
    mixed, sources = mixture.mix(docs, mixture.in_turn(1))
    assert mixed.columns == [*docs.columns, "__size", "__copies"] and set(sources) == {"a", "b", None}
    found = {r["doc_id"]: r for r in mixed.collect()}
    assert len(found) == 22 and all((r["_size"], r["_set"], r["__size"]) == (7, 8, len(r["text"].split())) for r in found.values())
    assert found[20]["__copies"] == found[21]["__copies"] == 0
    assert mixture.repeated(mixed, docs.columns).columns == docs.columns


@pytest.mark.parametrize("again", [False, True])
def test_near_duplicates_keep_columns_with_working_names(spark, again):
    rows = [(1, "one text here now"), (2, "one text here now"), (3, "another one")] + [(3, "another one"), (None, "no id")] * again
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id AS _id", "5 AS _fp", "6 AS _print", "7 AS fp")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["_id"] or 0, r["_fp"], r["_print"]) for r in kept.collect()) == [(0, 0, 5, 6)] * again + [(1, 1, 5, 6), (3, 3, 5, 6)]


def test_fingerprint_of_a_text_longer_than_a_slice(spark, monkeypatch):
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcdefgh", k=n)) for n in (0, 1, 3, 4, 500, 5000)] + [None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    whole = [r[0] for r in rows.select(simhash.fingerprint("text")).collect()]
    import pyarrow as pa

    monkeypatch.setattr(simhash, "_SHINGLES", 7)
    assert simhash._fingerprints(pa.array(texts), 4, 42).to_pylist() == whole
    assert whole[0] == whole[-1] == 0 and len(set(whole)) == 6
