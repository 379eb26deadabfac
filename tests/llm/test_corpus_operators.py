"""Operators over whole corpora: language model, mix, shards, top-k, chat and url reputation, on rows made here."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epistats.llm import block_topk, chat, mixture, ngrams, reputation, shards
from epistats.llm.text import words

TEXTS = ["a b a b c", "A b", "b c c a", None, "", "a b c a b d", "d " * 400]


@pytest.fixture(scope="module")
def model(spark):
    return ngrams.train(spark.createDataFrame([(t,) for t in TEXTS], "text string"))


def test_word_counts_and_base_score(spark, model):
    counts = Counter(w for t in TEXTS for w in [*(t or "").lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    assert (model.n_tokens, model.n_words) == (total, kinds)
    texts = [*TEXTS, "unseen b"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", ngrams.scorer(model)("text").alias("s")).collect()
    for r in rows:
        tokens = [*(r.text or "").lower().split(), None]
        assert (r.s.n_tokens, r.s.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert r.s.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))


def test_probabilities_after_every_context_sum_to_one(model):
    following = np.arange(-1, model.n_words)  # any unknown word, and every known one
    for before in following:
        assert model.chances(np.full(len(following), before), following).sum() == pytest.approx(1)


def test_probabilities_after_two_words_sum_to_one(model):
    following = np.arange(-1, model.n_words)
    for earlier in following:
        for before in following:
            assert model.chances(np.full(len(following), before), following, np.full(len(following), earlier)).sum() == pytest.approx(1)


def test_phrases_count_beyond_the_word_before(spark):
    texts = ["a x b", "c x d"] * 20  # x is followed by b and d alike; only the word before x tells which
    model = ngrams.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    fits, mixed = (r["score"] for r in model.score(pa.array(["a x b", "a x d"])).to_pylist())
    assert fits > mixed + 1


def test_first_words_of_texts_count_by_texts(spark):
    """Nothing comes before a start, so the number of different words before it says nothing."""
    model = ngrams.train(spark.createDataFrame([("a x",)] * 90 + [("b x",)] * 3, "text string"))
    end, a, b = model.ids(ngrams.token_hashes(words(pa.array(["a b"])))[[2, 0, 1]])
    common, rare = model.chances(np.array([end, end]), np.array([a, b]))
    assert common > 0.9 and rare < 0.1


def _plain_chance(texts, text):
    """log10 probability of a text by interpolated modified Kneser-Ney, written from its definition."""
    triples = Counter()
    for t in texts:
        w = ["<", "<", *t.split(), "<"]
        triples.update(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    pairs, singles = Counter(), Counter()
    for (_, b, c), n in triples.items():
        pairs[b, c] += n if b == "<" else 1
    for _, c in pairs:
        singles[(c,)] += 1
    levels = [singles, pairs, triples]

    def off(level, n):
        of = [max(sum(v == k for v in level.values()), 1) for k in (1, 2, 3, 4)]
        k, y = min(n, 3), of[0] / (of[0] + 2 * of[1])
        return min(max(k - (k + 1) * y * of[k] / of[k - 1], 0.05), (0.95, 1.9, 2.85)[k - 1]) if n else 0

    def chance(gram):
        if not gram:
            return 1 / (len(singles) + 1)
        level = levels[len(gram) - 1]
        same = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        if not same:
            return chance(gram[1:])
        n = level[gram]
        return (n - off(level, n) + sum(off(level, m) for m in same) * chance(gram[1:])) / sum(same)

    w = ["<", "<", *text.split(), "<"]
    return sum(math.log10(chance(tuple(w[i : i + 3]))) for i in range(len(w) - 2))


@pytest.mark.parametrize("straight", [1024, 2])  # keys go straight to their ranges, or over groups of them
def test_scores_equal_the_definition(spark, monkeypatch, straight):
    monkeypatch.setattr(ngrams, "_STRAIGHT", straight)
    dice = random.Random(4)
    texts = [" ".join(dice.choices("abcdefgh", [9, 7, 5, 3, 2, 1, 1, 1], k=dice.randint(0, 9))) for _ in range(120)]
    model = ngrams.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5))
    asked = [*texts[:30], "a new word", "h h h h", ""]
    assert [r["score"] for r in model.score(pa.array(asked)).to_pylist()] == pytest.approx([_plain_chance(texts, t) for t in asked])


def test_language_model_beats_word_counts_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumn("held", F.col("doc_id") % 5 == 0)
    score = ngrams.scorer(ngrams.train(docs.where("not held")))
    total = docs.where("held").select(score("text").alias("s")).agg(F.sum("s.base_score"), F.sum("s.score")).first()
    assert total[1] > 0.95 * total[0]


def test_running_sums_are_reached_piece_by_piece():
    counts = np.array([3, 1, 4, 1, 5, 9, 2])
    through = np.cumsum(counts)
    aims = np.array([25, 0.5, 3, 3.5, 9, 24, 8])
    expected = np.searchsorted(through, aims)
    for step in (1, 2, 3, 100):
        place, before = ngrams._reached(counts, aims, step)
        assert (place == expected).all() and (before == (through - counts)[expected]).all()


def test_model_of_nothing(spark):
    empty = ngrams.train(spark.createDataFrame([], "text string"))
    assert empty.score(pa.array(["a b", None])).to_pylist()[0]["score"] == 0


def test_route_repeats_as_little_as_possible():
    a, b, both = frozenset("a"), frozenset("b"), frozenset("ab")
    flow = mixture.route({a: 10, b: 10, both: 10}, {"a": 20, "b": 10}, 2)
    assert flow == {a: {"a": 10}, b: {"b": 10}, both: {"a": 10, "b": 0}}
    flow = mixture.route({both: 10, a: 10}, {"a": 10, "b": 10}, 2)  # the shared set has to make room
    assert flow == {both: {"a": 0, "b": 10}, a: {"a": 10}}


def test_targets_reshare_what_is_over():
    assert mixture.targets({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 315, 2) == {"a": 20, "b": pytest.approx(295 / 3), "c": pytest.approx(590 / 3)}


def test_mix_comes_near_its_targets(spark):
    dice = random.Random(2)
    rows = [(i, "w " * dice.randint(0, 20), dice.choice(["x", "x", "x", "y", None]), "c") for i in range(1500)] + [(None, None, "z", "c"), (5000, "w " * 3, "z", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed, sources = mixture.mix(docs, mixture.in_turn(3, 1, 2), sources=F.array("source"))
    taken, found = defaultdict(int), mixed.collect()
    for r in found:
        assert r._size == len((r.text or "").split()) and 0 <= r._copies <= 2 and r.size == "c"
        taken[r.source] += r._size * r._copies
    assert len(found) == len(rows) and list(sources) == ["x", "y", "z", None]
    for source, (_, target) in sources.items():
        assert abs(taken[source] - target) <= 10
    again = mixture.mix(docs.repartition(7), mixture.in_turn(3, 1, 2), sources=F.array("source"))[0]
    assert sorted(map(str, again.select(found[0].__fields__).collect())) == sorted(map(str, found))
    assert mixture.repeated(mixed, docs.columns).count() == sum(r._copies for r in found)
    assert mixture.mix(docs.limit(0), mixture.in_turn(1), sources=F.array("source"))[0].count() == 0


def test_shards_are_contiguous_and_even(spark):
    rows = [(i // 2, "é" * (i % 50), i) for i in range(900)] + [(7, "same", 0)] * 400 + [(None, None, 0)]
    placed = shards.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string, shard int"), 8).collect()
    assert sorted((str(r.doc_id), r["size"]) for r in placed) == sorted((str(i), len((t or "").encode()) + 1) for i, t, _ in rows)
    by_shard = defaultdict(list)
    for r in placed:
        by_shard[r.shard].append(r)
    sizes = [sum(r["size"] for r in own) for _, own in sorted(by_shard.items())]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2 * 100
    ends = []
    for _, own in sorted(by_shard.items()):
        assert sorted(r.slot for r in own) == list(range(len(own)))
        ids = [-1 if r.doc_id is None else r.doc_id for r in own]
        assert not ends or ends[-1] <= min(ids)
        ends.append(max(ids))
    assert shards.shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_top_k_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(block_topk, "QUERIES", 9)
    values = np.random.default_rng(1).normal(size=(400, 8)).round(1)
    values[50:60] = values[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (1020, [9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", block_topk.scaled(F.col("embedding")).alias("vector"))
    found = defaultdict(list)
    for r in block_topk.top_k(vectors, F.col("vec_id") % 20 == 0, 5).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    whole = {i: [math.floor(64 * x) for x in v] + [0] * (8 - len(v)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert sorted(found.pop(q)) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert not found and block_topk.top_k(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_conversations_read_back(spark):
    # made-up turns that hold this and other templates' marks
    texts = ["<|end|>", "a <|turn|>user<|says|> b", "<~|x", "<", "", None, "<~~|</s>[INST]\n", "|>é🙂"]
    rows = [(i % 3, i, ["user", "assistant", None][i % 3 - i % 2], t) for i, t in enumerate(texts)] + [(9, None, "assistant", "x"), (9, None, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_part("text"))
    done = chat.format_conversations(turns)
    for r in done.select("conv_id", chat.read_turns("formatted").alias("turns"), chat.masked_text("formatted", "loss_spans").alias("learned")).collect():
        own = [(role or "", text or "") for conversation, _, role, text in rows if conversation == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")


def test_content_parts_become_placeholders(spark):
    parts = "array(named_struct('type', 'text', 'text', 'see <|image|>', 'ref', null, 'units', null), named_struct('type', 'image', 'text', null, 'ref', 'a.png', 'units', 4L), named_struct('type', 'film', 'text', null, 'ref', 'b', 'units', null))"
    row = chat.format_conversations(spark.sql(f"select 1L as conv_id, 1L as turn, 'user' as role, {parts} as parts")).first()
    assert row.formatted == "<|turn|>user<|says|>see <~|image|><|image|><|attachment|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 1024), ("attachment", "b", 0)]


def test_urls_and_rules(spark):
    rules = [reputation.Rule("org", "/", "allow"), reputation.Rule("example.org", "/es/", "block")]
    urls = ["http://A.Example.ORG/es/1?x://y", "https://notorg/es/", "x://example.org?q", "nothing", None, "http://example.org/Es/", "a://b://c/d#e"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in reputation.judge_urls(pages, spark.createDataFrame([], "page_id long, bad int"), rules).collect()}
    assert rows == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("notorg", "/es/", None, "allow"), 2: ("example.org", "", None, "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("example.org", "/Es/", "org/", "allow"), 6: ("b:", "//c/d", None, "allow"),
    }


def test_only_well_known_bad_hosts_are_blocked(spark):
    hosts = {"bad.one.com": (80, 75), "new.one.com": (1, 1), "good.two.com": (200, 10), "other.three.com": (100, 5)}
    pages = [(f"{h}-{i}", f"http://{h}/{i}", int(i < bad)) for h, (n, bad) in hosts.items() for i in range(n)] + [("quiet", "http://quiet.two.com/", None)]
    frame = spark.createDataFrame(pages, "page_id string, url string, bad int")
    verdicts = {(r.host, r.verdict) for r in reputation.judge_urls(frame.drop("bad"), frame.drop("url"), []).collect()}
    assert ("bad.one.com", "block") in verdicts
    assert {h for h, v in verdicts if v == "allow"} >= {"good.two.com", "other.three.com", "quiet.two.com"}


def test_one_bad_page_does_not_block_a_lone_host(spark):
    shares = {f"h{i}.com": (10, 9 if i % 2 else 1) for i in range(20)} | {"new.com": (1, 1)}
    outcomes = spark.createDataFrame([(h, int(i < bad)) for h, (n, bad) in shares.items() for i in range(n)], "host string, bad int")
    lower = {r.host: r.lower for r in reputation.host_reputation(outcomes).collect()}
    assert lower["new.com"] < 0.5 < lower["h1.com"] and lower["h0.com"] < 0.1
