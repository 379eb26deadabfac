"""Conversation repair, source divergence and main texts of pages against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from epistats.llm import divergence, html_text, labelled_pages, repair

NEXT = {0: 2, 1: 2, 2: 3, 3: 2}


def _every_repair(turns, state=0):
    """(cost, letters) of all ways to repair turns (initial, truncated), with up to two inserted turns at each place."""
    if not turns:
        yield {0: 0, 1: 10, 2: 5, 3: 0}[state], {0: "", 1: "II", 2: "I", 3: ""}[state]
        return
    (initial, truncated), rest = turns[0], turns[1:]
    for inserted in range(3):
        keep = {"s": 1 if state == 0 else None, "u": 2 if state != 2 else None, "a": 3 if state == 2 else None}.get(initial)
        for letter, cost, end in (("D", 2, state), ("K", 5 * truncated, keep), ("R", 1 + 5 * truncated, NEXT[state])):
            if end is not None:
                for more, letters in _every_repair(rest, end):
                    yield 5 * inserted + cost + more, "I" * inserted + letter + letters
        state = NEXT[state]


def test_cheapest_repair_equals_all_repairs():
    rng = random.Random(1)
    for _ in range(150):
        turns = [(rng.choice("suat"), rng.random() < 0.3) for _ in range(rng.randint(0, 5))]
        steps = repair.cheapest_steps(turns)
        cost, letters = min(_every_repair(turns))
        assert letters.startswith("".join(steps)) and set(letters[len("".join(steps)) :]) <= {"I"}, turns


# Conversations made up for the tests.
TURNS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello!"),
    (1, 2, "user", "Hello!"),
    (1, 3, "assistant", "Hi."),
    (2, None, None, None),
    (2, 4, "user", "Cut off in the"),
    (2, 5, "user", "Why?"),
    (2, 5, "user", "Why?"),
    (None, 0, "tool", "Done."),
]


def _log(spark, turns):
    rows = repair.repair_log(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "0 AS place", "'x' AS edits"))
    return sorted((tuple(r) for r in rows.collect()), key=lambda r: (r[0] is not None, r[0], r[1]))


def test_repair_log(spark):
    log = [(r[0], r[2], r[3], r[4], r[6], r[7], r[8], r[9]) for r in _log(spark, TURNS)]
    assert log == [
        (None, 0, "D", "tool", None, 1, 0, 2),
        (1, 0, "K", "system", None, 1, 0, 0),
        (1, 1, "K", "user", None, 1, 0, 0),
        (1, 2, "D", "user", "duplicate", 1, 1, 2),
        (1, 3, "K", "assistant", None, 1, 0, 0),
        (2, None, "D", "", "blank", 1, 0, 2),
        (2, 4, "D", "user", "truncated", 1, 1, 2),
        (2, 5, "D", "user", None, 1, 1, 2),
        (2, 5, "D", "user", "duplicate", 1, 1, 2),
    ]
    assert _log(spark, []) == []


def test_repair_is_the_same_however_conversations_are_cut(spark):
    """One conversation holds nearly all turns, one of them very often, and is spread over many tasks."""
    rng = random.Random(2)
    turns = [(7, n, rng.choice(["user", "assistant", "assistant", "system"]), f"Text {n}" + rng.choice([".", ".", ""])) for n in range(400)]
    turns += [(7, 50, "user", "Again.")] * 300 + [(8, 0, "user", "Alone.")]
    kept = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        logs = []
        for n in (1, 40):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            logs.append([(r[0], *r[2:]) for r in _log(spark, turns)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept[1])
    assert logs[0] == logs[1]
    roles = "".join(r[3][0] for r in logs[0] if r[0] == 7 and r[2] != "D")
    assert re.fullmatch("(s?(ua)+)?", roles)


def _plain_divergence(rows, top):
    texts, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(found)
        texts[lang or ""].update(set(found))
    for lang, docs in texts.items():
        kept = [w for w, n in docs.items() if n >= 3]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(c):
            words = sum(c[w] for w in kept)
            return {w: 1 + 10**9 * (c[w] + 1) // (words + len(kept)) for w in kept}

        usual, own = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s, p in own.items():
            pairs = [(-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(-((p[w] - usual[w]) ** 2 // usual[w]), w.encode()) for w in kept if groups[s][w] and p[w] > usual[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1))


@pytest.mark.parametrize("block", [2048, 3])
def test_source_divergence_equals_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    rng = random.Random(3)
    words = ["Maß", "ÉTÉ", "a", "b1c", "Dog", "dog", "x-y", " ", "cat"] + [f"w{'abcdefgh'[i % 8] * (i // 8 + 1)}" for i in range(24)]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", None]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(80)]
    rows += [("de", "s1", None), ("de", "s2", "only here"), ("en", "empty", ""), ("en", "s1", "dog " * 5000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS within", "2 AS of", "3 AS value")
    got = [tuple(r) for r in divergence.source_divergence(docs, top=10).collect()]
    assert sorted(got) == sorted(_plain_divergence(rows, 10))
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_marginals_equal_sums_over_all_sides():
    rng = np.random.default_rng(4)
    for _ in range(20):
        n = 9
        parent = np.array([-1, *(int(rng.integers(0, i)) for i in range(1, n))])
        depth = np.zeros(n, int)
        for i in range(1, n):
            depth[i] = depth[parent[i]] + 1
        potential, root = rng.normal(size=(n, 2, 2)), rng.normal(size=2)
        weight = np.zeros((n, 2))
        for sides in range(1 << n):
            s = [sides >> i & 1 for i in range(n)]
            w = np.exp(root[s[0]] + sum(potential[i, s[parent[i]], s[i]] for i in range(1, n)))
            weight[np.arange(n), s] += w
        assert np.allclose(html_text.marginals(parent, depth, potential, root), weight[:, 1] / weight.sum(axis=1))


@pytest.fixture(scope="module")
def extract(spark):
    return html_text.main_text(html_text.default_model(spark))


def test_main_text_of_unseen_layouts(spark, extract):
    tree = html_text._Tree()
    pages = [(html, "\n".join(n[3] for n in tree.read(article) if n[3] is not None)) for html, article in labelled_pages.labelled_pages(300, seed=5)]
    rows = spark.createDataFrame(pages, "html string, text string").select("text", extract("html").alias("got")).collect()
    assert sum(r["text"] == r["got"] for r in rows) > 0.95 * len(rows)


def test_main_text_of_one_page(spark, extract):
    # A page made up for the test, with unclosed elements and a script that holds markup.
    page = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
      <nav><ul><li><a href=/>Home</a><li><a href=/>News</a></ul></nav><div class="ad">Buy this now.</div>
      <article><h1>Caf&eacute; &amp;  more</h1><p><b>First\n line<br>goes on.<p>Second&nbsp;one &lt;here&gt;.</p>
      <form><label>Your mail</label></form><section class="comments"><p>I liked this article very much.</p></section></article>
      <aside><p>Most read today.</p></aside><footer>&copy; us</footer>"""
    long = "<article>" + "<div>" * 3000 + "<p>Deep down.</p>" + "<p>More text here.</p>" * 50_000 + "</article>"
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<p <>&#xffffffff;</b></p></html"), (5, long)], "id int, html string")
    got = dict(rows.select("id", extract("html")).collect())
    assert got[1] == "Café & more\nFirst line goes on.\nSecond one <here>."
    assert got[2] == got[3] == ""
    assert got[5] == "Deep down." + "\nMore text here." * 50_000
    assert rows.limit(0).select(extract("html")).count() == 0
