"""Audits how far the sources of a corpus differ in their words, language by language.

Every group of documents (a source within a language) gives each of the
language's terms a smoothed share of its words. Two groups are compared by merging
their sorted (term, share) arrays: one search prices the terms that both have, those
that only one has and those that neither has, and it does so both ways. The arrays
are cut into blocks of terms, so no task holds a whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistats.llm.text import parts, words
from epistats.session import shared_folder

# Shares are whole numbers out of this, so that sums don't depend on their order.
SCALE = 1_000_000_000
# About how many terms one block holds.
BLOCK_TERMS = 2048
# Bytes of text whose terms are summed before they leave a task.
_COUNT_BYTES = 16 << 20

_ASCII = np.arange(256)
# Terms are runs of ASCII letters and of every character outside ASCII.
LETTERS = ((_ASCII >= 0x41) & (_ASCII <= 0x5A)) | ((_ASCII >= 0x61) & (_ASCII <= 0x7A)) | (_ASCII >= 0x80)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(within, of, term, n, docs) for the terms of several documents: how often they occur, and in how many documents."""
    for batch in batches:
        at = 0
        for texts in parts(batch.column("text"), _COUNT_BYTES):
            rows = batch.slice(at, len(texts))
            at += len(texts)
            groups = pa.StructArray.from_arrays(rows.columns[:2], ["within", "of"]).to_pylist()
            number = {g: i for i, g in enumerate(dict.fromkeys(tuple(g.values()) for g in groups))}
            group = np.array([number[tuple(g.values())] for g in groups], np.int64)
            w = words(texts, LETTERS)
            letters = w.data[w.data != 0x20]
            ends = np.concatenate([[0], np.cumsum(w.end - w.start)]).astype(np.int64)
            terms = pa.Array.from_buffers(pa.large_binary(), len(w.start), [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()
            size = max(len(terms.dictionary), 1)
            doc = np.repeat(np.arange(len(texts)), w.counts)
            once, n = np.unique(doc * size + terms.indices.to_numpy(), return_counts=True)
            own, place = np.unique(group[once // size] * size + once % size, return_inverse=True)
            names = [pa.array([g[k] for g in number], pa.string()).take(pa.array(own // size)) for k in (0, 1)]
            found = terms.dictionary.take(pa.array(own % size)).cast(pa.large_string()).cast(pa.string())
            sums = np.bincount(place, n, len(own)).astype(np.int64), np.bincount(place, minlength=len(own))
            yield pa.RecordBatch.from_arrays([*names, found, *map(pa.array, sums)], ["within", "of", "term", "n", "docs"])


def _share(n: Column | str, words: Column | str, terms: Column | str) -> Column:
    """1 + floor(SCALE * (n + 1) / (words + terms)), exact for counts of any size."""
    n, words, terms = (F.col(c) if isinstance(c, str) else c for c in (n, words, terms))
    return F.call_function("div", (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)"), F.greatest(words + terms, F.lit(1)).cast("decimal(19,0)")) + 1


def _price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def merged_prices(a: np.ndarray, p: np.ndarray, p0: int, b: np.ndarray, q: np.ndarray, q0: int, size: int) -> tuple[int, int]:
    """Sums of floor((p - q)^2 / q) and floor((q - p)^2 / p) over ``size`` terms.

    ``a`` and ``b`` are the sorted ids of the terms that each side has, ``p``
    and ``q`` their shares; other terms have the shares ``p0`` and ``q0``. The
    shorter array is searched for in the longer one.
    """
    if len(a) > len(b):
        return merged_prices(b, q, q0, a, p, p0, size)[::-1]
    at = np.searchsorted(b, a)
    both = np.zeros(len(a), bool)
    both[at < len(b)] = b[at[at < len(b)]] == a[at < len(b)]
    alone = np.ones(len(b), bool)
    alone[at[both]] = False
    there = np.concatenate([p, np.full(alone.sum(), p0)])
    here = np.full(len(a), q0)
    here[both] = q[at[both]]
    here = np.concatenate([here, q[alone]])
    neither = size - len(there)
    return tuple(int(_price(x, y).sum()) + neither * ((x0 - y0) ** 2 // y0) for x, y, x0, y0 in ((there, here, p0, q0), (here, there, q0, p0)))


_SIDE = ("ids", "shares", "absent")


def _merged(ids: pa.Array, shares: pa.Array, absent: pa.Array, ids2: pa.Array, shares2: pa.Array, absent2: pa.Array, size: pa.Array) -> pa.Array:
    def rows(lists: pa.Array) -> list[np.ndarray]:
        ends = lists.offsets.to_numpy()
        flat = lists.values.to_numpy()
        return [flat[a:b] for a, b in zip(ends, ends[1:])]

    sides = (rows(ids), rows(shares), absent.to_pylist(), rows(ids2), rows(shares2), absent2.to_pylist(), size.to_pylist())
    sums = np.array([merged_prices(*row) for row in zip(*sides)], np.int64).reshape(-1, 2)
    return pa.StructArray.from_arrays([pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["there", "back"])


def source_divergence(docs: DataFrame, of: str = "source", within: str = "lang", text: str = "text", min_docs: int = 3, top: int = 200) -> DataFrame:
    """(``within``, ``of``, part, item, value, rank): how each group of documents differs from the others.

    A group is what documents with the same ``within`` and ``of`` say. Terms
    are runs of ASCII letters, with A-Z lower-cased, and characters outside
    ASCII; those in at least ``min_docs`` documents of a ``within`` are
    compared. A group's share p of a term is 1 + floor(10^9 * (count + 1) /
    (words + terms)), over compared terms only.

    Part 'pair' has a row for each other group of the same ``within`` (item),
    with the sum of floor((p - q)^2 / q) over all terms, q the other's shares.
    Part 'term' has the ``top`` terms that the group uses more than its
    ``within`` as a whole, by the same measure. Ranks start at 1, the largest
    value first, ties by item.

    NULL groups and texts are ''. Groups without terms are compared like any
    other; where no term is compared, values are 0. Repeated rows count as
    documents of their own. Other columns don't matter, and no rows give none.
    """
    shared_folder(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((within, "within"), (of, "of"), (text, "text"))))
    counts = docs.mapInArrow(_counted, "within string, of string, term string, n long, docs long")
    counts = counts.groupBy("within", "of", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("within", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("of", "n")).alias("by"))
    terms = terms.where(F.col("docs") >= min_docs).drop("docs").checkpoint()

    whole = terms.groupBy("within").agg(F.count("*").alias("terms"), F.sum("total").alias("all_words"))
    used = terms.select("within", F.explode("by").alias("by")).groupBy("within", "by.of").agg(F.sum("by.n").alias("words"))
    groups = docs.select("within", "of").distinct().join(whole, "within", "left").join(used, ["within", "of"], "left").na.fill(0)
    groups = groups.withColumn("absent", _share(F.lit(0), "words", "terms")).checkpoint()

    n_blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    block = F.pmod(F.xxhash64("term"), n_blocks)
    placed = terms.join(whole, "within").withColumn("block", block)
    placed = placed.withColumn("id", F.row_number().over(Window.partitionBy("within", "block").orderBy("term")))
    entries = placed.select("within", "block", "term", "id", "total", F.explode("by").alias("by")).select("within", "block", "term", "id", "total", "by.*")
    entries = entries.join(groups, ["within", "of"]).withColumn("share", _share("n", "words", "terms"))

    arrays = entries.groupBy("within", "of", "block").agg(F.sort_array(F.collect_list(F.struct("id", "share"))).alias("all"))
    sizes = placed.groupBy("within", "block").agg(F.count("*").alias("size"))
    sides = groups.select("within", "of", "absent", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"))
    sides = sides.join(arrays, ["within", "of", "block"], "left").select("within", "block", "of", F.coalesce("all.id", F.array().cast("array<int>")).alias("ids"), F.coalesce("all.share", F.array().cast("array<bigint>")).alias("shares"), "absent")
    others = sides.join(sizes, ["within", "block"], "left").na.fill(0, "size").select("within", "block", "size", *(F.col(c).alias(f"{c}2") for c in ("of", *_SIDE)))
    pairs = sides.join(others, ["within", "block"]).where("of < of2")
    merged = F.arrow_udf(_merged, "there bigint, back bigint")
    pairs = pairs.select("within", "of", "of2", merged(*_SIDE, *(f"{c}2" for c in _SIDE), "size").alias("sum"))
    pairs = pairs.groupBy("within", "of", "of2").agg(F.sum("sum.there").alias("there"), F.sum("sum.back").alias("back"))
    ways = F.array(F.struct("of", F.col("of2").alias("item"), F.col("there").alias("value")), F.struct(F.col("of2").alias("of"), F.col("of").alias("item"), F.col("back").alias("value")))
    pairs = pairs.select("within", F.inline(ways)).withColumn("part", F.lit("pair"))

    usual = _share("total", "all_words", "terms")
    marked = entries.withColumn("usual", usual).where("share > usual")
    marked = marked.select("within", "of", F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div usual").alias("value"), F.lit("term").alias("part"))

    rank = F.row_number().over(Window.partitionBy("within", "of", "part").orderBy(F.desc("value"), "item")).alias("rank")
    columns = F.col("within").alias(within), F.col("of").alias(of), "part", "item", "value", "rank"
    ranked = marked.select("*", rank).where(F.col("rank") <= top)
    return pairs.select("*", rank).select(*columns).union(ranked.select(*columns))
