"""Finds the passages of benchmark items in documents by Wu-Manber multi-pattern search.

Each item gives one pattern for every window of consecutive words. A search
looks at the last eight bytes of where a pattern could stand: a shift table
says how far the next possible place is, mostly the whole pattern's length. Only
where it says 0, patterns that end alike (the suffix bucket) are compared byte
by byte. Many searches go through a text side by side, each over its own stretch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.llm.columns import unused
from epistats.llm.text import ALPHANUMERIC, LOW_BYTES, lanes, text_udf, words
from epistats.session import shared_folder

# Item words whose windows one pass takes to every task, about 100 MB; more items take more passes.
PASS_WORDS = 500_000
# Bytes that one of the searches side by side goes through.
_STRETCH = 512
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Searches a byte text for many patterns at once. Patterns of similar length share a shift table."""

    def __init__(self, patterns: list[bytes]):
        self.patterns = patterns
        self.tables = []
        length = np.array([len(p) for p in patterns], np.int64)
        for scale in np.unique(np.frexp(length)[1]):
            own = np.flatnonzero(np.frexp(length)[1] == scale)
            least = int(length[own].min())
            block = min(8, least)
            heads = lanes(np.frombuffer(b"".join(patterns[i][:least] for i in own), np.uint8))
            keep, begin = LOW_BYTES[block], np.arange(len(own)) * least
            bits = np.uint64(64 - min(22, 4 + int(len(own) * (least - block + 1)).bit_length()))
            shift = np.full(1 << 64 - int(bits), least - block + 1, np.int64)
            for at in range(least - block + 1):  # later blocks are nearer to the end, so the smallest shift stays
                shift[(heads[begin + at] & keep) * _SPREAD >> bits] = least - block - at
            suffix, prefix = heads[begin + least - block] & keep, heads[begin] & keep
            order = np.argsort(suffix, kind="stable")
            self.tables.append((least, block, bits, shift, suffix[order], prefix[order], own[order]))

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(begin, number of the pattern) of every occurrence in ``data``."""
        at8, text, found = lanes(data), data.tobytes(), [np.zeros((2, 0), np.int64)]
        for least, block, bits, shift, suffix, prefix, number in self.tables:
            places = max(len(data) - least + 1, 0)
            at = np.arange(0, places, _STRETCH)
            end = np.minimum(at + _STRETCH, places)
            stops = []
            while len(at):
                step = shift[(at8[at + (least - block)] & LOW_BYTES[block]) * _SPREAD >> bits]
                stops.append(at[step == 0])
                at = at + np.maximum(step, 1)
                at, end = at[at < end], end[at < end]
            begin = np.concatenate(stops) if stops else at
            ends_with = at8[begin + (least - block)] & LOW_BYTES[block]
            low = np.searchsorted(suffix, ends_with)
            many = np.searchsorted(suffix, ends_with, side="right") - low
            begin = np.repeat(begin, many)
            entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(begin))
            alike = (at8[begin] & LOW_BYTES[block]) == prefix[entry]
            begin, pattern = begin[alike], number[entry[alike]]
            same = [text.startswith(self.patterns[p], b) for b, p in zip(begin.tolist(), pattern.tolist())]
            found.append(np.stack([begin, pattern])[:, np.array(same, bool)])
        return tuple(np.concatenate(found, axis=1))


def windows(texts: list[str | None], size: int) -> list[list[bytes]]:
    """For each item text its windows of ``size`` words, or of all its words if it has fewer, each between blanks."""
    w = words(pa.array(texts, pa.string()), ALPHANUMERIC)
    data = b" " + w.data.tobytes()
    return [[data[w.start[i] : w.end[min(i + size, b) - 1] + 2] for i in range(a, max(b - size + 1, min(a + 1, b)))] for a, b in zip(w.first, w.first[1:])]


_SPAN = pa.struct([("begin", pa.int64()), ("end", pa.int64())])


def _hits(texts: pa.Array, search: WuManber, span: np.ndarray, of: np.ndarray, items: np.ndarray, names: pa.Array) -> pa.Array:
    """``span``: words of each pattern. Pattern ``p`` is of the items ``items[of[p] : of[p + 1]]``, by their place in ``names``."""
    w = words(texts, ALPHANUMERIC)
    begin, pattern = search.find(np.concatenate([np.full(1, 0x20, np.uint8), w.data]))
    word = np.searchsorted(w.start, begin)
    text = np.searchsorted(w.first, word, side="right") - 1
    whole = word + span[pattern] <= w.first[text + 1]  # not over the end of a text
    word, text, pattern = word[whole], text[whole], pattern[whole]
    cover = np.bincount(word, minlength=len(w.start) + 1) - np.bincount(word + span[pattern], minlength=len(w.start) + 1)
    hit = np.cumsum(cover)[:-1] > 0
    before = np.concatenate([[0], np.cumsum(hit)])[w.first]
    opens, closes = hit.copy(), hit.copy()
    opens[1:] &= ~hit[:-1]
    closes[:-1] &= ~hit[1:]
    edge = w.first[1:-1][(w.first[1:-1] > 0) & (w.first[1:-1] < len(hit))]  # spans end with their text
    opens[edge], closes[edge - 1] = hit[edge], hit[edge - 1]
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    base = w.first[np.searchsorted(w.first, opens, side="right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(opens - base), pa.array(closes - base)], fields=list(_SPAN))
    many = np.diff(of)[pattern]
    item = items[np.repeat(of[pattern + 1] - np.cumsum(many), many) + np.arange(many.sum())]
    found = np.unique(np.repeat(text, many) * len(names) + item)
    lists = pa.ListArray.from_arrays(np.searchsorted(found, np.arange(len(texts) + 1) * len(names)).astype(np.int32), names.take(pa.array(found % max(len(names), 1))))
    return pa.StructArray.from_arrays(
        [pa.array(w.counts), pa.array(np.diff(before)), lists, pa.ListArray.from_arrays(np.searchsorted(opens, w.first).astype(np.int32), spans)],
        ["n_words", "n_hit", "items", "spans"],
    )


_HITS = "n_words long, n_hit long, items array<string>, spans array<struct<begin: long, end: long>>"


def _pass(items: list[tuple[str, str | None]], size: int):
    """A function of a text column for one set of items."""
    names = sorted({name for name, _ in items})
    place = {name: i for i, name in enumerate(names)}
    owners: dict[bytes, set[int]] = {}
    for (name, _), own in zip(items, windows([text for _, text in items], size)):
        for window in own:
            owners.setdefault(window, set()).add(place[name])
    search = WuManber(list(owners))
    span = np.array([p.count(b" ") - 1 for p in owners], np.int64)
    of = np.concatenate([[0], np.cumsum([len(x) for x in owners.values()], dtype=np.int64)]).astype(np.int64)
    flat = np.array([i for x in owners.values() for i in x], np.int64)
    return search, span, of, flat, names


def with_hits(docs: DataFrame, benchmark: DataFrame, name: str = "hits", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 13) -> DataFrame:
    """``docs`` with a column ``name`` that tells which words stand in passages of benchmark items; it replaces one of that name.

    Words are runs of ASCII letters, digits and characters outside ASCII, with
    A-Z lower-cased. A passage is ``window`` consecutive words of an item, or
    the whole of a shorter one; items without words have none. The column
    holds n_words, n_hit (words in any passage), items (ids of the items found,
    as strings, sorted) and spans (first word and the one after the last, of
    each stretch of hit words). NULL and empty texts have 0 words and no hits.
    Rows with an item's id belong to that item; an item without an id has ''.

    The items' windows go to every task, at most ``PASS_WORDS`` of them at a
    time; a larger benchmark is searched for in several passes.
    """
    benchmark = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    total = benchmark.agg(F.sum(F.regexp_count("text", F.lit("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")))).first()[0] or 0
    passes = max(1, -(-total // PASS_WORDS))
    spark, columns = docs.sparkSession, []
    for k in range(passes):
        items = benchmark.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        sent = spark.sparkContext.broadcast(cloudpickle.dumps(_pass([tuple(x) for x in items], window)))

        def make(sent=sent):
            *tables, names = cloudpickle.loads(sent.value)
            names = pa.array(names, pa.string())
            return lambda texts: _hits(texts, *tables, names)

        columns.append(unused([*docs.columns, name], f"pass_{k}")[0] if passes > 1 else name)
        docs = docs.withColumn(columns[-1], text_udf(make, _HITS)(F.col(text)))
        if passes > 1:  # else a task would hold the windows of all passes
            shared_folder(spark)
            docs = docs.checkpoint()
    if passes == 1:
        return docs
    return docs.withColumn(name, _merged([F.col(c) for c in columns])).drop(*columns).withColumn(name, _with_n_hit(F.col(name)))


def _joined_spans(n_words: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text's spans, in any order and overlapping, as stretches of hit words."""
    many = pc.list_value_length(spans).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(n_words.to_numpy() + 1)])  # texts side by side, a word apart
    text, flat = np.repeat(np.arange(len(many)), many), pc.list_flatten(spans)
    begin, end = (flat.field(name).to_numpy() + before[text] for name in ("begin", "end"))
    order = np.argsort(begin, kind="stable")
    text, begin, end = text[order], begin[order], np.maximum.accumulate(end[order]) if len(order) else end
    opens = np.ones(len(begin), bool)
    opens[1:] = begin[1:] > end[:-1]
    first = np.flatnonzero(opens)
    last = np.concatenate([first[1:], [len(begin)]])[: len(first)] - 1
    text, begin, end = text[first], begin[first] - before[text[first]], end[last] - before[text[first]]
    joined = pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], fields=list(_SPAN))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(many) + 1)), pa.int32()), joined)


def _merged(hits: list[Column]) -> Column:
    """The hits of several passes as one pass would give them."""
    join = F.arrow_udf(_joined_spans, "array<struct<begin: long, end: long>>").asNondeterministic()
    n_words, items = hits[0]["n_words"], F.array_sort(F.array_distinct(F.concat(*(h["items"] for h in hits))))
    return F.struct(n_words.alias("n_words"), items.alias("items"), join(n_words, F.concat(*(h["spans"] for h in hits))).alias("spans"))


def _with_n_hit(hits: Column) -> Column:
    n_hit = F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return F.struct(hits["n_words"].alias("n_words"), n_hit.alias("n_hit"), hits["items"].alias("items"), hits["spans"].alias("spans"))


def contaminated(hits: Column, one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` is hit."""
    return (hits["n_hit"] > 0) & (one_in * hits["n_hit"] >= hits["n_words"])
