"""An interpolated modified Kneser-Ney model of three words, counted in Spark and scored from memory-mapped arrays.

Words are 64-bit hashes; a word's id is its place in the sorted array of all
hashes. A pair is (id of the first word, id of the second) in one number, a triple
(place of its first two words among all pairs, id of the third). Both lie in sorted
arrays, one for each range. Tasks count the keys of their own texts first and send
each range its sorted keys and counts, packed, so a frequent word or passage is
spread over ranges by its share of the corpus. A large corpus has many ranges: its
keys go to groups of ranges first and from there to each range, so that what is
packed together stays large and its number grows with the text.

The arrays are files below the session's shared folder. Workers map them into
memory and load only the pages they look at, so the model may be larger than
their memory. The folder must be mounted on every machine.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.llm.text import Words, hashes, parts, text_udf, words
from epistats.session import shared_folder, work_folder

# The hash of a text's end, which is also the context of its first word.
END = np.uint64(1)
# Tokens that a task counts before it sends them on, and bytes of text for each range of keys.
_COUNTED, _RANGE_BYTES = 1 << 22, 16 << 20
# Ranges up to which keys go straight to their range.
_STRAIGHT = 1024
_PACKED = "range long, keys binary, counts binary"
_LOW = np.uint64(2**32 - 1)
# What is known of a pair or word: how many different words follow it once, twice and more often, how many come before it, and how often it is followed.
_STATS = 5


def token_hashes(w: Words) -> np.ndarray:
    """Every text's words and its end, one text after the other."""
    out = np.full(len(w.start) + len(w.first) - 1, END)
    out[np.arange(len(w.start)) + np.repeat(np.arange(len(w.first) - 1), w.counts)] = hashes(w)
    return out


def _pack(values: np.ndarray) -> bytes:
    """Integers with all lowest bytes first, then all second bytes and so on, which compresses well; the length comes first."""
    data = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size, data = np.dtype(kind).itemsize, pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts (of its rows of counts)."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[heads], np.add.reduceat(counts[order], heads, axis=0) if len(heads) else counts


def _group_size(bounds: np.ndarray) -> int:
    """How many ranges are sent their keys together: one, or as many as there are groups."""
    return 1 if len(bounds) < _STRAIGHT else math.isqrt(len(bounds)) + 1


def _ranges(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray, first: int = 0) -> pa.RecordBatch:
    """One packed row for each range of the sorted keys, numbered from ``first``; ``bounds`` are where the second and later ranges begin."""
    cuts = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
    used = np.flatnonzero(np.diff(cuts))
    step = [np.diff(keys[cuts[i] : cuts[i + 1]], prepend=np.zeros(1, keys.dtype)) for i in used]
    return pa.RecordBatch.from_arrays(
        [pa.array(used + first, pa.int64()), pa.array(map(_pack, step), pa.binary()), pa.array([_pack(counts[cuts[i] : cuts[i + 1]].ravel(order="F")) for i in used], pa.binary())],
        ["range", "keys", "counts"],
    )


def _grouped(bounds: np.ndarray) -> np.ndarray:
    """Where the second and later groups of ranges begin."""
    size = _group_size(bounds)
    return bounds[size - 1 :: size]


def _counted(texts: DataFrame, keys_of: Callable[[], Callable[[Words], np.ndarray]], bounds: np.ndarray) -> DataFrame:
    """The keys of all texts with their counts, packed for each group of ranges."""
    bounds = _grouped(bounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_in, held = keys_of(), []
        for part in chain((p for b in batches for p in parts(b.column(0))), [None]):
            if part is not None:
                held.append(keys_in(words(part)))
            if held and (part is None or sum(map(len, held)) >= _COUNTED):
                keys, counts = np.unique(np.concatenate(held), return_counts=True)
                yield _ranges(keys, counts.astype(np.uint32), bounds)
                held = []

    return texts.mapInArrow(run, _PACKED)


def _unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for b in batches:
        for i in range(b.num_rows):
            number, keys, counts = (c[i].as_py() for c in b.columns)
            yield number, np.cumsum(_unpack(keys, np.uint64), dtype=np.uint64), _unpack(counts, np.uint32).reshape(-1, width, order="F")


def _dealt(packed: DataFrame, bounds: np.ndarray, size: int, width: int) -> DataFrame:
    """What came packed for groups of ``size`` ranges, packed for each range. Many tasks share a group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, own in groupby(_unpacked(batches, width), lambda r: r[0]):
            first, held = group * size, []
            for row in chain(own, [None]):
                if row is not None:
                    held.append(row[1:])
                if held and (row is None or sum(len(keys) for keys, _ in held) >= _COUNTED):
                    keys, counts = zip(*held)
                    keys, counts = _summed(np.concatenate(keys), np.concatenate(counts).astype(np.int64))
                    yield _ranges(keys, counts.astype(np.uint32), bounds[first : first + size - 1], first)
                    held = []

    share = F.pmod(F.xxhash64("keys", "counts"), F.lit(size))
    return packed.repartition(len(bounds) + 1, "range", share).sortWithinPartitions("range").mapInArrow(run, _PACKED)


def _by_range(packed: DataFrame, bounds: np.ndarray, work: Callable[[int, np.ndarray, np.ndarray], pa.RecordBatch], schema: str, width: int = 1) -> DataFrame:
    """``work(range, keys, counts)`` for each range, with its keys summed up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, own in groupby(_unpacked(batches, width), lambda r: r[0]):
            _, keys, counts = zip(*own)
            yield work(number, *_summed(np.concatenate(keys), np.concatenate(counts).astype(np.int64)))

    if (size := _group_size(bounds)) > 1:
        packed = _dealt(packed, bounds, size, width)
    return packed.repartitionById(len(bounds) + 1, F.col("range").cast("int")).sortWithinPartitions("range").mapInArrow(run, schema)


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4 (Chen and Goodman)."""
    n = np.maximum(of_counts.astype(np.float64), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.append(0, np.clip([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], 0.05, [0.95, 1.9, 2.85]))


def _of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _lower(first: np.ndarray, second: np.ndarray, counts: np.ndarray, bounds: np.ndarray, ends: np.ndarray | int = 1) -> pa.RecordBatch:
    """Packed ``_STATS`` of what different keys begin and end with, ``first`` and ``second``; ``counts`` are the keys' own, ``ends`` what each adds to its ending.

    ``bounds`` are those of groups of ranges.
    """
    stats = np.zeros((2 * len(counts), _STATS), np.uint32)
    stats[np.arange(len(counts)), np.minimum(counts, 3) - 1] = 1
    stats[: len(counts), 4] = counts
    stats[len(counts) :, 3] = ends
    keys, sums = _summed(np.concatenate([first, second]), stats)
    return _ranges(keys, sums.astype(np.uint32), bounds)


@dataclass
class PhraseModel:
    """The model's files and totals; what a task opens is mapped, not read."""

    folder: str
    bounds: np.ndarray  # where the second and later ranges of pairs begin
    n_tokens: int
    n_words: int  # different ones, the end among them
    firsts: np.ndarray | None = None  # the place of each range's first pair among all pairs
    triple_bounds: np.ndarray | None = None
    n_pairs: int = 0
    off_triples: np.ndarray | None = None
    off_pairs: np.ndarray | None = None
    off_words: np.ndarray | None = None
    spare_words: float = 1.0  # what the counts of different words before a word leave to all words alike

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}  # not what has been mapped

    def _map(self, name: str, kind: type) -> np.ndarray:
        path = f"{self.folder}/{name}"
        return np.memmap(path, kind, "r") if os.path.exists(path) and os.path.getsize(path) else np.zeros(0, kind)

    @cached_property
    def words(self) -> np.ndarray:
        return self._map("words", np.uint64)

    @cached_property
    def word_counts(self) -> np.ndarray:
        return self._map("counts", np.int64)

    @cached_property
    def _first(self) -> tuple[np.uint64, np.ndarray]:
        """Hashes are even, so their leading bits tell nearly where a word is."""
        bits = min(24, max(1, self.n_words.bit_length()))
        return np.uint64(64 - bits), np.searchsorted(self.words, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))

    def ids(self, hashed: np.ndarray) -> np.ndarray:
        """Places in the sorted words; -1 for unknown ones."""
        if not self.n_words:
            return np.full(len(hashed), -1)
        shift, first = self._first
        at = first[hashed >> shift]
        live = np.arange(len(hashed))
        while len(live):
            live = live[(at[live] < self.n_words)]
            live = live[self.words[at[live]] < hashed[live]]
            at[live] += 1
        found = self.words[np.minimum(at, self.n_words - 1)] == hashed
        return np.where(found, at, -1)

    @cached_property
    def word_stats(self) -> np.ndarray:
        return self._map("stats", np.uint32).reshape(-1, _STATS)

    @property
    def word_bits(self) -> np.uint64:
        """How many low bits of a triple are its last word."""
        return np.uint64(self.n_words.bit_length())

    def find(self, name: str, keys: np.ndarray) -> np.ndarray:
        """Places of keys in one range's sorted array; -1 for those not there."""
        low, head = self._map(name, np.uint32), self._map(f"{name}.starts", np.int64)
        if not len(low):
            return np.full(len(keys), -1)
        high, wanted, starts = (keys >> np.uint64(32)).astype(np.int64) - head[0], (keys & _LOW).astype(np.uint32), head[1:]
        inside = (high >= 0) & (high < len(starts) - 1)
        high = np.where(inside, high, 0)
        at, end = starts[high], starts[high + 1]
        stop, live = end.copy(), np.flatnonzero(inside & (at < end))
        while len(live):
            middle = (at[live] + stop[live]) // 2
            less = low[middle] < wanted[live]
            at[live[less]], stop[live[~less]] = middle[less] + 1, middle[~less]
            live = live[at[live] < stop[live]]
        return np.where(inside & (at < end) & (low[np.minimum(at, len(low) - 1)] == wanted), at, -1)

    def counts(self, name: str, at: np.ndarray) -> np.ndarray:
        out = self._map(name, np.uint8)[at].astype(np.int64)
        large = out == 255
        if large.any():
            places, counts = self._map(f"{name}.large", np.int64).reshape(2, -1)
            out[large] = counts[np.searchsorted(places, at[large])]
        return out

    def _look(self, name: str, keys: np.ndarray, bounds: np.ndarray, firsts: np.ndarray | None, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Each key's place (after ``firsts`` of its range), -1 for unknown ones, and its ``width`` counts."""
        order = np.argsort(keys)
        keys, places, out = keys[order], np.full(len(keys), -1), np.zeros((len(keys), width), np.int64)
        cuts = np.concatenate([[0], np.searchsorted(keys, bounds, side="left"), [len(keys)]])
        for i in np.flatnonzero(np.diff(cuts)):
            at, own = self.find(f"{name}-{i}", keys[cuts[i] : cuts[i + 1]]), order[cuts[i] : cuts[i + 1]]
            own, at = own[at >= 0], at[at >= 0]
            places[own] = at + (0 if firsts is None else firsts[i])
            if width and len(at):
                out[own] = self.counts(f"{name}_counts-{i}", at[:, None] * width + np.arange(width))
        return places, out

    def pairs(self, before: np.ndarray, ids: np.ndarray, width: int = _STATS) -> tuple[np.ndarray, np.ndarray]:
        """Places and stats of pairs of words; -1 and zeros for unknown ones."""
        places, stats = np.full(len(ids), -1), np.zeros((len(ids), width), np.int64)
        both = np.flatnonzero((before >= 0) & (ids >= 0))
        places[both], stats[both] = self._look("pairs", before[both].astype(np.uint64) << np.uint64(32) | ids[both].astype(np.uint64), self.bounds, self.firsts, width)
        return places, stats

    def in_texts(self, w: Words, width: int = _STATS) -> tuple[np.ndarray, ...]:
        """For every token its id, the id before it, and places and stats of the pair that it ends and of the pair before it."""
        ids, end = self.ids(token_hashes(w)), self.ids(np.array([END]))
        before = np.append(end, ids[:-1])
        places, stats = self.pairs(before, ids, width)
        start, start_stats = self.pairs(end, end, width)
        # a text begins after two ends, whatever text stands before it
        context, context_stats = np.append(start, places[:-1]), np.concatenate([start_stats, stats[:-1]])
        heads = w.first[:-1] + np.arange(len(w.first) - 1)
        context[heads], context_stats[heads] = start, start_stats
        return ids, before, stats, context, context_stats

    def chances(self, before: np.ndarray, ids: np.ndarray, earlier: np.ndarray | None = None) -> np.ndarray:
        """The probability of each word after the one before it, or after two words if ``earlier`` has the first of them; ids as ``ids`` gives them."""
        if not self.n_words:
            return np.ones(len(ids))
        two = self._after_one(before, ids, self.pairs(before, ids)[1])
        return two if earlier is None else self._after_two(ids, two, *self.pairs(earlier, before))

    @staticmethod
    def _interpolated(counts: np.ndarray, context: np.ndarray, off: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Counts after a context with these stats, less what is taken off; that goes to the shorter context's probability."""
        total = np.maximum(context[:, 4], 1)
        return (counts - off[np.minimum(counts, 3)]) / total + np.where(context[:, 4] > 0, context[:, :3] @ off[1:] / total, 1) * lower

    def _after_one(self, before: np.ndarray, ids: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        # how many different words come before this one, against all pairs; what is taken off goes to all words alike
        left = np.where(ids >= 0, self.word_stats[ids, 3], 0).astype(np.int64)
        alone = (left - self.off_words[np.minimum(left, 3)]) / self.n_pairs + self.spare_words / (self.n_words + 1)
        return self._interpolated(pairs[:, 3], np.where(before[:, None] >= 0, self.word_stats[before], 0).astype(np.int64), self.off_pairs, alone)

    def _after_two(self, ids: np.ndarray, two: np.ndarray, context: np.ndarray, stats: np.ndarray) -> np.ndarray:
        both, seen = np.flatnonzero((context >= 0) & (ids >= 0)), np.zeros(len(ids), np.int64)
        seen[both] = self._look("triples", context[both].astype(np.uint64) << self.word_bits | ids[both].astype(np.uint64), self.triple_bounds, None, 1)[1][:, 0]
        return self._interpolated(seen, stats, self.off_triples, two)

    def score(self, texts: pa.Array) -> pa.Array:
        w = words(texts)
        ids, before, pairs, context, stats = self.in_texts(w)
        known = ids >= 0
        count = np.where(known, self.word_counts[ids], 0) if self.n_words else np.zeros(len(ids))
        base = np.log10((count + 1) / (self.n_tokens + self.n_words + 1))
        score = np.log10(self._after_two(ids, self._after_one(before, ids, pairs), context, stats)) if self.n_words else np.zeros(len(ids))
        of = w.first[:-1] + np.arange(len(texts))
        sums = [np.add.reduceat(x, of) if len(of) else np.zeros(0, x.dtype) for x in (known.astype(np.int64), base, score)]
        return pa.StructArray.from_arrays([pa.array(x) for x in (w.counts + 1, *sums)], ["n_tokens", "n_known", "base_score", "score"])


def _write(path: str, values: np.ndarray) -> None:
    """A whole file at once: a task that is run again puts the same one in its place."""
    with open(own := f"{path}.{uuid.uuid4().hex}", "wb") as f:
        f.write(values.tobytes())
    os.replace(own, path)


def _write_keys(path: str, keys: np.ndarray) -> None:
    """Sorted keys as their lower halves, and where each upper half begins."""
    high = (keys >> np.uint64(32)).astype(np.int64)
    _write(f"{path}.starts", np.append(high[0], np.searchsorted(high, np.arange(high[0], high[-1] + 2))))
    _write(path, (keys & _LOW).astype(np.uint32))


def _write_counts(path: str, counts: np.ndarray) -> None:
    """One byte for each count; those from 255 up stand in a list of their own."""
    large = np.flatnonzero(counts >= 255)
    _write(f"{path}.large", np.concatenate([large, counts[large]]).astype(np.int64))
    _write(path, np.minimum(counts, 255).astype(np.uint8))


def _fill(path: str, at: int, values: np.ndarray) -> None:
    with open(path, "r+b") as f:
        f.seek(at * values.itemsize)
        f.write(values.tobytes())


def train(docs: DataFrame, text: str = "text", folder: str | None = None) -> PhraseModel:
    """Counts all texts and leaves the model in ``folder``, by default one of its own below the shared folder.

    Words are runs of anything but ASCII blanks, A-Z lower-cased; every text
    ends in one more token. NULL and empty texts are only that. Up to 4 billion
    different words are supported.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    folder = re.sub("^file:/*", "/", folder or work_folder(spark, "phrases"))
    if "://" in folder:
        raise ValueError(f"the model's folder must be mounted on every machine: {folder}")
    os.makedirs(folder)
    texts = docs.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // _RANGE_BYTES))
    even = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def keep_words(number: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        _write(f"{folder}/words-{number}", keys)
        _write(f"{folder}/counts-{number}", counts[:, 0])
        return pa.RecordBatch.from_pylist([{"range": number, "n": len(keys), "tokens": int(counts.sum())}])

    found = _by_range(_counted(texts, lambda: token_hashes, even), even, keep_words, "range long, n long, tokens long").collect()
    found.sort(key=lambda r: r["range"])
    n_words = sum(r["n"] for r in found)
    if n_words >= 1 << 32:
        raise ValueError("more than 4 billion different words")
    offsets = np.cumsum([0, *(r["n"] for r in found)])
    for name, size in (("words", 8), ("counts", 8), ("stats", 4 * _STATS)):
        with open(f"{folder}/{name}", "wb") as f:
            f.truncate(n_words * size)

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, at in zip(*(c.to_pylist() for c in batch.columns)):
                for name in ("words", "counts"):
                    _fill(f"{folder}/{name}", at, np.fromfile(f"{folder}/{name}-{number}", np.int64))
            yield batch

    places = [(r["range"], int(at)) for r, at in zip(found, offsets)]
    if places:
        spark.createDataFrame(places, "range long, at long").repartition(min(len(places), 64)).mapInArrow(join_up, "range long, at long").count()
    for number, _ in places:
        os.remove(f"{folder}/words-{number}")
        os.remove(f"{folder}/counts-{number}")
    model = PhraseModel(folder, np.zeros(0, np.uint64), sum(r["tokens"] for r in found), n_words)
    if n_words:
        model.bounds = _pair_bounds(model, ranges)
        _find_pairs(texts, model, ranges)
        _count_triples(texts, model, ranges)
    return model


def _reached(counts: np.ndarray, aims: np.ndarray, step: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """For each aim the place where the running sum of ``counts`` reaches it, and the sum before that place.

    Sums go through ``step`` counts at a time, so that mapped counts are never held whole.
    """
    starts = np.arange(0, len(counts), step)
    before = np.cumsum([0, *(int(counts[i : i + step].sum()) for i in starts)])
    piece = np.minimum(np.searchsorted(before[1:], aims), len(starts) - 1)
    place, sums = np.zeros(len(aims), np.int64), np.zeros(len(aims), np.int64)
    for i in np.unique(piece):
        own, part = piece == i, counts[starts[i] : starts[i] + step]
        through = before[i] + np.cumsum(part)
        at = np.minimum(np.searchsorted(through, aims[own]), len(part) - 1)
        place[own], sums[own] = starts[i] + at, through[at] - part[at]
    return place, sums


def _cuts(counts: np.ndarray, aims: np.ndarray, model: PhraseModel) -> tuple[np.ndarray, np.ndarray]:
    """Where the running sum of ``counts`` reaches each aim, and the next word at which that place's own count would be cut if words followed by chance."""
    first, before = _reached(counts, aims)
    part = (aims - before) / counts[first]
    return first, _reached(model.word_counts, np.clip(part, 0, 1) * model.n_tokens)[0]


def _pair_bounds(model: PhraseModel, ranges: int) -> np.ndarray:
    """Ranges of pairs with about as many tokens each, if words followed each other by chance. A frequent word's pairs are cut by the second word."""
    first, second = _cuts(model.word_counts, np.arange(1, ranges) * (model.n_tokens / ranges), model)
    return np.unique(first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64))


def _find_pairs(texts: DataFrame, model: PhraseModel, ranges: int) -> None:
    """Writes the pairs' arrays, and sets their places and the ranges of triples."""
    folder, known = model.folder, PhraseModel(model.folder, model.bounds, model.n_tokens, model.n_words)

    def pairs_of():
        end = known.ids(np.array([END])).astype(np.uint64)

        def pairs(w: Words) -> np.ndarray:
            ids = known.ids(token_hashes(w)).astype(np.uint64)
            # two ends stand before every text; an empty one has that pair already
            starts = np.repeat(end << np.uint64(32) | end, np.count_nonzero(w.counts))
            return np.concatenate([np.append(end, ids[:-1]) << np.uint64(32) | ids, starts])

        return pairs

    def keep(number: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        _write_keys(f"{folder}/pairs-{number}", keys)
        counts, first, last = counts[:, 0], np.zeros(1, np.int64), np.zeros(1, np.int64)
        pieces = round(int(counts.sum()) * ranges / known.n_tokens)
        if pieces > 1:  # a frequent pair's triples are cut by their last word
            first, last = (np.append(0, x) for x in _cuts(counts, np.arange(1, pieces) * (counts.sum() / pieces), known))
        return pa.RecordBatch.from_pylist([{"range": number, "n": len(keys), "first": first.tolist(), "last": last.tolist()}])

    found = _by_range(_counted(texts, pairs_of, model.bounds), model.bounds, keep, "range long, n long, first array<long>, last array<long>").collect()
    sizes = np.zeros(len(model.bounds) + 1, np.int64)
    for r in found:
        sizes[r["range"]] = r["n"]
    model.firsts = np.cumsum(sizes) - sizes
    if int(sizes.sum()).bit_length() + int(model.word_bits) > 64:
        raise ValueError("too many different words and pairs for 64 bits")
    bounds = [(np.array(r["first"]) + model.firsts[r["range"]]).astype(np.uint64) << model.word_bits | np.array(r["last"], np.uint64) for r in found]
    model.triple_bounds = np.unique(np.concatenate(bounds))[1:]


def _count_triples(texts: DataFrame, model: PhraseModel, ranges: int) -> None:
    """Writes the triples' arrays and the stats of pairs and words, and sets the model's totals."""
    folder, bits = model.folder, model.word_bits
    known = PhraseModel(folder, model.bounds, model.n_tokens, model.n_words, model.firsts, model.triple_bounds)
    id_bounds = np.array([i * model.n_words // ranges for i in range(1, ranges)], np.uint64)
    pair_groups, id_groups = _grouped(known.bounds), _grouped(id_bounds)
    end = known.ids(np.array([END]))[0]

    def triples(w: Words) -> np.ndarray:
        ids, _, _, context, _ = known.in_texts(w, 0)
        return context.astype(np.uint64) << bits | ids.astype(np.uint64)

    def keep_triples(number: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        counts = counts[:, 0]
        _write_keys(f"{folder}/triples-{number}", keys)
        _write_counts(f"{folder}/triples_counts-{number}", counts)
        _write(f"{folder}/of_triples-{number}", np.array(_of_counts(counts)))
        # a range of triples begins with pairs of one range only
        context, last = (keys >> bits).astype(np.int64), keys & ((np.uint64(1) << bits) - np.uint64(1))
        of = int(np.searchsorted(known.firsts, context[0], side="right")) - 1
        at, head = context - known.firsts[of], known._map(f"pairs-{of}.starts", np.int64)
        first = (np.searchsorted(head[1:], at, side="right") - 1 + head[0]).astype(np.uint64)
        second = known._map(f"pairs-{of}", np.uint32)[at].astype(np.uint64)
        # Different words before a pair tell how freely it is used. Nothing but the start comes before a text's first word, so there all texts count.
        return _lower(first << np.uint64(32) | second, second << np.uint64(32) | last, counts, pair_groups, np.where(second == end, counts, 1))

    def keep_pairs(number: int, keys: np.ndarray, stats: np.ndarray) -> pa.RecordBatch:
        # every pair begins or ends a triple, so these are the range's pairs in order
        _write_counts(f"{folder}/pairs_counts-{number}", stats.ravel())
        _write(f"{folder}/of_pairs-{number}", np.array(_of_counts(stats[:, 3])))
        keys, left = keys[stats[:, 3] > 0], stats[stats[:, 3] > 0, 3]
        return _lower(keys >> np.uint64(32), keys & _LOW, left, id_groups)

    def keep_words(number: int, ids: np.ndarray, stats: np.ndarray) -> pa.RecordBatch:
        # every word of the range has a pair before it, so the ids have no gaps
        _fill(f"{folder}/stats", int(ids[0]) * _STATS, stats.astype(np.uint32).ravel())
        left = stats[:, 3]
        return pa.RecordBatch.from_pylist([{"of_counts": _of_counts(left), "more": int((left >= 3).sum()), "pairs": int(left.sum())}])

    pairs = _by_range(_counted(texts, lambda: triples, model.triple_bounds), model.triple_bounds, keep_triples, _PACKED)
    of_words = _by_range(pairs, model.bounds, keep_pairs, _PACKED, _STATS)
    rows = _by_range(of_words, id_bounds, keep_words, "of_counts array<long>, more long, pairs long", _STATS).collect()

    def all_of(name: str, bounds: np.ndarray) -> np.ndarray:
        return sum((x for i in range(len(bounds) + 1) if len(x := model._map(f"{name}-{i}", np.int64))), np.zeros(4, np.int64))

    model.off_triples, model.off_pairs = discounts(all_of("of_triples", model.triple_bounds)), discounts(all_of("of_pairs", model.bounds))
    of_counts = np.array([r["of_counts"] for r in rows], np.int64).sum(axis=0)
    model.n_pairs, model.off_words = sum(r["pairs"] for r in rows), discounts(of_counts)
    model.spare_words = float(np.array([of_counts[0], of_counts[1], sum(r["more"] for r in rows)]) @ model.off_words[1:] / model.n_pairs)


def scorer(model: PhraseModel):
    """A function of a text column: n_tokens, n_known (tokens seen in training), base_score and score.

    score is the log10 probability of the text under the model, with its end;
    base_score that under word counts with one added to each. Every text has a
    score; NULL and empty ones have that of their end.
    """

    return text_udf(lambda: model.score, "n_tokens long, n_known long, base_score double, score double")
