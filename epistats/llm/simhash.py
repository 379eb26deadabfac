"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint has one bit for each bit position of the shingles' hashes: set if
it is set in over half of them. Documents whose fingerprints differ in few bits
are near-duplicates; a group is what such links join, directly or over others.

Equal fingerprints are collapsed first, so copies cost one row for each task.
Two fingerprints within ``max_bits`` differing bits, cut into ``max_bits + 2``
blocks, agree in two blocks at least. Every fingerprint therefore goes to one
shard for each pair of blocks, keyed by what it holds there, and only members of
a shard are compared, through a BK-tree of the shard: children stand under their
parent by their integer Hamming distance to it, and a search follows only edges
within the radius. The members of a shard too large for one tree go to finer
shards: the bits that they need not share are cut into ``max_bits + 1`` blocks, of
which two near fingerprints agree in one at least. Only a finer shard that is still
too large is cut into parts; each part's tree then meets every other part in a task
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.llm.columns import unused
from epistats.llm.components import connected, joined_roots
from epistats.llm.text import text_udf, words
from epistats.session import shared_folder

# Fingerprints of one shard that a task takes into one tree.
TREE_SIZE = 16384
# Pairs that a search holds in memory at a time.
_PAIRS = 1 << 22


# Shingles of a text that are hashed and added up at a time.
_SHINGLES = 1 << 18


def _fingerprints(texts: pa.Array, shingle: int, seed: int) -> pa.Array:
    w = words(texts)
    n = w.counts
    shingles = np.where(n >= shingle, n - shingle + 1, np.minimum(n, 1))
    ends = np.cumsum(shingles)
    data, digest = w.data.tobytes(), xxhash.xxh64_intdigest
    ones = np.zeros((len(n), 64), np.int64)
    for begin in range(0, int(shingles.sum()), _SHINGLES):
        place = np.arange(begin, min(begin + _SHINGLES, ends[-1]))
        text = np.searchsorted(ends, place, side="right")
        first = w.first[text] + place - (ends - shingles)[text]
        last = np.minimum(first + shingle, w.first[text + 1]) - 1
        hashed = np.fromiter((digest(data[a:b], seed) for a, b in zip(w.start[first].tolist(), w.end[last].tolist())), np.uint64, len(first))
        bits = np.unpackbits(hashed.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(text)) + 1, [len(text)]])
        for a, b in zip(cuts, cuts[1:]):
            ones[text[a]] += bits[a:b].sum(axis=0, dtype=np.int64)
    return pa.array(np.packbits(2 * ones > shingles[:, None], axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64))


def fingerprint(text: Column | str, shingle: int = 4, seed: int = 42) -> Column:
    """The SimHash of a text over shingles of ``shingle`` lower-cased words, as a bigint.

    Words are what ASCII blanks separate; a text with fewer words is one
    shingle, one without words (or NULL) gets 0. Shingles are hashed with
    XXH64 and count as often as they occur.
    """
    return text_udf(lambda: lambda texts: _fingerprints(texts, shingle, seed), "long")(text)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits."""
    return np.bitwise_count(a ^ b).astype(np.int64)


class BKForest:
    """One BK-tree for each shard, built and searched together, level by level.

    ``shard`` gives each value's shard; values of a shard stand together. The
    first is the root. Children are kept by (parent, distance to the parent),
    sorted, so that a node's edges within a radius are one range.
    """

    def __init__(self, values: np.ndarray, shard: np.ndarray):
        self.values = values
        new = np.ones(len(values), bool)
        new[1:] = shard[1:] != shard[:-1]
        self.root = np.flatnonzero(new)[np.cumsum(new) - 1]  # of each value
        parent, left = self.root.copy(), np.flatnonzero(~new)
        edges, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(left):
            edge = parent[left] * 65 + distance(values[left], values[parent[left]])
            order = np.argsort(edge, kind="stable")
            left, edge = left[order], edge[order]
            head = np.ones(len(edge), bool)
            head[1:] = edge[1:] != edge[:-1]
            edges.append(edge[head])
            nodes.append(left[head])
            parent[left] = left[head][np.cumsum(head) - 1]  # the first at an edge is the child; the others go on below it
            left = left[~head]
        order = np.argsort(edge := np.concatenate(edges))
        self.edges, self.nodes = edge[order], np.concatenate(nodes)[order]

    def within(self, queries: np.ndarray, root: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (index of a query, index of a value below the query's ``root``) at most ``radius`` bits apart."""
        query, node = np.arange(len(queries)), root
        while len(query):
            d = distance(queries[query], self.values[node])
            yield query[d <= radius], node[d <= radius]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(d - radius, 0))
            many = np.searchsorted(self.edges, node * 65 + np.minimum(d + radius, 64), side="right") - low
            query = np.repeat(query, many)
            node = self.nodes[np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(query))]


def _links(values: np.ndarray, shard: np.ndarray, docs: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) of documents that join the members of each shard just as all pairs within the radius would, one a member at most."""
    forest, joined = BKForest(values, shard), np.arange(len(values))
    size = np.bincount(forest.root, minlength=len(values))[forest.root]
    piece = np.cumsum(size) // _PAIRS
    for own in np.split(np.arange(len(values)), np.flatnonzero(np.diff(piece)) + 1):
        for query, node in forest.within(values[own], forest.root[own], radius):
            joined = joined_roots(joined, own[query], node)
    member = np.flatnonzero(joined != np.arange(len(values)))
    return docs[member], docs[joined[member]]


_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("shard", pa.binary()), ("part", pa.int32()), ("fps", pa.binary()), ("docs", pa.binary())])


def _found(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *(pa.nulls(len(a), f.type) for f in list(_FOUND)[2:])], schema=_FOUND)


def _search(radius: int, tree_size: int):
    """Turns rows (mask, held, fp, doc), sorted by shard, into links, and shards beyond ``tree_size`` into packed parts."""

    def packed(rows: np.ndarray, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"shard": rows[:2, 0].tobytes(), "part": part, "fps": rows[2].tobytes(), "docs": rows[3].tobytes()}], schema=_FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, part = np.zeros((4, 0), np.int64), 0
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])], axis=1)
            if not rest.shape[1]:
                continue
            ends = np.flatnonzero((rest[:2, 1:] != rest[:2, :-1]).any(axis=0)) + 1
            ends = np.append(ends, rest.shape[1]) if batch is None else ends
            if part and len(ends):  # the end of a shard of which parts have gone out
                yield packed(rest[:, : ends[0]], part)
                rest, ends, part = rest[:, ends[0] :], ends[1:] - ends[0], 0
            if len(ends):
                whole, rest = rest[:, : ends[-1]], rest[:, ends[-1] :]
                shard = np.searchsorted(ends, np.arange(whole.shape[1]), side="right")
                yield _found(*_links(whole[2].view(np.uint64), shard, whole[3], radius))
            while rest.shape[1] > tree_size:
                yield packed(rest[:, :tree_size], part)
                rest, part = rest[:, tree_size:], part + 1

    return run


def _search_parts(radius: int):
    """Links between the members of two parts of a shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                fps, docs, more_fps, more_docs = (np.frombuffer(c[row].as_py(), np.int64) for c in batch.columns)
                fps, docs = np.concatenate([fps, more_fps]), np.concatenate([docs, more_docs])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _links(fps.view(np.uint64), np.zeros(len(fps)), docs, radius)], ["a", "b"])

    return run


def _bits(low: int, high: int) -> int:
    return (1 << high) - (1 << low)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def shard_masks(max_bits: int) -> list[int]:
    """The bits that members of a shard share: two of ``max_bits + 2`` blocks."""
    bounds = [64 * k // (max_bits + 2) for k in range(max_bits + 3)]
    return [a | b for a, b in combinations((_bits(*ends) for ends in zip(bounds, bounds[1:])), 2)]


def finer_masks(mask: int, max_bits: int) -> list[int]:
    """``mask`` with each of ``max_bits + 1`` blocks of the other bits."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << bit for bit in free[k :: max_bits + 1]) for k in range(max_bits + 1)]


def _finer(max_bits: int):
    """Turns packed parts of shards into rows (mask, held, fp, doc) of finer shards."""
    masks = np.array([finer_masks(m, max_bits) for m in shard_masks(max_bits)], np.uint64).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, fps, docs = (np.frombuffer(c[row].as_py(), np.int64) for c in batch.columns)
                for k, mask in enumerate(masks[shard[0]]):
                    number = np.full(len(fps), shard[0] * (max_bits + 1) + k)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (number, fps & mask, fps, docs)], ["mask", "held", "fp", "doc"])

    return run


def _searched(rows: DataFrame, max_bits: int, tree_size: int) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) within the shards (mask, held), and the packed parts of those that are too large."""
    rows = rows.repartition("mask", "held").sortWithinPartitions("mask", "held")
    found = rows.mapInArrow(_search(max_bits, tree_size), "a long, b long, shard binary, part int, fps binary, docs binary").checkpoint()
    return found.where("shard is null").select("a", "b"), found.where("shard is not null").select("shard", "part", "fps", "docs")


def near_links(prints: DataFrame, max_bits: int = 4, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that join the documents of distinct fingerprints (fp, doc) as all pairs within ``max_bits`` bits would."""
    shared_folder(prints.sparkSession)
    shards = F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(_signed(m)).cast("long")) for m in shard_masks(max_bits))))
    rows = prints.select(shards.alias("mask", "held"), "fp", "doc").select(F.col("mask").cast("long"), "held", "fp", "doc")
    links, large = _searched(rows, max_bits, tree_size)
    if large.isEmpty():
        return links
    rows = large.select("shard", "fps", "docs").mapInArrow(_finer(max_bits), "mask long, held long, fp long, doc long")
    more, parts = _searched(rows, max_bits, tree_size)
    other = parts.select("shard", *(F.col(c).alias(f"other_{c}") for c in ("part", "fps", "docs")))
    pairs = parts.join(other, "shard").where("part < other_part or (part = 0 and other_part = 0)").select("fps", "docs", "other_fps", "other_docs")
    across = pairs.repartition(F.xxhash64("docs", "other_docs")).mapInArrow(_search_parts(max_bits), "a long, b long")
    return links.union(more).union(across)


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(``id``, fingerprint, component_id) of every row: its SimHash, and the smallest id of its group of near-duplicates.

    Ids are integers. Other columns of ``docs`` don't matter. NULL and empty
    texts have fingerprint 0 and are duplicates of each other. A row without
    an id belongs to the group of rows with its fingerprint, if they have ids,
    else its component_id is NULL. Repeated rows are all returned.
    """
    prints = _prints(docs, id, text, shingle)
    groups = _groups(prints, max_bits).select("fp", "component_id")
    return prints.join(groups, "fp", "left").select(F.col("doc").alias(id), F.col("fp").alias("fingerprint"), "component_id")


def _prints(docs: DataFrame, id: str, text: str, shingle: int) -> DataFrame:
    shared_folder(docs.sparkSession)
    return docs.select(F.col(id).cast("long").alias("doc"), fingerprint(F.col(text), shingle).alias("fp")).checkpoint()


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, doc, component_id) for each fingerprint that a row with an id has; doc is its smallest id."""
    distinct = prints.where("doc is not null").groupBy("fp").agg(F.min("doc").alias("doc"))
    roots = connected(near_links(distinct, max_bits))
    return distinct.join(roots, F.col("doc") == F.col("node"), "left").select("fp", "doc", F.coalesce("root", "doc").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Of rows that share that id and its fingerprint, one stays. So does one for
    each fingerprint that only rows without an id have. All columns are kept.
    """
    prints = _prints(docs, id, text, shingle)
    groups = _groups(prints, max_bits).checkpoint()
    name, own, print_ = unused(docs.columns, "id", "fp", "print")
    kept = groups.where("doc = component_id").select(F.col("doc").alias(name), F.col("fp").alias(own))
    unclear = prints.groupBy("doc").count().where("count > 1 or doc is null").select(F.col("doc").alias(name))
    if unclear.isEmpty():
        return docs.join(kept, F.col(id) == F.col(name), "left_semi")
    unclear = unclear.checkpoint()
    out = docs.join(kept.join(unclear, name, "left_anti"), F.col(id) == F.col(name), "left_semi")
    nameless = prints.where("doc is null").select(F.col("doc").alias(name), F.col("fp").alias(own)).distinct().join(groups, F.col(own) == F.col("fp"), "left_anti")
    rows = docs.join(unclear, F.col(id).eqNullSafe(F.col(name)), "left_semi").withColumn(print_, fingerprint(F.col(text), shingle))
    rows = rows.join(kept.union(nameless), F.col(id).eqNullSafe(F.col(name)) & (F.col(print_) == F.col(own)), "left_semi")
    return out.union(rows.dropDuplicates([id, print_]).drop(print_))
