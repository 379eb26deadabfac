"""Exact top-k inner products of integer vectors by block-at-a-time pruning.

Vectors lie in blocks, each a range of documents, with the largest and smallest
value of every term (dimension). A block's summed term maxima for a query bound
all its scores. Each query takes blocks in the order of their bounds and stops
where the next bound is below its k-th best score so far.

Documents are numbered along the signs of their strongest terms first, so that a
block's vectors are alike and its bounds tight; scores don't depend on that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistats.session import shared_folder

# Vectors in a block, blocks that a task holds at a time, and queries sent to all tasks in one pass.
BLOCK, HELD, QUERIES = 256, 64, 16384
# Blocks that are searched first, for every query's floor.
FIRST_BLOCKS = 16
_NONE = -np.iinfo(np.int64).max  # below any score


def scaled(vector: Column, factor: float = 64) -> Column:
    """floor(factor * x) of each component as bigint; NULL for a vector that is NULL or holds NULL, NaN or an infinity."""
    whole = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    length = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), dimensions), np.int64)
    out[np.arange(dimensions) < length[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


_INDEX = "ids binary, vectors binary, high binary, low binary"


def _blocks(dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                vectors = _matrix(part.column(1), dimensions)
                row = {"ids": part.column(0).to_numpy(), "vectors": vectors, "high": vectors.max(axis=0), "low": vectors.min(axis=0)}
                yield pa.RecordBatch.from_pylist([{k: v.tobytes() for k, v in row.items()}])

    return run


class BestSoFar:
    """The k best (score, id) of each query, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), _NONE)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        all_scores = np.concatenate([self.scores[query], scores], axis=1)
        all_ids = np.concatenate([self.ids[query], np.broadcast_to(ids, scores.shape)], axis=1)
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        self.scores[query] = np.take_along_axis(all_scores, order, axis=1)
        self.ids[query] = np.take_along_axis(all_ids, order, axis=1)


def _search(sent, k: int):
    """Rows (query_id, vec_id, score): what the blocks of one task have for every query, but for scores below the query's floor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, floors = cloudpickle.loads(sent.value)
        best = BestSoFar(len(queries), k)
        dimensions = queries.shape[1]
        rows = (tuple(np.frombuffer(c[i].as_py(), np.int64) for c in batch.columns) for batch in batches for i in range(batch.num_rows))
        for held in batched(rows, HELD):
            high, low = (np.stack([block[c] for block in held]) for c in (2, 3))
            # float products are exact up to 2**53; beyond, integers multiply more slowly
            largest = float(np.abs(queries).max(initial=0)) * float(max(np.abs(high).max(), np.abs(low).max())) * dimensions
            kind = np.float64 if largest < 2**53 else np.int64
            q = queries.astype(kind)
            bounds = (np.maximum(q, 0) @ high.T.astype(kind) + np.minimum(q, 0) @ low.T.astype(kind)).astype(np.int64)
            order = np.argsort(-bounds, axis=1)
            live = np.arange(len(queries))
            for turn in range(len(held)):
                live = live[bounds[live, order[live, turn]] >= np.maximum(best.scores[live, -1], floors[live])]
                for b in np.unique(order[live, turn]):
                    own = live[order[live, turn] == b]
                    ids, vectors = held[b][0], held[b][1].reshape(-1, dimensions)
                    scores = (q[own] @ vectors.T.astype(kind)).astype(np.int64)
                    scores[query_ids[own][:, None] == ids] = _NONE  # a query is no candidate of its own
                    best.offer(own, scores, ids)
        query, place = np.nonzero((best.scores > _NONE) & (best.scores >= floors[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])], ["query_id", "vec_id", "score"])

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _floors(spark: SparkSession, some: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Each query's kth score among the vectors of ``some`` blocks, which its kth score among all can't be below."""
    floors = np.full(len(ids), _NONE)
    sent = spark.sparkContext.broadcast(cloudpickle.dumps((ids, queries, floors)))
    found = _best(some.mapInArrow(_search(sent, k), "query_id long, vec_id long, score long"), k).where(F.col("rank") == k).select("query_id", "score").toArrow()
    place = np.argsort(ids)
    floors[place[np.searchsorted(ids, found["query_id"].to_numpy(), sorter=place)]] = found["score"].to_numpy()
    return floors


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with the other rows, ties to the smaller id.

    ``vector`` is an array of bigint (see ``scaled``) and ``id`` a bigint; rows
    with NULL in either take no part. Shorter vectors count as ending in zeros.
    Rows with a query's id are not its candidates; repeated queries are asked
    once. Scores must fit a bigint. All rows are searched for ``QUERIES``
    queries at a time, so what a task holds doesn't grow with the table. A few
    blocks are searched first; the kth scores found there spare all tasks the
    blocks, and the shuffle the rows, that can't reach them.
    """
    spark = vectors.sparkSession
    shared_folder(spark)
    rows = vectors.where(is_query | F.lit(True)).select(F.col(id).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where("id is not null and vector is not null")
    size = rows.agg(F.max(F.size("vector")).alias("dimensions"), F.count_if("asks").alias("queries")).first()
    dimensions = max(size["dimensions"] or 1, 1)
    strongest = F.slice(F.array_sort(F.transform("vector", lambda x, i: F.struct((-F.abs(x)).alias("by"), i.alias("term"), (x > 0).alias("sign")))), 1, 2)
    index = rows.withColumn("near", strongest).repartitionByRange("near", "id").sortWithinPartitions("near", "id")
    index = index.select("id", "vector").mapInArrow(_blocks(dimensions), _INDEX).checkpoint()
    some = index.sample(min(1.0, FIRST_BLOCKS / max(index.count(), 1)), seed=0).checkpoint()
    passes, found = max(1, -(-size["queries"] // QUERIES)), None
    for i in range(passes):
        asked = rows.where(F.col("asks") & (F.pmod(F.xxhash64("id"), F.lit(passes)) == i)).select("id", "vector").dropDuplicates(["id"]).toArrow()
        asked = asked.combine_chunks().to_batches()
        ids, queries = (asked[0].column(0).to_numpy(), _matrix(asked[0].column(1), dimensions)) if asked else (np.zeros(0, np.int64), np.zeros((0, dimensions), np.int64))
        sent = spark.sparkContext.broadcast(cloudpickle.dumps((ids, queries, _floors(spark, some, ids, queries, k))))
        part = index.mapInArrow(_search(sent, k), "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
