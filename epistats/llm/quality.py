"""Quality scores by nearest-neighbour voting in a latent-semantic space.

Texts become counts of hashed three-byte sequences, with one more feature for
words that come again at once. The labelled sample's weighted counts are
projected on their leading singular directions. A document's score is the mean
label of the labelled texts nearest to it by cosine, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.llm.text import LOW_BYTES, NOT_BLANK, hashes, lanes, text_udf, words

_BITS = 10
_COUNTS = 1 << _BITS  # hashed sequences; the last feature is that of repeated words
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def features(texts: pa.Array) -> np.ndarray:
    """One row of counts for each text. Case and punctuation matter, blanks between words count as one."""
    w, n = words(texts, NOT_BLANK, lower=False), len(texts)
    text = np.repeat(np.arange(n), np.diff(np.append(w.start, len(w.data))[w.first]))
    sequence = (lanes(w.data)[:-1] & LOW_BYTES[3]) * _SPREAD >> np.uint64(64 - _BITS)
    counts = np.bincount(text * _COUNTS + sequence.astype(np.int64), minlength=n * _COUNTS).reshape(n, _COUNTS)
    word, of = hashes(w), np.repeat(np.arange(n), w.counts)
    again = np.zeros(len(word), bool)
    for back in (1, 2):
        again[back:] |= (word[back:] == word[:-back]) & (of[back:] == of[:-back])
    return np.concatenate([counts, np.bincount(of, weights=again, minlength=n)[:, None]], axis=1).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVote:
    """The labelled vectors and what brings a text into their space."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    mean: float  # of the labels of all labelled documents, for texts without words

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int, mean: float) -> NeighbourVote:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.05
        weights[-1] = max(weights[-1], 1)
        scaled = _unit(np.sqrt(counts) * weights.astype(np.float32))
        directions = np.linalg.eigh(scaled.T @ scaled)[1][:, -dimensions:].astype(np.float32)
        return cls(weights.astype(np.float32), directions, _unit(scaled @ directions), labels.astype(np.float32), neighbours, mean)

    def score(self, texts: pa.Array) -> np.ndarray:
        mean, out = self.mean, np.full(len(texts), self.mean, np.float64)
        for at in range(0, len(texts) if len(self.labels) else 0, 1024):  # a block's products with all labelled vectors
            block = _unit(_unit(np.sqrt(features(texts[at : at + 1024])) * self.weights) @ self.directions)
            alike = block @ self.vectors.T
            k = min(self.neighbours, len(self.labels))
            near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            vote = np.maximum(np.take_along_axis(alike, near, axis=1), 0).astype(np.float64) ** 4
            out[at : at + 1024] = ((vote * self.labels[near]).sum(axis=1) + 1e-6 * mean) / (vote.sum(axis=1) + 1e-6)
        return np.clip(out, 0, 1)


def quality_scorer(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 8192, dimensions: int = 64, neighbours: int = 15):
    """A function of a text column that scores texts from 0 to 1: the higher, the likelier label 1.

    It learns from at most ``sample`` labelled documents, those with the lowest
    hash of their id, so the vectors sent to every task stay below 3 MB at any
    size of the corpus. NULL labels, and labels without a document, are left
    out. Of documents with the same id, it learns the text that sorts first.
    Only texts count. A text without words (or NULL) gets the mean label of all
    rows of the sample's documents; without any labels, every text gets 0.5.
    """
    labelled = labels.where(F.col(label).isNotNull()).select(F.col(id).alias("id"), F.col(label).cast("double").alias("label"))
    present = labelled.join(docs.select(F.col(id).alias("id")), "id", "left_semi")
    chosen = present.orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    counts = text_udf(lambda: lambda texts: pa.array([row.tobytes() for row in features(texts)], pa.binary()), "binary")
    by_id = chosen.groupBy("id").agg(F.collect_list("label").alias("labels"))
    found = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(by_id), "id")
    # an id may stand in any number of rows; one text of each is enough
    found = found.groupBy("id").agg(F.min("text").alias("text"), F.first("labels").alias("labels"), F.count("*").alias("n"))
    rows = found.select("id", "labels", "n", counts("text").alias("counts")).select("id", F.explode("labels").alias("label"), "n", "counts").collect()
    rows.sort(key=lambda r: (r["id"], r["label"], bytes(r["counts"])))
    matrix = np.frombuffer(b"".join(r["counts"] for r in rows), np.float32).reshape(len(rows), _COUNTS + 1)
    given = np.array([r["label"] for r in rows])
    mean = float(np.average(given, weights=[r["n"] for r in rows])) if rows else 0.5
    model = NeighbourVote.fit(matrix, given, dimensions, neighbours, mean)
    sent = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def make():
        own = cloudpickle.loads(sent.value)
        return lambda texts: pa.array(own.score(texts), pa.float64())

    return text_udf(make, "double")
