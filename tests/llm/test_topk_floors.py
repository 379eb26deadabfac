"""Top-k search sends few rows that can't be among a query's best."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from epistats.llm import block_topk


def test_tasks_send_few_rows_beyond_the_best(spark, monkeypatch):
    rng = np.random.default_rng(11)
    vectors = rng.integers(-50, 50, (4000, 8))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<bigint>")
    monkeypatch.setattr(block_topk, "BLOCK", 32)
    sent, best = [], block_topk._best
    monkeypatch.setattr(block_topk, "_best", lambda found, k: sent.append(found.count()) or best(found, k))
    found = block_topk.top_k(rows, F.col("vec_id") % 100 == 0, k=5)
    scores = vectors[::100] @ vectors.T
    scores[np.arange(40), np.arange(40) * 100] = -(1 << 40)
    expected = [(q * 100, r + 1, int(i), int(scores[q, i])) for q in range(40) for r, i in enumerate(np.lexsort((np.arange(4000), -scores[q]))[:5])]
    assert sorted(map(tuple, found.collect())) == expected
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert 40 * 5 <= sent[-1] < 40 * 5 * tasks / 2
