"""Repeated keys among very many distinct ones: a sketch spares keys that occur once the shuffle.

Each task counts its keys' hashes, up to two, in two rows of cells (a count-min
sketch), and the tasks' cells are added up. A key with a cell that counts one
occurs once. Only the others are grouped and counted, so the result is exact at
every size of the sketch; a larger one lets fewer single keys through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells that travel together.
_BLOCK = 1 << 16


def _places(hashes: np.ndarray, cells: int) -> np.ndarray:
    """A place in each of the two rows of cells, one row after the other."""
    h = hashes.view(np.uint64)
    return np.stack([h & np.uint64(cells - 1), (h >> np.uint64(32) & np.uint64(cells - 1)) + np.uint64(cells)]).astype(np.int64)


def _repeated_cells(hashes: DataFrame, cells: int) -> np.ndarray:
    """One bit for each cell: whether it counts more than one row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * cells, np.uint8)
        for batch in batches:
            places, n = np.unique(_places(batch.column(0).to_numpy(), cells), return_counts=True)
            seen[places] = np.minimum(seen[places] + n, 2)
        for block in range(0, len(seen), _BLOCK):
            if (own := seen[block : block + _BLOCK]).any():
                yield pa.RecordBatch.from_pylist([{"block": block, "seen": own.tobytes()}])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for block, seen in zip(*(c.to_pylist() for c in batch.columns)):
                total[block] = np.minimum(total.get(block, 0) + np.frombuffer(seen, np.uint8), 2)
        for block, seen in total.items():
            yield pa.RecordBatch.from_pylist([{"block": block, "repeated": np.packbits(seen == 2).tobytes()}])

    blocks = hashes.mapInArrow(count, "block long, seen binary").repartition("block").mapInArrow(add, "block long, repeated binary")
    bits = np.zeros(2 * cells // 8, np.uint8)
    for block, repeated in blocks.collect():  # a quarter of a byte for each cell at most
        bits[block // 8 : block // 8 + len(repeated)] = np.frombuffer(repeated, np.uint8)
    return bits


def candidates(df: DataFrame, *keys: str, cells: int = 1 << 24) -> DataFrame:
    """The rows of ``df`` whose ``keys`` may occur in another row too; rows with a NULL key are left out.

    ``cells``, a power of two from 8 to 2**32, is best at several times the number
    of distinct keys. A task holds two bytes for each cell.
    """
    if not 8 <= cells <= 1 << 32 or cells & cells - 1:
        raise ValueError(f"not a power of two from 8 to 2**32: {cells}")
    present: Column = F.lit(True)
    for key in keys:
        present &= F.col(key).isNotNull()
    rows, hashed = df.where(present), F.xxhash64(*keys)
    bits = _repeated_cells(rows.select(hashed.alias("hash")), cells)

    @F.pandas_udf("boolean")
    def may_repeat(hashes: pd.Series) -> pd.Series:
        at = _places(hashes.to_numpy(), cells)
        return pd.Series((bits[at >> 3] >> (7 - (at & 7)) & 1).all(axis=0))

    return rows.where(may_repeat(hashed))


def repeated_keys(df: DataFrame, *keys: str, cells: int = 1 << 24) -> DataFrame:
    """Each combination of ``keys`` found in two or more rows, with its number of ``rows``. NULL keys are never reported."""
    return candidates(df, *keys, cells=cells).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
