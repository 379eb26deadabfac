"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import duckdb

import epistats.plans as plans_pkg
from epistats.sources.tables import DATASET_TABLES

SQL_DIR = Path(plans_pkg.__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The DuckDB statement stored beside the plans as ``<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in (*DATASET_TABLES, "county_population"):
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6g}"))
        else:
            out.append((0, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_rows, duck: tuple[list[str], list[tuple]], columns=None, rel=1e-9):
    """Assert two bags of rows are equal, floats to ``rel`` relative tolerance."""
    cols, drows = duck
    if columns is not None:
        assert list(cols) == list(columns), f"oracle columns {cols} != {columns}"
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    right = sorted(([_norm(v) for v in r] for r in drows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs oracle {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel), f"row {i} column {j}: spark {a} vs oracle {b}"


def compare_with_sql(df, folder: str, name: str, rel: float = 1e-9) -> int:
    """Run ``df`` and the stored SQL ``name`` over ``folder``; assert equal; return rows."""
    duck = duck_rows(folder, reference_sql(name))
    assert df.columns == duck[0], f"columns {df.columns} != oracle {duck[0]}"
    rows = [tuple(r) for r in df.collect()]
    assert_same_rows(rows, duck, rel=rel)
    return len(rows)
