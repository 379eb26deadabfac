"""Every job that has a stored DuckDB statement gives the same rows as it.

Runs on the small scale folders and on the ``odd`` folder, whose tables carry
extra NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from epistats import jobs
from tests.support import SQL_DIR, compare_with_sql

# Jobs whose float results come from different summation orders get a looser bound.
LOOSE = {"ratio_population_regression": 1e-6, "ratio_by_band": 1e-9}

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    df = getattr(jobs, name)(spark, folder)
    compare_with_sql(df, folder, name, rel=LOOSE.get(name, 1e-9))
