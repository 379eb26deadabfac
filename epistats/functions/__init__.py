"""Column builders used by every model and report.

All of them return plain ``pyspark.sql.Column`` expressions built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation;
none of them is a Python UDF.
"""

from epistats.functions.dates import day_number, month_start, week_start
from epistats.functions.names import normal_name, trim_blanks
from epistats.functions.ratio import (
    RATIO_TYPE,
    population_band,
    round_to_int64,
    safe_ratio,
)

__all__ = [
    "RATIO_TYPE",
    "day_number",
    "month_start",
    "normal_name",
    "population_band",
    "round_to_int64",
    "safe_ratio",
    "trim_blanks",
    "week_start",
]
