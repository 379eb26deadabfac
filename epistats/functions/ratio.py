"""Cases-per-head ratio and population bands of the country models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Result type of ``safe_ratio``: whole-number operands as decimal(19,0),
# divided, rounded to 9 and then to 5 places.
RATIO_TYPE = DecimalType(26, 5)

# Population band edges: above LARGE is 'Large', from MEDIUM up is 'Medium'.
LARGE_POPULATION = 100_000_000
MEDIUM_POPULATION = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_int64(x: Column | str) -> Column:
    """Cast to a 64-bit integer, rounding fractions half away from zero.

    A bare Spark cast truncates (2.5 -> 2); ``round`` first gives 3, the
    rounding SQL engines apply when casting a fraction to an integer.
    """
    return F.round(_col(x)).cast("long")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` to 5 decimal places, exactly.

    The quotient is computed in decimal arithmetic, rounded half away from zero
    to 9 places and then to 5: an integer divided by a NUMERIC(38,9)
    quotient, then rounded. It is NULL when either input is NULL or the
    denominator is 0. Both operands are taken as whole numbers (populations
    and case counts); a fractional numerator is rounded first.

    The result is ``decimal(26,5)``. Doing this in doubles, or with
    ``decimal(38,9)`` operands (which Spark narrows to scale 6), gives a
    different last digit for values such as 1/210000.
    """
    num = _col(numerator)
    den = _col(denominator)
    num_i = round_to_int64(num).cast(DecimalType(19, 0))
    den_i = round_to_int64(den).cast(DecimalType(19, 0))
    quotient = F.try_divide(num_i, F.nullif(den_i, F.lit(0).cast(DecimalType(19, 0))))
    return F.round(F.round(quotient, 9), 5).cast(RATIO_TYPE)


def population_band(population: Column | str) -> Column:
    """'Large' above 100,000,000, 'Medium' from 1,000,000, else 'Small'.

    A NULL population falls through to 'Small', and exactly 100,000,000 is
    'Medium'.
    """
    p = _col(population)
    return (
        F.when(p > F.lit(LARGE_POPULATION), F.lit("Large"))
        .when(p >= F.lit(MEDIUM_POPULATION), F.lit("Medium"))
        .otherwise(F.lit("Small"))
    )


__all__ = [
    "LARGE_POPULATION",
    "MEDIUM_POPULATION",
    "RATIO_TYPE",
    "population_band",
    "round_to_int64",
    "safe_ratio",
]
