"""Country-name normalisation for matching names across extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space by Unicode rules ((?U) makes \s Unicode-aware
# in Java regular expressions; Spark's trim() only strips ASCII spaces).
_EDGE_BLANKS = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(name: Column | str) -> Column:
    """``name`` without leading and trailing white space; case kept."""
    return F.regexp_replace(_col(name), _EDGE_BLANKS, "")


def normal_name(name: Column | str) -> Column:
    """``name`` trimmed of surrounding white space and lower-cased.

    No other folding: accents and inner blanks stay, so only names that differ
    in surrounding blanks or letter case share a normal form.
    """
    return F.lower(trim_blanks(name))
