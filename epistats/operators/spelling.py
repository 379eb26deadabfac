"""Matching names with typing errors, without comparing every name with every other.

If at most k insertions, deletions and replacements turn one name into another,
both become the same string when at most k characters are deleted from each. So
names meet by what is left of them after such deletions; only those that meet
are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Deletions are made among so many first characters; what holds for names holds for their beginnings.
BEGINNING = 16


def _shortened(name: Column, edits: int, beginning: int) -> Column:
    """All strings that ``edits`` or fewer deletions leave of a name's beginning."""
    left = F.array(F.substring(name, 1, beginning))
    places = F.sequence(F.lit(1), F.lit(beginning + 1))  # deleting the character after the last one changes nothing
    for _ in range(edits):
        left = F.array_distinct(F.flatten(F.transform(left, lambda s: F.transform(places, lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1))))))
    return left


def nearest_names(listed: DataFrame, known: DataFrame, name: str, match: str, within: Sequence[str] = (), edits: int = 2) -> DataFrame:
    """(*``within``, ``name``, ``match``, edits): for each name of ``listed`` the nearest of ``known``, at most ``edits`` edits away, all ties included.

    Only names with the same values in ``within`` are compared. An edit inserts,
    deletes or replaces one character (a code point; case and blanks count).
    Repeated rows count once; NULL names and names that nothing is near to have
    no row.
    """
    keys = list(within)
    sides = [df.select(*keys, column).where(F.col(column).isNotNull()).distinct() for df, column in ((listed, name), (known, match))]
    sides = [df.withColumn("_left", F.explode(_shortened(F.col(column), edits, BEGINNING))) for df, column in zip(sides, (name, match))]
    pairs = sides[0].join(sides[1], [*keys, "_left"]).where(F.abs(F.length(name) - F.length(match)) <= edits)
    pairs = pairs.select(*keys, name, match).distinct().withColumn("edits", F.levenshtein(name, match, edits)).where("edits >= 0")
    fewest = F.min("edits").over(Window.partitionBy(*keys, name))
    return pairs.withColumn("_fewest", fewest).where("edits = _fewest").drop("_fewest")
