"""Names for working columns beside those that a user's table has."""

from __future__ import annotations

from collections.abc import Iterable


def unused(columns: Iterable[str], *names: str) -> list[str]:
    """``names``, each with as many underscores before it as it takes for none to be in ``columns``, whatever their letter case."""
    taken, mark = {c.lower() for c in columns}, "_"
    while any((mark + name).lower() in taken for name in names):
        mark += "_"
    return [mark + name for name in names]
