"""Reusable DataFrame operators: de-duplication, ranking, joins, gap filling."""
