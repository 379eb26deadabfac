"""Structured Streaming jobs that keep lake tables current from the feeds."""
