"""Readers and writers: named tables, CSV and archive landing, the catalog."""
