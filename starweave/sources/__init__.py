"""Readers and writers."""

from starweave.sources.tables import read_table, read_extract, read_extracts, EXTRACT_TABLES

__all__ = ["read_table", "read_extract", "read_extracts", "EXTRACT_TABLES"]
