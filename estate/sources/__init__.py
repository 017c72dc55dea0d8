"""Typed table scans and versioned outputs."""

from estate.sources.tables import read_table, read_tables, table_path

__all__ = ["read_table", "read_tables", "table_path"]
