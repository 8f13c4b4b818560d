"""Readers and writers: raw tables with declared schemas, CSV, result tables."""

from bizlens.sources.tables import SCHEMAS, read_table, read_with_position, table_path

__all__ = ["SCHEMAS", "read_table", "read_with_position", "table_path"]
