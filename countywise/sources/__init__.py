"""Readers of the input tables, raw daily files, and sinks for published results."""

from countywise.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
