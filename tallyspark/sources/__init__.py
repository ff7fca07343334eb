"""Readers for stored tables and spreadsheet workbooks."""

from tallyspark.sources.tables import read_table, read_stream

__all__ = ["read_table", "read_stream"]
