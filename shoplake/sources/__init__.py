"""Readers and writers: table folders, change feeds, file streams and sinks."""

from shoplake.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
