"""Readers for the raw tables (saved API pages, lists, CSV exports) and the warehouse."""

from wattlake.sources.raw import RAW_TABLES, read_table

__all__ = ["RAW_TABLES", "read_table"]
