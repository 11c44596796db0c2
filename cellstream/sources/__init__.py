"""Typed readers for the tables and external systems the jobs consume."""

from cellstream.sources.schemas import SCHEMAS
from cellstream.sources.tables import read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
