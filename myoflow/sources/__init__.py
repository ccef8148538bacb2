"""Readers with fixed schemas, and the Parquet readings store."""

from myoflow.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
