"""Readers: daily feed CSV files, stored Parquet tables, key-value cell tables."""
from ticklake.sources.tables import read_table, with_row_identity

__all__ = [
    "read_table",
    "with_row_identity",
]
