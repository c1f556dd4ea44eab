"""Writers: Parquet tables, the key-value cell table and the document collection."""

from ticklake.sinks.parquet import PathInUse, overwrite_parquet, write_new_parquet
from ticklake.sinks.stores import CellTable, DocumentCollection, VersionedTable

__all__ = [
    "CellTable",
    "DocumentCollection",
    "PathInUse",
    "VersionedTable",
    "overwrite_parquet",
    "write_new_parquet",
]
