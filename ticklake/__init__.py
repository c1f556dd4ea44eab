"""Batch and streaming loading of exchange order-book snapshots on Spark.

Daily feed files (CSV, one per trading day) are read against a declared
schema, their book columns parsed into arrays of longs, combined into one
key-sorted Parquet table, given unique and repeatable row keys, checked, and
loaded into a key-value cell table and a document collection.  Every step is a
DataFrame transformation, so Catalyst plans it and it scales with the cluster.
"""

from ticklake.schema import (
    ARRAY_COLUMNS,
    KEY,
    LONG_COLUMNS,
    RAW_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    conform,
)

__all__ = [
    "ARRAY_COLUMNS",
    "KEY",
    "LONG_COLUMNS",
    "RAW_SCHEMA",
    "RECORD_COLUMNS",
    "RECORD_SCHEMA",
    "conform",
]
