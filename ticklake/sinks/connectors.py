"""Writing to any store that Spark has a connector for, such as HBase or MongoDB.

The caller names the connector's format and its options; both reach it unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ticklake.operators.cells import CELL_COLUMNS
from ticklake.schema import RECORD_COLUMNS


def write_cells(cells: DataFrame, fmt: str, options: Mapping[str, str]) -> None:
    """Replace a key-value store's content with ``cells`` (row_key, family, qualifier, value)."""
    cells.select(*CELL_COLUMNS).write.format(fmt).options(**options).mode("overwrite").save()


def write_documents(records: DataFrame, fmt: str, options: Mapping[str, str]) -> None:
    """Replace a document store's content with one document per record."""
    records.select(*RECORD_COLUMNS).write.format(fmt).options(**options).mode("overwrite").save()
