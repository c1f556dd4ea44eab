"""Key lookups on a final table written in key order.

Both are plain filters on the key column, so Parquet row-group statistics
prune the scan when the table is stored sorted by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.schema import KEY


def key_range(records: DataFrame, lo: str, hi: str, key: str = KEY) -> DataFrame:
    """Records with lo <= key < hi (binary string order), null keys excluded, in key order."""
    return records.where((F.col(key) >= F.lit(lo)) & (F.col(key) < F.lit(hi))).orderBy(key)


def instrument_history(records: DataFrame, code: str, key: str = KEY) -> DataFrame:
    """Records whose key starts with ``code`` (exact, case-sensitive), in key order."""
    return records.where(F.col(key).startswith(code)).orderBy(key)
