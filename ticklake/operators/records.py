"""Row transforms over whole record tables: parse, combine, order, preview."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.books import parse_book_text
from ticklake.schema import ARRAY_COLUMNS, KEY


def parse_arrays(df: DataFrame, columns: Sequence[str] = ARRAY_COLUMNS) -> DataFrame:
    """Replace the book text columns, in place, with arrays of longs.

    One projection over all columns, so Catalyst keeps it in the scan's
    code-generated stage.  Other columns and the column order are unchanged.
    """
    return df.withColumns({c: parse_book_text(c) for c in columns})


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Every row of every table, by column name, repeats kept."""
    if not tables:
        raise ValueError("nothing to combine")
    return reduce(lambda a, b: a.unionByName(b), tables)


def preview(df: DataFrame, n: int = 10, key: str | None = KEY) -> DataFrame:
    """The first ``n`` rows in key order (a top-k, not a full sort), or any ``n`` rows."""
    if key is None:
        return df.limit(n)
    return df.orderBy(F.col(key).asc_nulls_first()).limit(n)
