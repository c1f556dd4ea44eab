"""Snapshot key expressions.

A key is normally a 6-character instrument code followed by ``yyyyMMddHHmmss``.
Operators treat it as opaque text except where a job is about that layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the ordinal appended to make keys unique; wider ordinals are written in full.
ORDINAL_WIDTH = 5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_ordinal(n: str | Column, width: int = ORDINAL_WIDTH) -> Column:
    """Decimal text of ``n``, zero-padded to at least ``width`` digits (100000 stays whole)."""
    return F.format_string(f"%0{width}d", _col(n))


def suffix_key(key: str | Column, ordinal: str | Column, width: int = ORDINAL_WIDTH) -> Column:
    """Key followed by its padded ordinal; a null key stays null."""
    return F.concat(_col(key), pad_ordinal(ordinal, width))


def key_code(key: str | Column) -> Column:
    """The instrument code: the first 6 characters of the key."""
    return F.substring(_col(key), 1, 6)


def key_day(key: str | Column) -> Column:
    """The session day in the key, ``yyyyMMdd``: characters 7 to 14."""
    return F.substring(_col(key), 7, 8)
