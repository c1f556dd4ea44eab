"""Parsing of book text: space-separated integers, one per level or order.

Positions matter (level i of the price list pairs with level i of the quantity
list), so runs of spaces are never merged: ``'1  2'`` is ``[1, null, 2]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token that is a whole number: optional sign, ASCII digits, optionally a dot
# and more digits; group 1 is the integral part, the fraction is dropped.
INTEGER_TOKEN = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# A token whose fraction would be dropped (a dot after at least one digit).
FRACTION_TOKEN = r"^[+-]?[0-9]+\.[0-9]*\z"
# Text of digits and spaces only, as nearly all book text is.
PLAIN_TEXT = r"^[0-9 ]*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_book_text(c: str | Column) -> Column:
    """Book text to ``array<bigint>``.

    Outer U+0020 spaces are trimmed, the text is split at every single space
    (empty pieces kept), and each piece becomes its integral value when it fits
    64 bits, else null.  Empty text gives ``[null]``; null stays null.  Plain
    text is cast as a whole; only other text needs a pattern for each piece.
    """
    pieces = F.split(F.trim(_col(c)), " ")
    return F.when(_col(c).rlike(PLAIN_TEXT), pieces.try_cast("array<bigint>")).otherwise(F.transform(pieces, lambda x: F.regexp_extract(x, INTEGER_TOKEN, 1).try_cast("bigint")))


def book_text_has_fraction(c: str | Column) -> Column:
    """True when a space-separated token of the trimmed text has a fraction that parsing drops."""
    tokens = F.split(F.trim(_col(c)), " ")
    return F.exists(tokens, lambda x: x.rlike(FRACTION_TOKEN))


def book_text_is_padded(c: str | Column) -> Column:
    """True when the text starts or ends with a space."""
    col = _col(c)
    return col.startswith(" ") | col.endswith(" ")
