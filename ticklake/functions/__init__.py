"""Column expressions used by the operators, all of built-in functions."""

from ticklake.functions.books import (
    book_text_has_fraction,
    book_text_is_padded,
    parse_book_text,
)
from ticklake.functions.keys import (
    key_code,
    key_day,
    pad_ordinal,
    suffix_key,
)
from ticklake.functions.payload import record_json, record_payload

__all__ = [
    "book_text_has_fraction",
    "book_text_is_padded",
    "key_code",
    "key_day",
    "pad_ordinal",
    "parse_book_text",
    "record_json",
    "record_payload",
    "suffix_key",
]
