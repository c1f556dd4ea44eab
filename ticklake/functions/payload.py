"""Records as compact JSON text and as UTF-8 payload bytes.

The JSON lists fields in schema order under their column names, leaves null
fields out and keeps null array elements as ``null`` -- exactly the text of
Spark's ``to_json`` over the record struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.schema import RECORD_COLUMNS, RECORD_SCHEMA


def record_json(columns: Sequence[str] = RECORD_COLUMNS) -> Column:
    """The record's JSON text."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def record_payload(columns: Sequence[str] = RECORD_COLUMNS) -> Column:
    """The record's JSON text as UTF-8 bytes."""
    return F.encode(record_json(columns), "UTF-8")


def payload_text(payload: str | Column) -> Column:
    """The payload as text; null where the bytes are not valid UTF-8."""
    text = (F.col(payload) if isinstance(payload, str) else payload).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_payload(payload: str | Column, schema: T.StructType = RECORD_SCHEMA) -> Column:
    """UTF-8 JSON payload to a record struct; null when the payload is malformed."""
    return F.from_json(payload_text(payload), schema, {"mode": "PERMISSIVE"})
