"""The snapshot record: column names, raw (CSV) and typed (Parquet) schemas.

A feed line holds 41 fields.  In the raw form the eight book columns are text
of space-separated integers; in the typed form they are arrays of longs.  Every
field is nullable, since a feed may leave any field empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

KEY = "CodeStruiDateTime"
STATUS = "strInstrumentStatus"
DAY = "trade_day"

# The 41 record columns in feed-file order.
RECORD_COLUMNS = [
    "CodeStruiDateTime",
    "uiPreClosePx",
    "uiOpenPx",
    "uiHighPx",
    "uiLowPx",
    "uiLastPx",
    "uiNumTrades",
    "strInstrumentStatus",
    "uiTotalVolumeTrade",
    "uiTotalValueTrade",
    "uiTotalBidQty",
    "uiTotalOfferQty",
    "uiWeightedAvgBidPx",
    "uiWeightedAvgOfferPx",
    "uiWithdrawBuyNumber",
    "uiWithdrawSellNumber",
    "uiWithdrawBuyAmount",
    "uiWithdrawBuyMoney",
    "uiWithdrawSellAmount",
    "uiWithdrawSellMoney",
    "uiTotalBidNumber",
    "uiTotalOfferNumber",
    "uiBidTradeMaxDuration",
    "uiOfferTradeMaxDuration",
    "uiNumBidOrders",
    "uiNumOfferOrders",
    "arrBidPrice",
    "arrBidOrderQty",
    "arrBidNumOrders",
    "arrBidOrders",
    "arrOfferPrice",
    "arrOfferOrderQty",
    "arrOfferNumOrders",
    "arrOfferOrders",
    "uiIOPV",
    "uiETFBuyNumber",
    "uiETFBuyAmount",
    "uiETFBuyMoney",
    "uiETFSellNumber",
    "uiETFSellAmount",
    "uiETFSellMoney",
]

# Book columns: price, quantity and order count per level, then the order
# queue at the best level; bid side first, then offer side.
BID_COLUMNS = ["arrBidPrice", "arrBidOrderQty", "arrBidNumOrders", "arrBidOrders"]
OFFER_COLUMNS = ["arrOfferPrice", "arrOfferOrderQty", "arrOfferNumOrders", "arrOfferOrders"]
ARRAY_COLUMNS = BID_COLUMNS + OFFER_COLUMNS

TEXT_COLUMNS = [KEY, STATUS]
LONG_COLUMNS = [c for c in RECORD_COLUMNS if c not in TEXT_COLUMNS and c not in ARRAY_COLUMNS]

LONG_ARRAY = T.ArrayType(T.LongType(), True)


def _field(name: str, typed: bool) -> T.StructField:
    if name in TEXT_COLUMNS:
        return T.StructField(name, T.StringType(), True)
    if name in ARRAY_COLUMNS:
        return T.StructField(name, LONG_ARRAY if typed else T.StringType(), True)
    return T.StructField(name, T.LongType(), True)


RAW_SCHEMA = T.StructType([_field(c, typed=False) for c in RECORD_COLUMNS])
RECORD_SCHEMA = T.StructType([_field(c, typed=True) for c in RECORD_COLUMNS])
ALL_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RECORD_COLUMNS])

# Integral types that widen to a long without loss.
_WIDENS_TO_LONG = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaMismatch(ValueError):
    """A table cannot be read as records without losing or inventing data."""


def _widens(source: T.DataType, target: T.DataType) -> bool:
    if isinstance(target, T.LongType):
        return isinstance(source, _WIDENS_TO_LONG)
    if isinstance(target, T.StringType):
        return isinstance(source, T.StringType)
    if isinstance(target, T.ArrayType):
        return isinstance(source, T.ArrayType) and _widens(source.elementType, target.elementType)
    return source == target


def conformance_errors(schema: T.StructType, target: T.StructType = RECORD_SCHEMA) -> list[str]:
    """Reasons why ``schema`` cannot be read as ``target``; empty when it can.

    Fields resolve by name, case-sensitively.  A missing field, or a type that
    does not widen losslessly (a double or text where a long is declared), is
    an error.  Extra fields are not.
    """
    have = {f.name: f.dataType for f in schema.fields}
    errors = []
    for field in target.fields:
        if field.name not in have:
            errors.append(f"missing column {field.name}")
        elif not _widens(have[field.name], field.dataType):
            errors.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"not readable as {field.dataType.simpleString()}"
            )
    return errors


def conform(df: DataFrame, target: T.StructType = RECORD_SCHEMA, keep: list[str] | None = None) -> DataFrame:
    """Return ``df`` as records of ``target``: its columns in order, extras dropped.

    Raises :class:`SchemaMismatch` on a missing column or a lossy type, before
    any data is read.  Values are unchanged; integral columns are widened.
    Columns named in ``keep`` follow the record columns unchanged.
    """
    errors = conformance_errors(df.schema, target)
    if errors:
        raise SchemaMismatch("; ".join(errors))
    columns = [df[f.name].cast(f.dataType).alias(f.name) for f in target.fields]
    return df.select(*columns, *[df[c] for c in keep or []])


def conforms_exactly(schema: T.StructType, target: T.StructType = RECORD_SCHEMA) -> bool:
    """True when the names, in order, and the types equal ``target``'s, nullability aside."""
    if [f.name for f in schema.fields] != [f.name for f in target.fields]:
        return False
    return all(_same_type(a.dataType, b.dataType) for a, b in zip(schema.fields, target.fields))


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return type(a) is type(b)
