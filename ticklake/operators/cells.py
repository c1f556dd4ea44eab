"""Records as key-value cells and payloads, and operations on stored cell tables.

A cell is ``(row_key, family, qualifier, value)`` with a binary value.  The
current layout stores each record as one JSON cell (family ``data``,
qualifier ``raw``); an older wide layout stored one text cell per field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.payload import parse_payload, payload_text, record_payload
from ticklake.schema import (
    ARRAY_COLUMNS,
    KEY,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    TEXT_COLUMNS,
)

FAMILY = "data"
RAW = "raw"
CELL_ID = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_ID + ["value"]
WIDE_TIME = "uiDateTime"
# Qualifiers of the wide layout, in cell order.
WIDE_QUALIFIERS = [WIDE_TIME] + RECORD_COLUMNS[1:]


class RepeatedRowKey(ValueError):
    """A batch addresses one cell more than once."""


def kv_cells(records: DataFrame, key: str = KEY, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """One JSON cell per record with a non-null key; the row key is the key itself.

    The JSON still contains the key.  Null-key records are left out (see
    :func:`ticklake.operators.quality.split_null_keys` for the quarantine).
    """
    return records.where(F.col(key).isNotNull()).select(
        F.col(key).alias("row_key"),
        F.lit(FAMILY).alias("family"),
        F.lit(RAW).alias("qualifier"),
        record_payload(columns).alias("value"),
    )


def repeated_cells(cells: DataFrame) -> DataFrame:
    """Cell coordinates addressed more than once, with their counts."""
    return cells.groupBy(*CELL_ID).agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > 1)


def require_unique_cells(cells: DataFrame) -> None:
    """Raise :class:`RepeatedRowKey` if any cell is addressed twice (one aggregate job)."""
    repeated = repeated_cells(cells).limit(5).collect()
    if repeated:
        sample = ", ".join(repr(r["row_key"]) for r in repeated)
        raise RepeatedRowKey(f"batch addresses a cell more than once, row keys such as {sample}")


def wide_text_rows(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Text feed rows in the older wide shape: row key (instrument code), uiDateTime, fields 2-41.

    Rows with a null key or a key shorter than 20 characters are skipped.
    """
    usable = raw.where(F.length(key) >= 20)
    return usable.select(
        F.substring(key, 1, 6).alias("row_key"),
        F.expr(f"substring(`{key}`, -14, 14)").alias(WIDE_TIME),
        *[F.col(c).cast("string").alias(c) for c in RECORD_COLUMNS[1:]],
    )


def latest_wide_rows(wide: DataFrame) -> DataFrame:
    """Per row key, the row that a sequence of overwrites leaves: greatest uiDateTime.

    Ties go by the remaining fields in record order, nulls lowest.  A max over
    a struct ordered that way is one partial + final aggregate, so a busy
    instrument is reduced map-side instead of gathered into one task.
    """
    order = [WIDE_TIME] + RECORD_COLUMNS[1:]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return wide.groupBy("row_key").agg(best).select("row_key", *[F.col(f"_best.{c}").alias(c) for c in order])


def wide_cells(wide: DataFrame) -> DataFrame:
    """One cell per field of each wide row; null text becomes an empty value."""
    cells = wide.unpivot("row_key", WIDE_QUALIFIERS, "qualifier", "_text")
    return cells.select(
        "row_key",
        F.lit(FAMILY).alias("family"),
        "qualifier",
        F.encode(F.coalesce(F.col("_text"), F.lit("")), "UTF-8").alias("value"),
    )


def pack_records(records: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """One column ``payload``: each record as compact UTF-8 JSON."""
    return records.select(record_payload(columns).alias("payload"))


def _fields_ok(doc: Column, columns: Sequence[str]) -> Column:
    """Whether every record field of object ``doc`` is null or of the record's JSON type, field by field."""

    def fits(field: Column) -> Column:
        name, kind = field["key"], F.schema_of_variant(field["value"])
        numbers = [c for c in columns if c not in TEXT_COLUMNS and c not in ARRAY_COLUMNS]
        wrong = (name.isin(*TEXT_COLUMNS) & (kind != "STRING")) | (name.isin(*ARRAY_COLUMNS) & ~kind.isin("ARRAY<BIGINT>", "ARRAY<VOID>"))
        return ~name.isin(*columns) | field["value"].isNull() | (kind == "VOID") | ~(wrong | (name.isin(*numbers) & (kind != "BIGINT")))

    return F.forall(F.map_entries(F.try_variant_get(doc, "$", "map<string, variant>")), fits)


def _wrong_type(columns: Sequence[str]) -> str:
    """A pattern that finds a record field of another type in the schema text of a flat JSON object."""
    kinds = {"STRING": [], "ARRAY<(?:BIGINT|VOID)>": [], "BIGINT": []}
    for name in columns:
        kinds["STRING" if name in TEXT_COLUMNS else "ARRAY<(?:BIGINT|VOID)>" if name in ARRAY_COLUMNS else "BIGINT"].append(name)
    wrong = "|".join(f"(?:{'|'.join(names)}): (?!(?:{kind}|VOID)[,>])" for kind, names in kinds.items() if names)
    return f"(?:^OBJECT<|, )(?:{wrong})"


def payload_problem(payload: str | Column, columns: Sequence[str] = RECORD_COLUMNS) -> Column:
    """``'not_json'``, ``'bad_type'`` or null for a record payload.

    Not JSON: the bytes are not UTF-8 text of one complete JSON object.  Bad type: a present
    field has the wrong JSON type (text for a number, number for text, a
    non-array for an array, or a non-integer element).  Absent and unknown
    fields are fine.  The text is parsed once into a variant,
    as the first of two array elements: text cut short or followed by more
    leaves no such array.  The types of all fields are then read off the object's
    schema at once; only objects that hold others, or names that need quotes, are
    looked at field by field.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), payload_text(payload), F.lit(",0]")))
    whole = (F.try_variant_get(pair, "$[1]", "int") == 0) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    doc = F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))
    schema = F.schema_of_variant(doc)
    is_object = F.coalesce(schema.startswith("OBJECT"), F.lit(False))
    flat = ~schema.rlike("`|.OBJECT<")
    ok = F.when(flat, ~schema.rlike(_wrong_type(columns))).otherwise(_fields_ok(doc, columns))
    return F.when(~is_object, F.lit("not_json")).when(~ok, F.lit("bad_type"))


def unpack_records(cells: DataFrame, payload: str = "value") -> DataFrame:
    """Typed records from well-formed payloads; absent fields null, unknown fields ignored.

    :func:`raw_cell_problems` lists the cells left out.
    """
    good = cells.where(payload_problem(payload).isNull())
    return good.select(parse_payload(payload).alias("_r")).select(
        *[F.col(f"_r.{f.name}").alias(f.name) for f in RECORD_SCHEMA.fields]
    )


def latest_cells(cells: DataFrame) -> DataFrame:
    """The current version of each cell: the greatest ``written_at`` per coordinate.

    A max over (written_at, value) is a partial + final aggregate, so a cell
    with many versions is reduced map-side.
    """
    best = F.max(F.struct("written_at", "value")).alias("_v")
    return cells.groupBy(*CELL_ID).agg(best).select(*CELL_ID, "_v.written_at", "_v.value")


def cell_summary(cells: DataFrame) -> DataFrame:
    """Per (family, qualifier): cells, row keys, extra versions, value bytes, first and last write."""
    per_cell = cells.groupBy(*CELL_ID).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum(F.length("value")).alias("_bytes"),
        F.min("written_at").alias("_first"),
        F.max("written_at").alias("_last"),
    )
    return per_cell.groupBy("family", "qualifier").agg(
        F.sum("_versions").cast("bigint").alias("cells"),
        F.count(F.lit(1)).cast("bigint").alias("row_keys"),
        F.sum(F.col("_versions") - 1).cast("bigint").alias("versions"),
        F.sum("_bytes").cast("bigint").alias("bytes"),
        F.min("_first").alias("first_written"),
        F.max("_last").alias("last_written"),
    )


def raw_cell_problems(cells: DataFrame) -> DataFrame:
    """Damaged record cells (every version): row_key, written_at, reason."""
    raw = cells.where(F.col("qualifier") == RAW)
    flagged = raw.select("row_key", "written_at", payload_problem("value").alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def cells_diff(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per row key in either table: added, removed, same (byte-equal value) or changed.

    ``stored`` and ``batch`` hold one value per row key.  A full outer join on
    row key (both sides shuffled once by row key).
    """
    s = stored.select("row_key", F.col("value").alias("_old"))
    b = batch.select("row_key", F.col("value").alias("_new"))
    joined = s.join(b, "row_key", "full_outer")
    status = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(F.col("_old") == F.col("_new"), "same")
        .otherwise("changed")
    )
    return joined.select("row_key", status.alias("status"))


def current_raw_values(cells: DataFrame) -> DataFrame:
    """The latest ``raw`` value per row key."""
    raw = cells.where(F.col("qualifier") == RAW)
    return raw.groupBy("row_key").agg(F.max(F.struct("written_at", "value")).alias("_v")).select(
        "row_key", "_v.value"
    )


def wide_cells_to_records(cells: DataFrame) -> DataFrame:
    """Text records from wide-layout cells: one row per row key, one column per qualifier.

    Takes the latest version per (row key, qualifier).  The pivot lists its
    values up front, so it is one aggregate with no extra pass to find them.
    """
    wide = cells.where(F.col("qualifier") != RAW)
    latest = wide.groupBy("row_key", "qualifier").agg(F.max(F.struct("written_at", "value")).alias("_v"))
    text = latest.select("row_key", "qualifier", F.make_valid_utf8(F.col("_v.value").cast("string")).alias("_t"))
    pivoted = text.groupBy("row_key").pivot("qualifier", WIDE_QUALIFIERS).agg(F.first("_t"))
    return pivoted.select("row_key", *WIDE_QUALIFIERS)
