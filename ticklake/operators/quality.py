"""Data-quality checks on delivered snapshots: quarantines, repeats, late rows, book text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions.books import book_text_has_fraction, book_text_is_padded, parse_book_text
from ticklake.functions.keys import key_day, pad_ordinal
from ticklake.functions.payload import record_json
from ticklake.schema import (
    ARRAY_COLUMNS,
    BID_COLUMNS,
    DAY,
    KEY,
    LONG_COLUMNS,
    OFFER_COLUMNS,
    RECORD_COLUMNS,
)


def split_null_keys(df: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """(rows with a null key, the other rows); together they are the input."""
    return df.where(F.col(key).isNull()), df.where(F.col(key).isNotNull())


def late_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows whose key's day (characters 7-14) differs from the delivering day.

    Only keys of at least 14 characters are considered.
    """
    day = key_day(key)
    return df.where((F.length(key) >= 14) & (day != F.col(DAY))).select(
        key, day.alias("key_day"), DAY
    )


def exact_repeats(df: DataFrame, columns: Sequence[str] | None = None, key: str = KEY) -> DataFrame:
    """Each whole row (nulls equal) that occurs more than once: key, trade_day, copies."""
    cols = list(columns or df.columns)
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1).select(key, DAY, "copies")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct whole row once (nulls equal); map-side combined before the shuffle."""
    return df.distinct()


def book_lengths(columns: Sequence[str]) -> list[Column]:
    """Number of pieces of each book text, the length of its parsed array; null for null text."""
    return [F.when(F.col(c).isNotNull(), F.size(F.split(F.trim(c), " "))) for c in columns]


def _side_mismatch(lengths: Sequence[Column]) -> Column:
    """Not all null, and not all of one length (a null length equals nothing)."""
    any_present = F.greatest(*[lv.isNotNull().cast("int") for lv in lengths]) == 1
    all_equal = F.coalesce(
        (lengths[0] == lengths[1]) & (lengths[1] == lengths[2]), F.lit(False)
    )
    return any_present & ~all_equal


def book_length_mismatch(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows whose parallel book texts (price, quantity, order count) hold lists that differ in length."""
    bid = book_lengths(BID_COLUMNS[:3])
    ask = book_lengths(OFFER_COLUMNS[:3])
    names = ["bid_px", "bid_qty", "bid_n", "ask_px", "ask_qty", "ask_n"]
    out = df.where(_side_mismatch(bid) | _side_mismatch(ask))
    return out.select(key, DAY, *[c.cast("int").alias(n) for c, n in zip(bid + ask, names)])


def array_token_issues(df: DataFrame, columns: Sequence[str] = ARRAY_COLUMNS) -> DataFrame:
    """Per trade_day and book column: texts, and texts that parse with loss.

    ``null_elements``: the parsed array holds a null; ``fractions``: a token's
    fraction was dropped; ``padded``: a leading or trailing space.  The eight
    columns are stacked into (column, text) rows so one aggregate covers all.
    """
    stacked = df.select(
        DAY,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in columns])
        ).alias("_c"),
    ).select(DAY, "_c.column", "_c.text")
    stacked = stacked.where(F.col("text").isNotNull())
    parsed = parse_book_text("text")
    flags = stacked.select(
        DAY,
        "column",
        F.exists(parsed, lambda x: x.isNull()).alias("_null"),
        book_text_has_fraction("text").alias("_frac"),
        book_text_is_padded("text").alias("_pad"),
    )
    return flags.groupBy(DAY, "column").agg(
        F.count(F.lit(1)).alias("texts"),
        F.count_if("_null").alias("null_elements"),
        F.count_if("_frac").alias("fractions"),
        F.count_if("_pad").alias("padded"),
    )


REJECT_REASONS = ["null_key", "key_shape", "null_fields", "bad_book", "late"]


def rejection_reasons(key: str = KEY, columns: Sequence[str] = ARRAY_COLUMNS) -> Column:
    """The reasons a raw feed row cannot be loaded, in a fixed order; empty when none."""
    checks = [
        ("null_key", F.col(key).isNull()),
        ("key_shape", ~F.coalesce(F.col(key).rlike(r"^[0-9]{20}\z"), F.lit(False))),
        ("null_fields", F.greatest(*[F.col(c).isNull().cast("int") for c in LONG_COLUMNS]) == 1),
        (
            "bad_book",
            F.greatest(
                *[F.coalesce(F.exists(parse_book_text(c), lambda x: x.isNull()), F.lit(False)).cast("int") for c in columns]
            )
            == 1,
        ),
        ("late", F.coalesce(key_day(key) != F.col(DAY), F.lit(False))),
    ]
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(reasons, lambda r: r.isNotNull())


def split_invalid_rows(df: DataFrame, path: str, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """(rejected rows as key, trade_day, reasons; accepted rows unchanged), kept under ``path``.

    The rows are checked and written once, in a folder for either kind.
    """
    flagged = df.withColumn("_reasons", rejection_reasons(key)).withColumn("accepted", F.size("_reasons") == 0)
    flagged.write.partitionBy("accepted").parquet(path)
    stored = df.sparkSession.read.schema(flagged.schema).parquet(path)
    rejected = stored.where(~F.col("accepted")).select(key, DAY, F.col("_reasons").alias("reasons"))
    return rejected, stored.where("accepted").select(df.columns)


# A collision k1 + ordinal(i) = k2 + ordinal(j) with k1 shorter needs i to have
# at least six digits, so k1 must hold at least this many rows.
COLLISION_MIN_ROWS = 100_000
# Ordinals are enumerated in chunks of this many, spread over tasks.
_CHUNK = 100_000


def suffix_collisions(df: DataFrame, key: str = KEY) -> DataFrame:
    """Suffixed keys produced by more than one original key.

    Suffixing key k held by n rows yields k + ordinal(1..n).  Two keys can only
    produce the same text when the shorter one, k1, is a prefix of the longer,
    k2 = k1 + x with x digits not starting with 0, and k1 holds at least 100000
    rows.  Such keys are few (at most rows / 100000); the
    rest is arithmetic on (key, count) rows: k2's ordinal j collides with
    i = int(x + ordinal(j)) when i <= n1.  Colliding ordinals are enumerated
    in chunks spread over tasks, so the work is proportional to the output.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    big = counts.where(F.col("_n") >= COLLISION_MIN_ROWS).select(
        F.col(key).alias("_k1"), F.col("_n").alias("_n1")
    )
    lengths = sorted(r[0] for r in big.select(F.length("_k1")).distinct().collect())
    schema = "suffixed_key string, sources bigint"
    if not lengths:
        return df.sparkSession.createDataFrame([], schema)
    longer = counts.select(
        F.col(key).alias("_k2"), F.col("_n").alias("_n2"), F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_l")
    ).where(F.length("_k2") > F.col("_l"))
    longer = longer.select(
        "_k2", "_n2",
        F.expr("substring(_k2, 1, _l)").alias("_k1"),
        F.expr("substring(_k2, _l + 1)").alias("_x"),
    ).where(F.col("_x").rlike(r"^[1-9][0-9]{0,12}\z"))
    pairs = longer.join(big, "_k1")
    # p = digits of k2's ordinal text: 5 for j < 100000, else the digits of j.
    digits = F.explode(F.sequence(F.lit(5), F.lit(18) - F.length("_x"))).alias("_p")
    spans = pairs.select("_k1", "_n1", "_k2", "_n2", "_x", digits)
    scale = F.pow(F.lit(10), F.col("_p")).cast("decimal(38,0)")
    base = F.col("_x").cast("decimal(38,0)") * scale
    lo = F.when(F.col("_p") == 5, F.lit(1)).otherwise(F.pow(F.lit(10), F.col("_p") - 1)).cast("decimal(38,0)")
    hi = F.least(scale - 1, F.col("_n2").cast("decimal(38,0)"), F.col("_n1").cast("decimal(38,0)") - base)
    spans = spans.select("_k1", "_k2", "_x", lo.cast("bigint").alias("_lo"), hi.cast("bigint").alias("_hi"))
    spans = spans.where(F.col("_hi") >= F.col("_lo"))
    chunks = spans.select(
        "_k1", "_k2", "_hi", F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.lit(_CHUNK).cast("bigint"))).alias("_from")
    ).repartition("_k2", "_from")
    hits = chunks.select(
        "_k1", "_k2",
        F.explode(F.sequence(F.col("_from"), F.least(F.col("_from") + _CHUNK - 1, F.col("_hi")))).alias("_j"),
    ).select("_k1", "_k2", F.concat(F.col("_k2"), pad_ordinal("_j")).alias("suffixed_key"))
    sources = hits.select("suffixed_key", F.col("_k1").alias("_src")).unionByName(
        hits.select("suffixed_key", F.col("_k2").alias("_src"))
    )
    return sources.groupBy("suffixed_key").agg(F.count_distinct("_src").alias("sources"))


def row_key_offset_audit(df: DataFrame, key: str = KEY, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Records whose key differs from characters 23-47 of their JSON text.

    An older loader cut the row key from the JSON by that fixed offset, which
    is right only for non-null 25-character keys needing no escapes.
    """
    cut = F.substring(record_json(columns), 23, 25)
    audited = df.select(key, cut.alias("cut_key"), F.length(key).cast("int").alias("length"))
    return audited.where(~F.col(key).eqNullSafe(F.col("cut_key")))
