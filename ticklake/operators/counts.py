"""Counts and reports over snapshot tables.  All are partial + final aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.schema import DAY, KEY, RECORD_COLUMNS, STATUS


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``, all rows counted."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def key_counts(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows per key value; null keys form one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_report(df: DataFrame, n: int = 20, key: str = KEY) -> DataFrame:
    """The ``n`` most repeated non-null keys: key, rows, rank (1 = most; ties by key)."""
    repeated = key_counts(df.where(F.col(key).isNotNull()), key).where(F.col("rows") > 1)
    top = repeated.orderBy(F.desc("rows"), F.asc(key)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(key))).cast("int")
    return top.withColumn("rank", rank)


def key_group_sizes(df: DataFrame, key: str = KEY) -> DataFrame:
    """How many non-null keys occur exactly n times, per n that occurs."""
    sizes = key_counts(df.where(F.col(key).isNotNull()), key)
    return sizes.groupBy(F.col("rows").alias("group_size")).agg(F.count(F.lit(1)).alias("keys"))


def status_counts(df: DataFrame) -> DataFrame:
    """Rows per (trade_day, status text as delivered)."""
    return df.groupBy(DAY, STATUS).agg(F.count(F.lit(1)).alias("rows"))


def daily_row_counts(snapshots: DataFrame, calendar: DataFrame, key: str = KEY) -> DataFrame:
    """Per calendar day: rows, distinct non-null keys, null keys and repeated rows.

    Repeated rows are rows minus distinct whole rows (nulls equal).  Counting
    distinct rows groups by all columns (one shuffle of the table, combined
    map-side); the per-day totals are then summed from those groups, so the
    table is shuffled once, not once per measure.
    """
    columns = RECORD_COLUMNS + [DAY]
    copies = snapshots.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = copies.groupBy(DAY).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_copies")).otherwise(0)).alias("null_keys"),
    )
    keys = snapshots.where(F.col(key).isNotNull()).groupBy(DAY).agg(F.count_distinct(key).alias("distinct_keys"))
    days = calendar.select(DAY, "listed")
    out = days.join(per_day, DAY, "left").join(keys, DAY, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        DAY,
        "listed",
        F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
        F.coalesce(F.col("distinct_keys"), zero).alias("distinct_keys"),
        F.coalesce(F.col("null_keys").cast("bigint"), zero).alias("null_keys"),
        F.coalesce((F.col("rows") - F.col("_distinct_rows")).cast("bigint"), zero).alias("repeated_rows"),
    )
