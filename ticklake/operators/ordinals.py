"""Numbering the rows that share a snapshot key, without skew.

A key may hold a large share of all rows (a feed whose clock froze), and a
window partitioned by key alone would send that key to one task.  So rows are
numbered within each key and input file, and each file's numbers start where
those of the files before it end.  A table sorted by key keeps nearly every key
in one file, and a very frequent key in several: only the few keys that cross
files need an offset.  Any other input is numbered as well, with more offsets.

Ordinals within a key are exactly 1..n.  Rows are ordered by their place in
storage, so a recomputed partition assigns the same ordinals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.keys import ORDINAL_WIDTH, suffix_key
from ticklake.schema import KEY
from ticklake.sinks.paths import scratch_root
from ticklake.sources.tables import ROW_FILE, ROW_IDENTITY, ROW_POS, names_rows, with_row_identity

ORDINAL = "ordinal"
# Largest number of offsets that is broadcast; beyond it the offsets are joined by a shuffle.
MAX_BROADCAST_OFFSETS = 200_000


def add_key_ordinals(
    df: DataFrame,
    key: str = KEY,
    ordinal: str = ORDINAL,
    nulls_group: bool = True,
    range_partition: bool = False,
    start: DataFrame | None = None,
) -> DataFrame:
    """Add ``ordinal`` (bigint): 1..n over the n rows of each key value.

    With ``nulls_group`` the null keys form one group and are numbered too;
    otherwise their ordinal is null.  With ``range_partition`` the single
    exchange is a range partitioning by (key, file), so the output partitions
    hold ascending key ranges.  ``start`` (columns ``key`` and ``start``, one row
    per non-null key) shifts a key's ordinals to start+1..start+n.

    ``df`` should come straight from a Parquet scan.  Other inputs, such as text files
    and stream batches, are fixed by a checkpoint first, and each of their
    partitions counts as a file.
    """
    scratch_root(df.sparkSession)
    data = with_row_identity(df if names_rows(df) else df.checkpoint())
    added = [c for c in ROW_IDENTITY if c not in df.columns]

    counts = data.groupBy(key, ROW_FILE).agg(F.count(F.lit(1)).alias("_n"))
    if not nulls_group:
        counts = counts.where(F.col(key).isNotNull())
    before = Window.partitionBy(key).orderBy(ROW_FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if start is not None:
        offsets = offsets.join(start.select(key, "start"), key, "left").withColumn(
            "_offset", F.col("_offset") + F.coalesce(F.col("start"), F.lit(0))
        )
    offsets = offsets.where("_offset > 0").select(F.col(key).alias("_key"), F.col(ROW_FILE).alias("_file"), "_offset").checkpoint()
    if offsets.count() <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)

    if range_partition:
        data = data.repartitionByRange(F.col(key).asc_nulls_first(), F.col(ROW_FILE))
    within = Window.partitionBy(key, ROW_FILE).orderBy(ROW_POS)
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col(ROW_FILE) == F.col("_file"))
    numbered = data.withColumn("_place", F.row_number().over(within)).join(offsets, same, "left")
    value = (F.col("_place") + F.coalesce(F.col("_offset"), F.lit(0))).cast("bigint")
    if not nulls_group:
        value = F.when(F.col(key).isNotNull(), value)
    return numbered.withColumn(ordinal, value).drop("_place", "_key", "_file", "_offset", *added)


def key_ordinals(df: DataFrame, key: str = KEY, **kwargs) -> DataFrame:
    """Each row's key and its ordinal within the key (null keys form one group)."""
    return add_key_ordinals(df.select(key), key=key, **kwargs).select(key, ORDINAL)


def unique_keys(
    df: DataFrame,
    key: str = KEY,
    width: int = ORDINAL_WIDTH,
    range_partition: bool = True,
    **kwargs,
) -> DataFrame:
    """Replace each key with key + ordinal, padded to at least ``width`` digits.

    Row count and column order are unchanged; null keys stay null.  A key of
    one row ends in ``00001``.  The output is partitioned in key ranges.
    """
    columns = df.columns
    numbered = add_key_ordinals(df, key=key, nulls_group=False, range_partition=range_partition, **kwargs)
    return numbered.withColumn(key, suffix_key(F.col(key), F.col(ORDINAL), width)).select(*columns)


# Ordinals are generated in chunks of this many, spread over tasks.
ORDINAL_CHUNK = 100_000


def expand_ordinals(counts: DataFrame, key: str, n: str, ordinal: str = ORDINAL) -> DataFrame:
    """One row (key, ordinal) for each ordinal 1..n of each (key, n) row.

    The ranges are first cut into chunks and spread by a hash exchange on
    (key, chunk start), so a key with a very large n is generated by many tasks.
    """
    step = F.lit(ORDINAL_CHUNK).cast("bigint")
    chunks = counts.select(
        key, n, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(n).cast("bigint"), step)).alias("_from")
    ).repartition(key, "_from")
    last = F.least(F.col("_from") + ORDINAL_CHUNK - 1, F.col(n).cast("bigint"))
    return chunks.select(key, F.explode(F.sequence(F.col("_from"), last)).alias(ordinal))
