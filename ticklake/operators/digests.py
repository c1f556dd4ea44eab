"""Comparing two cell tables by digests of key ranges, so that equal ranges are not read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.operators.cells import CELL_COLUMNS

#: Characters of the row key that name a range, from wide to narrow.
RANGES = [6, 14]
_DIGEST = ["cells", "mixed", "summed"]


def _added(*columns: str | Column) -> list[Column]:
    """Digests of disjoint ranges add up to that of their union."""
    cells, mixed, summed = columns
    return [F.sum(cells).alias("cells"), F.bit_xor(mixed).alias("mixed"), F.sum(summed).alias("summed")]


def range_digests(cells: DataFrame, ranges: Sequence[int] = RANGES) -> DataFrame:
    """One row per narrowest range that holds cells: range_key and a digest of its cells.

    Kept with the table, it stands for the cells in later comparisons.  Cells count
    with row key, family, qualifier and value.
    """
    mark = F.xxhash64(*CELL_COLUMNS, F.crc32("value"))
    rows = cells.select(F.substring("row_key", 1, ranges[-1]).alias("range_key"), mark.alias("mark"))
    return rows.groupBy("range_key").agg(*_added(F.lit(1), "mark", F.col("mark").cast("decimal(20,0)")))


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Ranges whose digests differ, with the number of cells on each side."""
    other = right.select("range_key", *(F.col(c).alias(f"_{c}") for c in _DIGEST))
    same = F.lit(True)
    for c in _DIGEST:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return left.join(other, "range_key", "full_outer").where(~same).select(
        "range_key", *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(n) for c, n in (("cells", "cells"), ("_cells", "copy_cells")))
    )


def differing_ranges(
    cells: DataFrame, copy: DataFrame, digests: DataFrame, copy_digests: DataFrame, ranges: Sequence[int] = RANGES
) -> DataFrame:
    """(level, range_key, cells, copy_cells) of every range in which two cell tables differ.

    Level 1 has the widest ranges, the last level single row keys.  Stored digests
    decide on all levels but the last; cells are read only where those differ.
    """
    found = []
    for level, width in enumerate(ranges, 1):
        wider = [d.groupBy(F.substring("range_key", 1, width).alias("range_key")).agg(*_added(*_DIGEST)) for d in (digests, copy_digests)]
        found.append(_differing(*wider).withColumn("level", F.lit(level)))
    narrowest = found[-1].select(F.col("range_key").alias("_range"))
    within = lambda table: table.join(narrowest, F.substring("row_key", 1, ranges[-1]) == F.col("_range"), "left_semi")
    single = [within(t).withColumn("mark", F.xxhash64(*CELL_COLUMNS, F.crc32("value"))).groupBy(F.col("row_key").alias("range_key")).agg(
        *_added(F.lit(1), "mark", F.col("mark").cast("decimal(20,0)"))) for t in (cells, copy)]
    found.append(_differing(*single).withColumn("level", F.lit(len(ranges) + 1)))
    union = found[0]
    for part in found[1:]:
        union = union.unionByName(part)
    return union.select("level", "range_key", "cells", "copy_cells")
