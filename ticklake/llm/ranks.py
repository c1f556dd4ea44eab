"""Numbering the rows of each key without gathering a key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, keys: list[str], unique: list[str], seed: int = 0) -> DataFrame:
    """``df`` with ``rank``: a random order of the rows of each key, gapless from 0.

    Rows of a key are dealt into small groups by a hash of the ``unique`` columns;
    each group numbers its rows on its own and starts where the ones before it
    end.  ``df`` must give the same rows each time it is computed.
    """
    groups = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), F.lit("group"), *unique), F.lit(groups)))
    before = Window.partitionBy(*keys).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*keys, "_group").count().select(
        *keys, "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*keys, "_group").orderBy(F.xxhash64(F.lit(seed), *unique), *unique)
    return (
        dealt.withColumn("_place", F.row_number().over(within))
        .join(offsets, [*keys, "_group"])
        .withColumn("rank", (F.col("_offset") + F.col("_place") - 1).cast("long"))
        .drop("_group", "_offset", "_place")
    )
