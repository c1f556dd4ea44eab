"""Looking at each row together with the one before it, however many rows a group has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.sinks.parquet import write_new_parquet


def in_sequence(rows: DataFrame, group: Sequence[str], order: Sequence[str], path: str) -> DataFrame:
    """``rows`` with ``seq``, from 1 within each group, and ``before``, the ``order`` columns of the row before.

    ``order`` must tell the rows of a group apart.  The rows are written to the new
    table ``path`` in ranges of group and order, so that a group too large for one
    range lies in several.  Each range is numbered by itself; where a group goes on
    in the next one, its last row and count are carried over.  There are fewer such
    places than ranges.
    """
    sort = [*group, *order]
    ranged = rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("_part", F.spark_partition_id())
    write_new_parquet(ranged, path)
    stored = rows.sparkSession.read.parquet(path)

    within = Window.partitionBy("_part", *group).orderBy(*order)
    last = F.struct(*order)
    split = stored.groupBy(*group).agg(F.min("_part").alias("_from"), F.max("_part").alias("_to")).where("_from < _to").select(*group)
    ends = stored.join(F.broadcast(split), list(group)).groupBy("_part", *group).agg(F.count("*").alias("_n"), F.max(last).alias("_last"))
    parts = Window.partitionBy(*group).orderBy("_part")
    carried = ends.select(
        "_part", *group, F.sum("_n").over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"), F.lag("_last").over(parts).alias("_carried")
    )
    numbered = stored.withColumn("_place", F.row_number().over(within)).withColumn("_lag", F.lag(last).over(within))
    return (
        numbered.join(F.broadcast(carried), ["_part", *group], "left")
        .withColumn("seq", (F.col("_place") + F.coalesce("_offset", F.lit(0))).cast("bigint"))
        .withColumn("before", F.coalesce("_lag", "_carried"))
        .select(*rows.columns, "seq", "before")
    )
