"""The final table in a layout that serves one instrument and one hour of the market alike."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.functions.keys import key_code
from ticklake.operators.ordinals import ORDINAL, add_key_ordinals
from ticklake.schema import KEY
from ticklake.sinks.parquet import write_new_parquet
from ticklake.sources.tables import ROW_FILE, ROW_POS, with_row_identity


def _values() -> dict:
    """What reads ask for, as expressions over the key: the instrument and the hour, yyyyMMddHH."""
    return {"instrument": key_code(KEY), "hour": F.substring(KEY, 7, 10)}


def _with_start(counts: DataFrame, order: str, n: str, *group: str) -> DataFrame:
    """``counts`` with ``start``, the sum of ``n`` over the rows of the group that come before."""
    before = Window.partitionBy(*group).orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("start", F.coalesce(F.sum(n).over(before), F.lit(0)))


def write_clustered(final: DataFrame, path: str, files: int = 64) -> None:
    """Write ``final``, a key-sorted Parquet table, again as ``files`` files of equal record counts.

    Records are cut by instrument into about sqrt(``files``) equal strips, and each strip by
    hour into equal files.  An instrument lies in the files of its strips, an hour in
    one or two files of each strip, and a value with many records in more by its share.

    A record's place among the instruments follows from its place in storage.  Its place
    within the strip is its number within strip and hour, after those of earlier hours;
    only counts per file, strip and hour are put in order.  Beside the records, a small table says
    how many records of each instrument and hour every file holds.
    """
    strips = isqrt(files)
    rows = with_row_identity(final)
    stored = rows.groupBy(ROW_FILE).agg(F.min(KEY).alias("_first"), F.count(F.lit(1)).alias("_n"))
    total = stored.agg(F.sum("_n")).first()[0] or 1
    offsets = _with_start(stored, "_first", "_n").select(ROW_FILE, F.col("start").alias("_offset"))

    strip = F.floor((F.col("_offset") + F.col(ROW_POS)) * strips / total).cast("int")
    cell = F.concat_ws("-", F.format_string("%09d", strip), _values()["hour"])
    placed = rows.join(offsets, ROW_FILE).withColumn("_cell", cell).drop("_offset")
    starts = _with_start(placed.groupBy("_cell").agg(F.count(F.lit(1)).alias("_n")), "_cell", "_n").select("_cell", "start")
    numbered = add_key_ordinals(placed, key="_cell", start=starts)
    dealt = numbered.withColumn("file", F.floor((F.col(ORDINAL) - 1) * files / total).cast("int")).select(*final.columns, "file")
    dealt.repartition(files, "file").sortWithinPartitions("file", KEY).write.partitionBy("file").parquet(f"{path}/records")

    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in _values().items()])
    keys = final.sparkSession.read.schema(dealt.schema).parquet(f"{path}/records").where(F.col(KEY).isNotNull()).select("file", F.explode(kinds).alias("_v"))
    held = keys.groupBy("_v.kind", "_v.value", "file").agg(F.count(F.lit(1)).alias("records"))
    write_new_parquet(held.sort("kind", "value"), f"{path}/values")


def files_by_value(spark: SparkSession, path: str) -> DataFrame:
    """Per instrument and per hour: how many records have it, and in how many files they lie."""
    held = spark.read.parquet(f"{path}/values").groupBy("kind", "value")
    return held.agg(F.sum("records").alias("records"), F.count(F.lit(1)).cast("int").alias("files"))


def read_clustered(spark: SparkSession, path: str, kind: str, value: str) -> DataFrame:
    """The records of one instrument or hour, read from the files that hold any of them."""
    held = spark.read.parquet(f"{path}/values").where((F.col("kind") == kind) & (F.col("value") == value))
    files = [r[0] for r in held.select("file").collect()]
    records = spark.read.parquet(f"{path}/records").where(F.col("file").isin(files))
    return records.where(_values()[kind] == value).drop("file")
