"""Running counts, late-row flags and repeat dropping over the snapshot stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.quality import late_rows
from ticklake.schema import DAY, KEY
from ticklake.sinks.stores import PartTable
from ticklake.streaming.sinks import NEVER, LatestTotals, batch_name


def snapshot_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Snapshot rows of the Parquet files under ``path`` as a stream, however old a file is."""
    reader = spark.readStream.schema(schema).option("maxFileAge", NEVER)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(df: DataFrame, checkpoint: str, sink) -> StreamingQuery:
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def running_key_counts(stream: DataFrame, totals: LatestTotals, checkpoint: str) -> StreamingQuery:
    """Rows per key so far (null keys as one row), kept in ``totals``.

    The count is a streaming aggregate whose state lives in the checkpoint; each
    batch appends only the totals that it changed.
    """
    return _run(stream.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows")), checkpoint, totals.sink(checkpoint))


def running_day_counts(stream: DataFrame, totals: LatestTotals, checkpoint: str) -> StreamingQuery:
    """Rows and null-key rows per delivered day so far, kept in ``totals``."""
    counts = stream.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(KEY).isNull()).alias("null_keys"),
    )
    return _run(counts, checkpoint, totals.sink(checkpoint))


def late_row_stream(stream: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append late-delivered rows (key day differs from delivering day) to ``output``."""
    return (
        late_rows(stream).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )


def drop_repeats_stream(stream: DataFrame, parts: PartTable, checkpoint: str) -> StreamingQuery:
    """Add rows to ``parts``, leaving out whole-row repeats (nulls equal) of anything added before.

    A resent line comes in the file of the same delivering day, so a batch is
    compared with itself and with the stored rows of its days only.  Late rows and
    rows of a stopped clock are kept: no row is dropped for its time.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        part = parts.part(batch_name(batch.sparkSession, checkpoint, batch_id))

        def new_rows() -> DataFrame:
            days = [r[0] for r in batch.select(DAY).distinct().collect()]
            stored = parts.read(before=part).where(F.col(DAY).isin(days) | F.col(DAY).isNull())
            return batch.select(*parts.schema.fieldNames()).subtract(stored)

        parts.add(part, new_rows)

    return _run(stream, checkpoint, write)
