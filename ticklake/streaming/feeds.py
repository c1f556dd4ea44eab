"""Streaming ingest of daily feed files and stateful key numbering across batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.cells import kv_cells
from ticklake.operators.records import parse_arrays
from ticklake.schema import DAY, KEY, RAW_SCHEMA, RECORD_SCHEMA, conform
from ticklake.plans.numbered import NumberedTable
from ticklake.sinks.stores import CellTable, PartTable
from ticklake.sources.feeds import CSV_READ_OPTIONS
from ticklake.sources.tables import ROW_IDENTITY, names_rows, with_row_identity
from ticklake.streaming.sinks import NEVER, batch_name, rows_of_files, stored_file_stream

FEED_GLOB = "*/data.csv"


def feed_file_stream(spark: SparkSession, feed_root: str, schema: T.StructType = RAW_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    """Rows of feed files as they appear under ``<feed_root>/<day>/data.csv``.

    The file source remembers which files it has read in the query's
    checkpoint, so each file is read exactly once across restarts, also one
    that arrives with an old date.
    """
    reader = spark.readStream.options(**CSV_READ_OPTIONS).option("maxFileAge", NEVER).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.csv(f"{feed_root.rstrip('/')}/{FEED_GLOB}")
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/data\.csv(/[^/]*)?$", 1)
    return stream.withColumn(DAY, folder)


def ingest_feed_stream(
    spark: SparkSession, feed_root: str, staging_path: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Append the typed rows of newly arrived feed files to the staging table.

    Processes what has arrived and stops (``availableNow``); run it again as
    files arrive.  Progress lives in ``checkpoint``, so a restart neither loses
    nor repeats a file's rows.
    """
    rows = feed_file_stream(spark, feed_root, files_per_batch=files_per_batch)
    typed = conform(parse_arrays(rows), RECORD_SCHEMA, keep=[DAY])
    return (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(staging_path)
    )


class StreamKeyNumbering(NumberedTable):
    """Suffix keys batch by batch, continuing each key's numbering across batches and restarts."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: str):
        super().__init__(spark, root)
        self.checkpoint = checkpoint

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.add(batch, batch_name(batch.sparkSession, self.checkpoint, batch_id))


def number_keys_stream(stream: DataFrame, numbering: StreamKeyNumbering) -> StreamingQuery:
    """Run ``numbering`` over each micro-batch of typed records (available data, then stop).

    Rows of stored files keep their place in storage, so that a batch need not be copied to be numbered.
    """
    placed = ROW_IDENTITY if names_rows(stream) else []
    rows = with_row_identity(stream) if placed else stream
    return (
        rows.select(*RECORD_SCHEMA.fieldNames(), *placed)
        .writeStream.foreachBatch(numbering)
        .option("checkpointLocation", numbering.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


class StreamCellUpsert:
    """Put each batch's cells into a cell table; null-key records go to a quarantine.

    A batch appends its cells and rewrites nothing; replaying it changes nothing.
    """

    def __init__(self, table: CellTable, quarantine_root: str, checkpoint: str):
        self.table = table
        self.checkpoint = checkpoint
        self.quarantine = PartTable(table.spark, quarantine_root, RECORD_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch.sparkSession, self.checkpoint, batch_id)
        self.quarantine.add(self.quarantine.part(name), lambda: batch.where(F.col(KEY).isNull()))
        self.table.append(kv_cells(batch), name)


def upsert_cells_stream(stream: DataFrame, upsert: StreamCellUpsert) -> StreamingQuery:
    """Run ``upsert`` over each micro-batch of suffixed records (available data, then stop)."""
    return (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", upsert.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_over_files(spark: SparkSession, path: str, sink: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Run ``sink`` over each batch of typed records in Parquet files that arrived under ``path`` (available data, then stop).

    A sink that passes over its batch several times reads only the columns that a pass needs.
    """
    return (
        stored_file_stream(spark, path, RECORD_SCHEMA)
        .writeStream.foreachBatch(rows_of_files(sink, RECORD_SCHEMA))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
