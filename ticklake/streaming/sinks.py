"""Exactly-once micro-batch sinks.

``foreachBatch`` may replay a batch after a restart.  What a batch writes goes to a
folder named after the stream and the batch, and is written once: a replay finds it
and goes on with the next step.  A stream is known by the id that Spark keeps in its
checkpoint, so several streams may feed one table, and a stream that starts over
with a new checkpoint counts as another one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.sinks.stores import PartTable

#: The file source forgets files older than its newest by more than this; feed files may arrive at any age.
NEVER = "36500d"


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for one batch of the stream whose progress lies in ``checkpoint``."""
    metadata = spark.read.text(f"{checkpoint.rstrip('/')}/metadata", wholetext=True).first()[0]
    return f"{json.loads(metadata)['id']}-{batch_id}"


def stored_file_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet files under ``path`` as a stream of their names, each once, however old a file is.

    A file without rows is left out.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", NEVER)
    return reader.parquet(path).where("_metadata.row_index = 0").select(F.col("_metadata.file_path").alias("file"))


def rows_of_files(sink: Callable[[DataFrame, int], None], schema: T.StructType) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for a :func:`stored_file_stream`: ``sink`` gets the rows of the batch's files.

    Spark hands over a batch of rows with all their columns, and every pass over it reads them all again.
    A pass over the files reads only the columns and row groups that it needs.
    """

    def write(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        # Names come as URIs; the reader takes plain paths, in which it would expand patterns.
        paths = [re.sub(r"([\\*?{}\[\]])", r"\\\1", unquote(r[0])) for r in files.collect()]
        sink(spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema), batch_id)

    return write


class LatestTotals:
    """Running totals by key: each batch appends its changed totals.

    Reading takes the latest of each stream and adds those of several streams up.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]):
        self.keys = list(keys)
        self.columns = schema.fieldNames()
        written = [T.StructField("_stream", T.StringType()), T.StructField("_batch", T.LongType())]
        self.parts = PartTable(spark, root, T.StructType([*schema.fields, *written]))

    def sink(self, checkpoint: str) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function for an aggregate in update mode, whose rows carry new totals."""

        def write(batch: DataFrame, batch_id: int) -> None:
            name = batch_name(batch.sparkSession, checkpoint, batch_id)
            written = {"_stream": F.lit(name.rsplit("-", 1)[0]), "_batch": F.lit(batch_id).cast("long")}
            self.parts.add(self.parts.part(name), lambda: batch.withColumns(written))

        return write

    def read(self) -> DataFrame:
        values = [c for c in self.columns if c not in self.keys]
        latest = self.parts.read().groupBy(*self.keys, "_stream").agg(F.max(F.struct("_batch", *values)).alias("_last"))
        return latest.groupBy(*self.keys).agg(*[F.sum(f"_last.{c}").alias(c) for c in values]).select(*self.columns)
