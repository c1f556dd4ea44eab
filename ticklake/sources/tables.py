"""Stored Parquet tables, read back with their stored schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hidden columns that identify a row by its place in storage.
ROW_FILE = "_row_file"
ROW_POS = "_row_pos"
ROW_IDENTITY = [ROW_FILE, ROW_POS]


def read_table(spark: SparkSession, path: str, with_identity: bool = False) -> DataFrame:
    """Read a Parquet table; optionally add the row-identity columns."""
    df = spark.read.parquet(path)
    return with_row_identity(df) if with_identity else df


def names_rows(df: DataFrame) -> bool:
    """Whether the rows of ``df`` are read from files that number them, or are numbered already."""
    if ROW_FILE in df.columns and ROW_POS in df.columns:
        return True
    try:
        fields = df.select("_metadata").schema[0].dataType.fieldNames()
    except AnalysisException:
        return False
    return "file_path" in fields and "row_index" in fields


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add ``_row_file`` and ``_row_pos``, which name each row's place in storage.

    For a Parquet scan they are a hash of the file path and the row's index in its
    file, so every recomputation of a partition yields the same values, even
    after a lost executor, and identical rows still differ.  Call it directly on
    a scan.  Of other inputs each partition counts as a file, which is repeatable
    over a fixed, unshuffled input.
    """
    if ROW_FILE in df.columns and ROW_POS in df.columns:
        return df
    if names_rows(df):
        return df.withColumns(
            {
                ROW_FILE: F.xxhash64(F.col("_metadata.file_path")),
                ROW_POS: F.col("_metadata.row_index"),
            }
        )
    return df.withColumns({ROW_FILE: F.spark_partition_id().cast("bigint"), ROW_POS: F.monotonically_increasing_id()})
