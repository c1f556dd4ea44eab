"""Parquet sinks: create a new table, or replace one that no plan reads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticklake.sinks.paths import under


class PathInUse(ValueError):
    """The target of an overwrite is read by the plan that would overwrite it."""


def write_new_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new Parquet path; fails, leaving the existing table intact, if it exists."""
    df.write.mode("errorifexists").parquet(path)


def reads_from(df: DataFrame, path: str) -> bool:
    """True when the plan of ``df`` reads any file at or under ``path``.

    Folders are compared, not every file, so a table of many files costs little.
    """
    files, name = df.inputFiles(), path.rstrip("/").rpartition("/")[2]
    places = {f.rpartition("/")[0] for f in files} | {f for f in files if f.endswith(f"/{name}")}
    return any(under(df.sparkSession, place, path) for place in places)


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    Refused when the plan reads ``path`` itself: Spark would delete the input
    before reading it and leave nothing.
    """
    if reads_from(df, path):
        raise PathInUse(f"refusing to overwrite {path}: the plan reads it")
    df.write.mode("overwrite").parquet(path)
