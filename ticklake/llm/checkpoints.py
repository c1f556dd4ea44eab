"""Cutting a plan's lineage in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticklake.sinks.paths import scratch_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs a re-read, not a
    recomputation that could number or split the rows differently.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint()
