"""Joins in which no key gathers all its rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is hot beyond this many rows, if they are also over a thousandth of all.
HOT_ROWS = 1_000
#: Over so many places the rows of a hot key are dealt.
PLACES = 64


def hot_keys(counts: DataFrame, key: str, rows: str) -> list[int]:
    """The keys that hold over a thousandth of all rows, so at most a thousand; ``rows`` says how many each has."""
    total = counts.agg(F.sum(rows)).first()[0] or 0
    return [r[0] for r in counts.where(F.col(rows) > max(HOT_ROWS, total / 1000)).select(key).collect()]


def join_spread(rows: DataFrame, table: DataFrame, on: Sequence[str], hot: Sequence[int], spread: Column, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table`` by ``on``, the last of which may be one of the ``hot`` keys.

    Rows of a hot key go to places by their hash ``spread``, and the key's row in ``table`` to all of them.
    """
    if not hot:
        return rows.join(table, list(on), how)
    often = F.col(on[-1]).isin(list(hot))
    place = F.when(often, F.pmod(spread, F.lit(PLACES)).cast("int")).otherwise(0)
    places = F.when(often, F.sequence(F.lit(0), F.lit(PLACES - 1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("_place", place).join(table.withColumn("_place", F.explode(places)), [*on, "_place"], how).drop("_place")
