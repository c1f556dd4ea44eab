"""A bit set of fixed size that says which hashes cannot be in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def bit_set(df: DataFrame, value: str | Column) -> np.ndarray:
    """1 MB of bits with one set for each hash in ``value``, as uint64 words.

    The size does not depend on the table.  A full set only lets more rows pass
    on to the join that decides.
    """
    bit = F.pmod(value, F.lit(BITS))
    words = df.select(bit.alias("bit")).select(
        F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("one")
    )
    held = words.groupBy("word").agg(F.bit_or("one").alias("bits")).toPandas()
    out = np.zeros(BITS // 64, np.int64)
    out[held["word"].to_numpy(np.int64)] = held["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash (uint64) is certainly not in the set."""
    bit = hashes & np.uint64(BITS - 1)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def only_held(df: DataFrame, value: str | Column, table: DataFrame, held: str | Column, bits: int = 1 << 25) -> DataFrame:
    """Rows of ``df`` whose hash ``value`` may be among ``held`` of ``table``, so that few others are exchanged.

    The bits are sent to all tasks as a table of at most ``bits`` / 64 rows.
    """
    place = lambda c: F.pmod(c, F.lit(bits))
    one = "shiftleft(1L, cast(bit & 63 as int))"
    words = table.select(place(held).alias("bit")).groupBy(F.shiftright("bit", 6).alias("_word")).agg(F.expr(f"bit_or({one})").alias("_bits"))
    marked = df.withColumn("bit", place(value)).withColumn("_word", F.shiftright("bit", 6))
    return marked.join(F.broadcast(words), "_word").where(f"_bits & {one} <> 0").drop("_word", "_bits", "bit")
