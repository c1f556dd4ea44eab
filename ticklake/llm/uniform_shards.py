"""A uniform random shuffle of a table into shards of exact sizes.

The number of rows that each input partition sends to each shard is drawn first,
as the counts of a uniform permutation are distributed (a matrix with
hypergeometric rows).  Then rows are permuted within their partition, exchanged
by those counts, and permuted again within their shard.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.checkpoints import settled
from ticklake.llm.ranks import ranked

#: monotonically_increasing_id holds the partition above this bit and the row's place below it.
_PLACE_BITS = 33


def hypergeometric(rng: Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement are good.

    Takes every item with the same chance, then puts back the surplus or takes the
    shortage, which is again such a draw of about the square root of the size.
    """
    if not draws or not good:
        return 0
    if not bad:
        return draws
    if draws == 1:
        return int(rng.randrange(good + bad) < good)
    chance = draws / (good + bad)
    took, other = rng.binomialvariate(good, chance), rng.binomialvariate(bad, chance)
    surplus = took + other - draws
    if surplus > 0:
        return took - hypergeometric(rng, took, other, surplus)
    return took + hypergeometric(rng, good - took, bad - other, -surplus)


def communication_matrix(rows: list[int], sizes: list[int], rng: Random) -> list[list[int]]:
    """Rows that each partition sends to each shard, for partition counts ``rows`` and shard ``sizes``."""
    left, matrix = list(sizes), []
    for n in rows:
        sent, rest = [], sum(left)
        for k, room in enumerate(left):
            rest -= room
            sent.append(hypergeometric(rng, room, rest, n))
            n -= sent[-1]
            left[k] -= sent[-1]
        matrix.append(sent)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within the shard).

    Every assignment of rows to slots is equally likely, and row counts of shards
    differ by one at most.  Columns of ``df`` named ``shard`` or ``slot`` are
    replaced.  Nulls, repeated rows and empty tables need no care: each row gets
    its own slot.  A fixed ``seed`` repeats the result on the same stored files.
    """
    columns = [f"`{c.replace('`', '``')}`" for c in df.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*columns)
    mixed = df.select(row.alias("row")).sortWithinPartitions(F.rand(seed))
    placed = settled(mixed.select("row", F.monotonically_increasing_id().alias("at")))

    part: Column = F.shiftright("at", _PLACE_BITS)
    counts = {r["part"]: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    total = sum(counts.values())
    sizes = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = communication_matrix([counts[p] for p in sorted(counts)], sizes, Random(seed))
    ends = [(p, [sum(sent[: k + 1]) for k in range(shards)]) for p, sent in zip(sorted(counts), matrix)]
    bounds = df.sparkSession.createDataFrame(ends, "part long, ends array<long>")

    place = F.col("at").bitwiseAND((1 << _PLACE_BITS) - 1)
    sent = placed.join(F.broadcast(bounds), part == F.col("part")).select(
        "row", "at", F.size(F.filter("ends", lambda end: end <= place)).alias("shard")
    )
    return ranked(sent, ["shard"], ["at"], seed).select("row.*", "shard", F.col("rank").alias("slot"))
