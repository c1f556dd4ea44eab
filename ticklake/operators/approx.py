"""Approximate statistics over keys: sketches instead of exact distinct counts and sorts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.schema import DAY, KEY
from ticklake.sources.tables import ROW_IDENTITY, with_row_identity

QUANTILES = [0.5, 0.9, 0.99, 0.999, 1.0]


def approx_distinct_keys(df: DataFrame, rsd: float = 0.01, key: str = KEY) -> DataFrame:
    """Per trade_day, a HyperLogLog++ estimate of distinct non-null keys (relative sd ``rsd``)."""
    return df.groupBy(DAY).agg(F.approx_count_distinct(key, rsd).cast("double").alias("distinct_keys"))


def approx_heavy_keys(
    df: DataFrame,
    share: float = 0.01,
    expected_hits: int = 400,
    seed: int = 7,
    key: str = KEY,
) -> DataFrame:
    """Non-null keys holding at least ``share`` of all rows, with their row counts.

    A Bernoulli sample sized so that a key with ``share`` of the rows is
    expected ``expected_hits`` times finds the candidates: keys seen at least a
    quarter of that.  A key with ``share`` is missed only with negligible
    probability, and the candidates number at most ``4 / share`` times the
    sample's spread, so they are broadcast.  The candidates' rows are then
    counted exactly in one pass, so ``est_rows`` is exact and no key below
    ``share`` is reported.
    """
    total = df.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], f"`{key}` string, est_rows double")
    fraction = min(1.0, expected_hits / (share * total))
    # A quarter of the hits a key with exactly ``share`` of the rows is expected to get.
    min_hits = max(1, math.floor(share * total * fraction / 4))
    keys = df.select(key).where(F.col(key).isNotNull())
    sampled = keys.sample(fraction=fraction, seed=seed) if fraction < 1.0 else keys
    candidates = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("_s"))
    candidates = candidates.where(F.col("_s") >= min_hits).select(key)
    exact = keys.join(F.broadcast(candidates), key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    heavy = exact.where(F.col("_n") >= F.lit(share * total))
    return heavy.select(key, F.col("_n").cast("double").alias("est_rows"))


def approx_group_size_quantiles(
    df: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 100_000, key: str = KEY
) -> DataFrame:
    """Quantiles of rows per non-null key: a percentile sketch over the per-key counts.

    ``accuracy`` bounds the rank error at 1/accuracy of the keys; the maximum
    (q = 1.0) is exact.
    """
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    qs = [q for q in quantiles]
    est = sizes.agg(
        F.percentile_approx("_n", qs, accuracy).alias("_est"),
        F.max("_n").alias("_max"),
    )
    rows = est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_est").alias("size"))).alias("_z"),
        "_max",
    )
    return rows.select(
        F.col("_z.q").alias("q"),
        F.when(F.col("_z.q") >= 1.0, F.col("_max")).otherwise(F.col("_z.size")).cast("double").alias("size"),
    )


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    The choice is a hash of the seed and the row's place in storage, so a fixed seed
    gives the same sample however the files are split over tasks.  Call it directly
    on a scan.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *ROW_IDENTITY), F.lit(1 << 40)) / (1 << 40)
    return with_row_identity(df).where(draw < fraction).select(df.columns)


#: Registers of a day's summary, as a power of two: a standard error of 0.8% in 16 kB.
SUMMARY_BITS = 14


def add_key_summaries(df: DataFrame, path: str, key: str = KEY) -> None:
    """Append one summary of the distinct keys of each day in ``df`` to the table ``path``.

    Summaries of other days stay untouched.  A day may be added in several goes or
    again, since merging summaries counts each key once.
    """
    summaries = df.groupBy(DAY).agg(F.hll_sketch_agg(key, F.lit(SUMMARY_BITS)).alias("keys"))
    summaries.coalesce(1).write.mode("append").parquet(path)


def distinct_keys_between_days(summaries: DataFrame) -> DataFrame:
    """Estimated distinct non-null keys for every pair of days, ends included.

    A range is that of one day less merged with the last day's summary, so all ranges
    cost one merge each.
    """
    number = F.row_number().over(Window.orderBy(DAY))
    days = summaries.groupBy(DAY).agg(F.hll_union_agg("keys").alias("keys")).withColumn("n", number).withColumn("days", F.count("*").over(Window.partitionBy()))
    starts = days.select(F.col(DAY).alias("first_day"), F.explode(F.sequence("n", F.col("days").cast("int"))).alias("n"))
    upto = Window.partitionBy("first_day").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    merged = starts.join(days, "n").withColumn("merged", F.hll_union_agg("keys").over(upto))
    return merged.select("first_day", F.col(DAY).alias("last_day"), F.hll_sketch_estimate("merged").cast("double").alias("distinct_keys"))
