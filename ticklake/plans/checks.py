"""Verification jobs for the load: each returns one row of counts and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.keys import pad_ordinal
from ticklake.functions.payload import parse_payload
from ticklake.operators.ordinals import expand_ordinals
from ticklake.schema import KEY, RECORD_COLUMNS


def suffix_roundtrip(staged: DataFrame, final: DataFrame, key: str = KEY) -> DataFrame:
    """rows_in, rows_out, null_keys_out, repeated_keys_out, restored_equal.

    ``restored_equal`` holds when, for every input key k with n rows, the
    output holds exactly k + ordinal(1..n), and the other 40 columns agree as
    a multiset.  Keys are checked with an aggregate and an outer join, values
    by one grouped sum over both tables (nulls equal); no table is collected.
    """
    others = [c for c in RECORD_COLUMNS if c != key]
    counts_in = staged.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    expected = (
        expand_ordinals(counts_in, key, "_n", "_i")
        .select(F.concat(F.col(key), pad_ordinal("_i")).alias("_k"))
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_e"))
    )
    produced = final.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_p"))
    key_diff = expected.join(produced, "_k", "full_outer").where(
        ~F.coalesce(F.col("_e") == F.col("_p"), F.lit(False))
    )
    left, right = staged.select(*others), final.select(*others)
    both = left.withColumn("_n", F.lit(1)).unionByName(right.withColumn("_n", F.lit(-1)))
    values_equal = both.groupBy(*others).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty()
    null_in = staged.where(F.col(key).isNull()).count()
    null_out = final.where(F.col(key).isNull()).count()
    restored = key_diff.isEmpty() and values_equal and null_in == null_out
    repeated = produced.where(F.col("_p") > 1).count()
    spark = staged.sparkSession
    return spark.createDataFrame(
        [(staged.count(), final.count(), null_out, repeated, restored)],
        "rows_in bigint, rows_out bigint, null_keys_out bigint, repeated_keys_out bigint, restored_equal boolean",
    )


def store_roundtrip(final: DataFrame, cells: DataFrame, key: str = KEY) -> DataFrame:
    """records, cells, missing, extra, different: the cells unpacked against the final table."""
    records = final.where(F.col(key).isNotNull())
    unpacked = cells.select("row_key", parse_payload("value").alias("_r"))
    record_struct = F.struct(*[F.col(c) for c in RECORD_COLUMNS])
    left = records.select(F.col(key).alias("row_key"), record_struct.alias("_f"))
    joined = left.join(unpacked, "row_key", "full_outer")
    stats = joined.agg(
        F.count_if(F.col("_r").isNull() & F.col("_f").isNotNull()).alias("missing"),
        F.count_if(F.col("_f").isNull() & F.col("_r").isNotNull()).alias("extra"),
        F.count_if(F.col("_f").isNotNull() & F.col("_r").isNotNull() & ~F.col("_f").eqNullSafe(F.col("_r"))).alias("different"),
    )
    n_records = records.count()
    n_cells = cells.count()
    return stats.select(
        F.lit(n_records).cast("bigint").alias("records"),
        F.lit(n_cells).cast("bigint").alias("cells"),
        F.col("missing").cast("bigint"),
        F.col("extra").cast("bigint"),
        F.col("different").cast("bigint"),
    )

