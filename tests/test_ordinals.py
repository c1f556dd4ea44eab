from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticklake.operators import ordinals
from ticklake.operators.ordinals import (
    add_key_ordinals,
    expand_ordinals,
    key_ordinals,
    unique_keys,
)


def _rows(spark):
    # One hot key holding most rows, identical copies, a null key and singletons.
    data = [("HOT", i % 3) for i in range(300)] + [("A", 1), ("A", 1), ("B", 2), (None, 5), (None, 5), ("C", 7)]
    return spark.createDataFrame(data, "k string, v int")


@pytest.mark.parametrize("files, most", [(1, 100), (5, 100), (5, 0)])
def test_ordinals_are_exactly_one_to_n(spark, scratch, monkeypatch, files, most):
    monkeypatch.setattr(ordinals, "MAX_BROADCAST_OFFSETS", most)
    _rows(spark).repartition(files).write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t")
    out = add_key_ordinals(df, key="k").collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r["k"], []).append(r["ordinal"])
    sizes = Counter(r[0] for r in df.select("k").collect())
    assert len(out) == df.count()
    for k, n in sizes.items():
        assert sorted(by_key[k]) == list(range(1, n + 1))


def test_nulls_not_numbered_when_not_a_group(spark):
    out = add_key_ordinals(_rows(spark), key="k", nulls_group=False).collect()
    assert all(r["ordinal"] is None for r in out if r["k"] is None)


def test_assignment_is_repeatable(spark, scratch):
    _rows(spark).repartition(3).write.parquet(f"{scratch}/t")
    first = add_key_ordinals(spark.read.parquet(f"{scratch}/t"), key="k")
    second = add_key_ordinals(spark.read.parquet(f"{scratch}/t"), key="k")
    a = sorted(map(tuple, first.collect()), key=repr)
    b = sorted(map(tuple, second.collect()), key=repr)
    assert a == b


def test_unique_keys_suffixes(spark):
    df = spark.createDataFrame([("K", 1), ("K", 1), ("K", 1), ("L", 2), (None, 3)], "k string, v int")
    out = sorted((r["k"], r["v"]) for r in unique_keys(df, key="k").collect() if r["k"])
    assert out == [("K00001", 1), ("K00002", 1), ("K00003", 1), ("L00001", 2)]
    assert unique_keys(df, key="k").where(F.col("k").isNull()).count() == 1
    assert unique_keys(df, key="k").columns == ["k", "v"]


def test_wide_ordinals_are_written_whole(spark):
    df = spark.range(100_001).select(F.lit("Z").alias("k"))
    keys = unique_keys(df, key="k").select("k")
    assert keys.where(F.col("k") == "Z100000").count() == 1
    assert keys.where(F.col("k") == "Z100001").count() == 1
    assert keys.distinct().count() == 100_001


def test_result_does_not_depend_on_input_partitioning(spark):
    df = _rows(spark)
    a = Counter(r[0] for r in unique_keys(df.repartition(1), key="k").select("k").collect())
    b = Counter(r[0] for r in unique_keys(df.repartition(7), key="k").select("k").collect())
    assert a == b


def test_key_ordinals_groups_nulls(spark):
    out = key_ordinals(_rows(spark), key="k").where(F.col("k").isNull()).collect()
    assert sorted(r["ordinal"] for r in out) == [1, 2]


@pytest.mark.parametrize("hot", ["K", None])
def test_one_key_from_text_files_is_spread_over_its_partitions(spark, scratch, hot):
    spark.createDataFrame([(hot, i) for i in range(800)], "k string, v int").repartition(8).write.csv(f"{scratch}/t")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.files.openCostInBytes", "128MB")
    try:
        rows = spark.read.schema("k string, v int").csv(f"{scratch}/t")
        out = add_key_ordinals(rows, key="k", start=spark.createDataFrame([("K", 5)], "k string, start long"), range_partition=True)
        parts = out.groupBy(F.spark_partition_id()).count().collect()
        first = 6 if hot else 1
        assert sorted(r["ordinal"] for r in out.collect()) == list(range(first, first + 800))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(parts) > 4 and max(r["count"] for r in parts) < 400


def test_expand_ordinals_spreads_large_counts(spark):
    counts = spark.createDataFrame([("a", 250_001), ("b", 2)], "k string, n long")
    out = expand_ordinals(counts, "k", "n", "i")
    assert out.count() == 250_003
    assert out.agg(F.max("i")).first()[0] == 250_001
