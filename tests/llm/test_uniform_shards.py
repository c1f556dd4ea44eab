from collections import Counter
from random import Random

from pyspark.sql import functions as F

from ticklake.llm.uniform_shards import communication_matrix, hypergeometric, shuffle_into_shards


def test_hypergeometric_mean_spread_and_bounds():
    rng = Random(1)
    draws = [hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    mean = sum(draws) / len(draws)
    spread = sum((d - mean) ** 2 for d in draws) / len(draws)
    assert abs(mean - 6) < 0.05
    assert abs(spread - 20 * 0.3 * 0.7 * 80 / 99) < 0.12
    assert hypergeometric(rng, 10**12, 0, 5) == 5 and hypergeometric(rng, 0, 9, 5) == 0
    assert abs(hypergeometric(rng, 10**12, 10**12, 10**11) - 5 * 10**10) < 10**7


def test_matrix_sums_are_exact():
    rows, sizes = [5, 0, 17, 8], [10, 10, 9, 1]
    matrix = communication_matrix(rows, sizes, Random(3))
    assert [sum(r) for r in matrix] == rows
    assert [sum(c) for c in zip(*matrix)] == sizes


def test_every_row_gets_one_slot_and_counts_differ_by_one(spark):
    rows = [(i % 40, None if i % 7 else "x", "old") for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(5)
    got = shuffle_into_shards(df, 24)
    assert got.columns == ["doc_id", "text", "shard", "slot"]
    out = got.collect()
    assert Counter((r["doc_id"], r["text"]) for r in out) == Counter(r[:2] for r in rows)
    by = {}
    for r in out:
        by.setdefault(r["shard"], []).append(r["slot"])
    assert {len(s) for s in by.values()} == {20, 21} and len(by) == 24
    assert all(sorted(s) == list(range(len(s))) for s in by.values())


def test_order_is_uniform_over_shards_and_slots(spark):
    df = spark.range(8, numPartitions=3)
    places = Counter()
    for seed in range(40):
        for r in shuffle_into_shards(df, 2, seed).collect():
            places[r["id"], r["shard"]] += 1
    assert all(8 <= n <= 32 for n in places.values()) and len(places) == 16


def test_fewer_rows_than_shards_and_none(spark):
    assert shuffle_into_shards(spark.range(3), 24).count() == 3
    assert shuffle_into_shards(spark.range(3).where(F.lit(False)), 24).count() == 0
