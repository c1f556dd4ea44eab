import random
from math import floor, inf, isfinite, nan

import pytest
from pyspark.sql import functions as F

from ticklake.llm import topk_search as tk

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain_top(rows, k):
    whole = {i: [floor(1024 * x) for x in v] for i, v, _ in rows if i is not None and v is not None and all(x is not None and isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in whole if i % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)]
    return out


@pytest.mark.parametrize("sparse", [False, True])
def test_equals_brute_force(spark, monkeypatch, sparse):
    for name, n in {"SHARD_ROWS": 120, "QUERY_ROWS": 16, "_BLOCK_ROWS": 16, "_PROBED_AT_ONCE": 3}.items():
        monkeypatch.setattr(tk, name, n)
    rng = random.Random(3)
    value = lambda: 0.0 if sparse and rng.random() < 0.8 else round(rng.gauss(0, 0.3) * 64) / 64
    rows = [(i, [value() for _ in range(12)], "x") for i in range(400)]
    rows[30] = (30, rows[31][1], "x")  # equal vectors tie
    rows += [(500, None, "x"), (510, [0.5, None], "x"), (520, [nan], "x"), (530, [inf], "x"), (540, [], "x"), (550, [1.0, -1.0], "x"), (None, [1.0], "x")]
    got = tk.top_products(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0", k=7).collect()
    assert sorted(map(tuple, got)) == plain_top(rows, 7)


def test_fewer_rows_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(0, [1.0], ""), (1, [0.5], ""), (10, [-1.0], "")], SCHEMA)
    assert sorted(map(tuple, tk.top_products(df, "vec_id % 10 = 0").collect())) == [(0, 1, 1, 524288), (0, 2, 10, -1048576), (10, 1, 1, -524288), (10, 2, 0, -1048576)]
    assert tk.top_products(df.where(F.lit(False)), "vec_id % 10 = 0").count() == 0
