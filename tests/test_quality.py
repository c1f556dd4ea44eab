from collections import Counter

from pyspark.sql import functions as F

from ticklake.functions.keys import pad_ordinal
from ticklake.operators import counts, quality
from ticklake.schema import RECORD_COLUMNS


def test_suffix_collisions_match_brute_force(spark):
    # "A" held by 100011 rows collides with "A1" and "A10" (made-up keys of different widths).
    rows = spark.range(100_011).select(F.lit("A").alias("k"))
    rows = rows.unionByName(spark.createDataFrame([("A1",), ("A1",), ("A10",), ("B",), (None,)], "k string"))
    df = rows.withColumnRenamed("k", "CodeStruiDateTime")
    got = {r["suffixed_key"]: r["sources"] for r in quality.suffix_collisions(df).collect()}
    n = Counter(r[0] for r in df.collect() if r[0] is not None)
    produced = {}
    for k, c in n.items():
        for i in range(1, c + 1):
            produced.setdefault(f"{k}{i:05d}", set()).add(k)
    expected = {s: len(ks) for s, ks in produced.items() if len(ks) > 1}
    assert got == expected
    assert got["A100001"] == 2


def _snap(spark, rows):
    cols = ", ".join(f"`{c}` string" if c in ("CodeStruiDateTime", "strInstrumentStatus") or c.startswith("arr") else f"`{c}` bigint" for c in RECORD_COLUMNS)
    full = []
    for key, day, overrides in rows:
        values = {c: 1 for c in RECORD_COLUMNS}
        values.update({c: "1 2" for c in RECORD_COLUMNS if c.startswith("arr")})
        values["CodeStruiDateTime"] = key
        values["strInstrumentStatus"] = "TRADE"
        values.update(overrides)
        full.append(tuple(values[c] for c in RECORD_COLUMNS) + (day,))
    return spark.createDataFrame(full, cols + ", trade_day string")


def test_invalid_row_reasons(spark, scratch):
    df = _snap(
        spark,
        [
            ("00000120250303093000", "20250303", {}),
            (None, "20250303", {}),
            ("00000120250303093000 ", "20250304", {"uiOpenPx": None}),
            ("00000120250303093000", "20250303", {"arrBidPrice": "1 x"}),
            ("00000120250303093000\n", "20250303", {}),
        ],
    )
    rejected, accepted = quality.split_invalid_rows(df, f"{scratch}/checked")
    reasons = sorted(tuple(r["reasons"]) for r in rejected.collect())
    assert reasons == [("bad_book",), ("key_shape",), ("key_shape", "null_fields", "late"), ("null_key", "key_shape")]
    assert accepted.collect() == df.limit(1).collect()


def test_book_length_mismatch_rules(spark):
    df = _snap(
        spark,
        [
            ("K1", "d", {}),
            ("K2", "d", {"arrBidPrice": "1 2 3"}),
            ("K3", "d", {"arrOfferPrice": None, "arrOfferOrderQty": None, "arrOfferNumOrders": None}),
            ("K4", "d", {"arrOfferNumOrders": None}),
        ],
    )
    got = {r["CodeStruiDateTime"]: r for r in quality.book_length_mismatch(df).collect()}
    assert set(got) == {"K2", "K4"}
    assert got["K2"]["bid_px"] == 3 and got["K4"]["ask_n"] is None


def test_late_rows_and_repeats(spark):
    df = _snap(
        spark,
        [
            ("00000120250303093000", "20250304", {}),
            ("00000120250303093000", "20250304", {}),
            ("00000120250304093000", "20250304", {}),
            ("short", "20250304", {}),
        ],
    )
    late = quality.late_rows(df).collect()
    assert [(r["key_day"], r["trade_day"]) for r in late] == [("20250303", "20250304")] * 2
    reps = quality.exact_repeats(df).collect()
    assert [(r["CodeStruiDateTime"], r["copies"]) for r in reps] == [("00000120250303093000", 2)]
    assert quality.distinct_rows(df).count() == 3


def test_duplicate_report_ties_and_rank(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",), (None,), (None,)], "CodeStruiDateTime string")
    out = [tuple(r) for r in counts.duplicate_report(df).collect()]
    assert out == [("a", 2, 1), ("b", 2, 2)]


def test_pad_ordinal_keeps_wide_numbers(spark):
    df = spark.createDataFrame([(1,), (99999,), (100000,)], "n long")
    assert [r[0] for r in df.select(pad_ordinal("n")).collect()] == ["00001", "99999", "100000"]
