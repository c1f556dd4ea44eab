from pyspark.sql import functions as F

from ticklake.functions.books import book_text_has_fraction, book_text_is_padded, parse_book_text

CASES = [
    ("1 2 3", [1, 2, 3]),
    (" 1 2 ", [1, 2]),
    ("1  2", [1, None, 2]),
    ("", [None]),
    ("   ", [None]),
    (None, None),
    ("1 x 3", [1, None, 3]),
    ("1.9 -2.9", [1, -2]),
    ("5.", [5]),
    ("+5 -3 007", [5, -3, 7]),
    ("9223372036854775807 9223372036854775808", [9223372036854775807, None]),
    ("1\t2", [None]),
    ("1e3", [None]),
    ("1.2.3", [None]),
    (".5", [None]),
    ("NaN", [None]),
    ("n/a 0x1F -", [None, None, None]),
    ("１２", [None]),
    ("　 1", [None, 1]),
    ("12300.50 3", [12300, 3]),
    ("5\n", [None]),
    ("1 5\n", [1, None]),
    ("7.5\n", [None]),
]


def test_parse_book_text_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r["i"]: r["a"] for r in df.select("i", parse_book_text("t").alias("a")).collect()}
    for i, (text, expected) in enumerate(CASES):
        assert got[i] == expected, text


def test_fraction_and_padding_flags(spark):
    rows = [(" 1 2", False, True), ("1.5 2", True, False), ("1 2.", True, False), ("1.2.3", False, False), ("3 ", False, True)]
    df = spark.createDataFrame(rows, "t string, frac boolean, pad boolean")
    out = df.select(
        "frac", "pad", book_text_has_fraction("t").alias("f"), book_text_is_padded("t").alias("p")
    ).collect()
    for r in out:
        assert r["f"] == r["frac"] and r["p"] == r["pad"]


def test_parse_stays_in_codegen(spark):
    df = spark.range(10).select(F.lit(" 1 2 ").alias("t")).select(parse_book_text("t").alias("a"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
