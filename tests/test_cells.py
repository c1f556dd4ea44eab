import pytest
from pyspark.sql import functions as F

from ticklake.operators import cells
from ticklake.operators.records import parse_arrays
from ticklake.schema import RECORD_COLUMNS, RECORD_SCHEMA


def _records(spark):
    row = {c: 7 for c in RECORD_COLUMNS}
    row.update({c: [1, None, 3] for c in RECORD_COLUMNS if c.startswith("arr")})
    row["CodeStruiDateTime"] = "00000120250303093000"
    row["strInstrumentStatus"] = ' q"uote\\ '
    other = dict(row, CodeStruiDateTime=None, uiOpenPx=None, arrBidPrice=None)
    return spark.createDataFrame([tuple(row[c] for c in RECORD_COLUMNS), tuple(other[c] for c in RECORD_COLUMNS)], RECORD_SCHEMA)


def test_kv_cells_json_and_null_keys(spark):
    out = cells.kv_cells(_records(spark)).collect()
    assert len(out) == 1
    text = bytes(out[0]["value"]).decode("utf-8")
    assert text.startswith('{"CodeStruiDateTime":"00000120250303093000","uiPreClosePx":7')
    assert '"strInstrumentStatus":" q\\"uote\\\\ "' in text
    assert '"arrBidPrice":[1,null,3]' in text
    assert (out[0]["family"], out[0]["qualifier"]) == ("data", "raw")


def test_pack_unpack_round_trip(spark):
    records = _records(spark)
    packed = cells.pack_records(records)
    back = cells.unpack_records(packed, payload="payload")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, records.collect()))


def test_repeated_row_key_is_refused(spark):
    records = _records(spark)
    doubled = cells.kv_cells(records.unionByName(records))
    with pytest.raises(cells.RepeatedRowKey):
        cells.require_unique_cells(doubled)


def test_payload_problems(spark):
    # Made-up damaged payloads: cut short (once within a character), followed by more, number as text, text as number, bad array element.
    payloads = [
        ('{"CodeStruiDateTime":"A","uiOpenPx":1,"arrBidPrice":[1,null]}', None),
        ('{"CodeStruiDateTime":"A","uiOpen', "not_json"),
        ('[1,2]', "not_json"),
        ('{"uiOpenPx":1} xx', "not_json"),
        ('{"uiOpenPx":1}{"uiOpenPx":2}', "not_json"),
        ('{"uiOpenPx":1},{"uiOpenPx":2}', "not_json"),
        ('{"uiOpenPx":1}]', "not_json"),
        ('', "not_json"),
        ('{"strInstrumentStatus":"é'.encode()[:-1], "not_json"),
        (None, "not_json"),
        ('{"uiOpenPx":"1"}', "bad_type"),
        ('{"CodeStruiDateTime":5}', "bad_type"),
        ('{"arrBidPrice":[1.5]}', "bad_type"),
        ('{"arrBidPrice":"1 2"}', "bad_type"),
        ('{"somethingElse":"x","uiOpenPx":2}', None),
        # unknown fields that hold a record field's name at a lower level, or in quotes
        ('{"somethingElse":{"uiOpenPx":"x"},"uiOpenPx":2}', None),
        ('{"somethingElse":[{"uiOpenPx":"x"}],"uiOpenPx":"2"}', "bad_type"),
        ('{"a, uiOpenPx: STRING":1}', None),
        ('{"a b":1,"arrBidPrice":[{"b":1}]}', "bad_type"),
    ]
    df = spark.createDataFrame([(p.encode() if isinstance(p, str) else p, e) for p, e in payloads], "value binary, expected string")
    for r in df.select("expected", cells.payload_problem("value").alias("got")).collect():
        assert r["got"] == r["expected"]


def test_latest_cells_and_summary(spark):
    import datetime as dt

    t = [dt.datetime(2025, 1, 1, 0, 0, s) for s in range(3)]
    df = spark.createDataFrame(
        [("r", "data", "raw", t[0], b"a"), ("r", "data", "raw", t[2], b"bb"), ("s", "data", "raw", t[1], b"c")],
        "row_key string, family string, qualifier string, written_at timestamp_ntz, value binary",
    )
    latest = {r["row_key"]: bytes(r["value"]) for r in cells.latest_cells(df).collect()}
    assert latest == {"r": b"bb", "s": b"c"}
    s = cells.cell_summary(df).first()
    assert (s["cells"], s["row_keys"], s["versions"], s["bytes"]) == (3, 2, 1, 4)


def test_wide_cells_keep_latest_row(spark):
    text = spark.createDataFrame(
        [(f"000001{t}", *[str(i) for i in range(2, 42)]) for t in ["20250303093000", "20250303093005"]]
        + [("000001", *["x"] * 40)],
        ", ".join(f"`{c}` string" for c in RECORD_COLUMNS),
    )
    wide = cells.latest_wide_rows(cells.wide_text_rows(text))
    out = cells.wide_cells(wide)
    got = {r["qualifier"]: bytes(r["value"]).decode() for r in out.collect()}
    assert len(got) == 41 and got["uiDateTime"] == "20250303093005"


def test_book_levels(spark):
    from ticklake.operators.book import book_levels

    df = spark.createDataFrame(
        [("k", "1 2", "5", None, None, "", "", "")] ,
        "CodeStruiDateTime string, arrBidPrice string, arrBidOrderQty string, arrBidNumOrders string, "
        "arrOfferPrice string, arrOfferOrderQty string, arrOfferNumOrders string, arrOfferOrders string",
    ).withColumn("arrBidOrders", F.lit(None).cast("string"))
    parsed = parse_arrays(df)
    rows = sorted(tuple(r) for r in book_levels(parsed).collect())
    assert rows == [("k", "bid", 1, 1, 5, None), ("k", "bid", 2, 2, None, None)]
