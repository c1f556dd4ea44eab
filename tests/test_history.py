"""Books, book changes and session status over time, against plain Python over whole small tables."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticklake.operators import history, sequences
from ticklake.plans import history as jobs
from ticklake.plans.tables import typed_snapshots
from ticklake.schema import ARRAY_COLUMNS


def _low(value):
    """A sort key with null lowest, arrays element by element."""
    if isinstance(value, list):
        return (1, [(0, 0) if x is None else (1, x) for x in value])
    return (0, 0) if value is None else (1, value)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _dated(spark, folder):
    rows = [r.asDict() for r in typed_snapshots(spark, folder).collect()]
    return [(r["CodeStruiDateTime"], r) for r in rows if r["CodeStruiDateTime"] and re.fullmatch("[0-9]{20}", r["CodeStruiDateTime"])]


def test_books_at_times(spark, folder):
    rows, want = defaultdict(list), {}
    for key, r in _dated(spark, folder):
        rows[key[:6], key[6:14]].append((key[14:], r))
    for day in pq.read_table(f"{folder}/feed_calendar.parquet")["trade_day"].to_pylist():
        for (code, date), held in rows.items():
            for time in jobs.HALF_HOURS if date == day else []:
                past = [(t, *(_low(r[c]) for c in ["uiTotalVolumeTrade", *ARRAY_COLUMNS]), i) for i, (t, r) in enumerate(held) if t <= time]
                if past:
                    at, book = held[max(past)[-1]]
                    want[day, time, code] = (at, *(book[c] for c in ARRAY_COLUMNS))
    got = [tuple(r) for r in jobs.book_at_times(spark, folder).collect()]
    assert len(got) == len(want) and {r[:3]: r[3:] for r in got} == want
    assert len(want) > 50


def _book(prices, quantities):
    out = {}
    for p, q in zip(prices or [], quantities or []):
        if p is not None and q is not None:
            out.setdefault(p, q)
    return out


def test_book_changes_rebuild_every_book(spark, folder, monkeypatch):
    columns = ["uiTotalVolumeTrade", "arrBidPrice", "arrBidOrderQty", "arrOfferPrice", "arrOfferOrderQty"]
    snapshots = defaultdict(dict)
    for key, r in _dated(spark, folder):
        snapshots[key[:6], key[6:14]][repr((key[14:], *(r[c] for c in columns)))] = (key[14:], *(r[c] for c in columns))
    want, books = set(), {}
    for (code, day), held in snapshots.items():
        old = {"bid": {}, "offer": {}}
        for seq, s in enumerate(sorted(held.values(), key=lambda s: [_low(x) for x in s]), 1):
            new = {"bid": _book(s[2], s[3]), "offer": _book(s[4], s[5])}
            for side in new:
                for p in old[side].keys() | new[side].keys():
                    if old[side].get(p) != new[side].get(p):
                        want.add((code, day, seq, s[0], side, p, old[side].get(p), new[side].get(p)))
            old = new
            if seq <= 3:
                books[code, day] = new
    # many ranges cut the large groups, whose last rows must be carried over
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        changes = jobs.book_changes(spark, folder)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = [tuple(r) for r in changes.collect()]
    assert len(got) == len(want) and set(got) == want
    rebuilt = defaultdict(lambda: {"bid": {}, "offer": {}})
    for r in history.books_from_changes(changes, 3).collect():
        rebuilt[r.instrument, r.day][r.side][r.price] = r.qty
    assert rebuilt == {k: b for k, b in books.items() if b["bid"] or b["offer"]}


def test_one_large_group_is_numbered_across_ranges(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(5000).select(F.lit("g").alias("g"), (F.col("id") * 3).alias("x"), F.col("id").alias("other"))
        got = sequences.in_sequence(rows, ["g"], ["x"], f"{scratch}/t").collect()
        assert spark.read.parquet(f"{scratch}/t").select("_part").distinct().count() > 4
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.seq, r.x, r.before and r.before.x, r.other) for r in got)[1:] == [(i + 1, 3 * i, 3 * i - 3, i) for i in range(1, 5000)]
    assert min(got, key=lambda r: r.seq).before is None


def test_key_estimates_for_every_range_of_days(spark, folder):
    keys = defaultdict(set)
    table = pq.read_table(f"{folder}/quote_snapshots.parquet", columns=["CodeStruiDateTime", "trade_day"]).to_pylist()
    for r in table:
        keys[r["trade_day"]] |= {r["CodeStruiDateTime"]} - {None}
    got = {(r.first_day, r.last_day): r.distinct_keys for r in jobs.approx_keys_between_days(spark, folder).collect()}
    want = {(a, b): len(set().union(*(keys[d] for d in keys if a <= d <= b))) for a in keys for b in keys if a <= b}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
