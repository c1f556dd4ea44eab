"""Price peers against plain Python over small made-up bars and the stored tables."""

from collections import defaultdict
from math import log, sqrt
from random import Random

import pytest

from ticklake.operators import peers
from ticklake.plans import history, tables


def _plain(bars, most, least):
    """(instrument, peer) -> (minutes, correlation), pair by pair."""
    closes, days = defaultdict(dict), defaultdict(set)
    for code, minute, close in bars:
        closes[code][minute] = close
        days[minute[:8]].add(minute)
    returns = defaultdict(dict)
    for code, own in closes.items():
        for day in days.values():
            price = before = None
            for minute in sorted(day):
                price, before = own.get(minute, price), price
                if price and before:
                    returns[code][minute] = log(price / before)
    found = {}
    for code, own in returns.items():
        listed = []
        for peer, theirs in returns.items():
            x, y = zip(*[(own[m], theirs[m]) for m in own if m in theirs]) if set(own) & set(theirs) else ((), ())
            if peer != code and len(x) >= least and len(set(x)) > 1 and len(set(y)) > 1:
                a, b = ([v - sum(side) / len(side) for v in side] for side in (x, y))
                r = sum(p * q for p, q in zip(a, b)) / sqrt(sum(p * p for p in a) * sum(q * q for q in b))
                listed.append((-round(r, 9), peer, len(x)))
        found |= {(code, peer): (n, -r) for r, peer, n in sorted(listed)[:most]}
    return found


def _found(df):
    return {(r["instrument"], r["peer"]): (r["minutes"], pytest.approx(r["correlation"], abs=1e-8)) for r in df.collect()}


@pytest.mark.parametrize("block", [256, 4])
def test_peers_of_made_up_bars(spark, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK", block)
    rng, bars = Random(5), []
    for day in ("20250303", "20250304", "20250305"):
        for i in range(14):
            if day == "20250304" and i % 5 == 0:
                continue
            price = 1000
            for m in range(40):
                price += rng.choice([-7, 0, 3, 9])
                if i == 1:
                    price = 500  # never moves
                if rng.random() < (0.1 if i == 2 else 0.8):
                    bars.append((f"{i:06d}", f"{day}10{m:02d}", price))
    bars += [("900000", m, c) for code, m, c in bars if code == "000003"]  # moves exactly like another
    bars += [("900001", "202503031001", 10), ("900001", "202503061001", 12)]  # has too few minutes
    want = _plain(bars, 3, 30)
    got = _found(peers.price_peers(spark.createDataFrame(bars, "instrument string, minute string, close long"), 3))
    assert got == want
    assert got["000003", "900000"][1] == 1 and not any("000001" in pair for pair in got)


def test_returns_that_are_all_equal_are_not_compared(spark):
    bars = [("000001", f"2025030310{m:02d}", 3**m) for m in range(35)] + [("000002", f"2025030310{m:02d}", 50 + m * m) for m in range(35)]
    df = spark.createDataFrame(bars, "instrument string, minute string, close long")
    assert peers.price_peers(df).count() == 0
    assert peers.price_peers(df.where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_peers_of_stored_snapshots(spark, data_root, name):
    bars = tables.minute_bars(spark, f"{data_root}/{name}").select("instrument", "minute", "close").collect()
    assert _found(history.price_peers(spark, f"{data_root}/{name}")) == _plain([tuple(r) for r in bars], 10, 30)
