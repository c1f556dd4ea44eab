"""Instruments whose prices move alike, minute by minute."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Instruments compared with as many others at once.
BLOCK = 256
#: Returns whose variance is below this share of their mean square are taken as all equal.
_FLAT = 1e-12
#: Decimals of a correlation; what lies beyond depends on the order of summation.
_DECIMALS = 12


def minute_returns(bars: DataFrame) -> DataFrame:
    """(day, instrument, returns): log returns at each minute in which any instrument has a bar that day.

    A price holds until the instrument's next bar.  A return is NaN while the price
    or the one before it is unknown.
    """
    day = F.substring("minute", 1, 8).alias("day")
    grid = bars.groupBy(day).agg(F.array_sort(F.collect_set("minute")).alias("grid"))
    own = bars.groupBy(day, "instrument").agg(F.array_sort(F.collect_list(F.struct("minute", "close"))).alias("bars"))

    @F.pandas_udf("array<double>")
    def returns(grids: pd.Series, minutes: pd.Series, closes: pd.Series) -> pd.Series:
        return pd.Series([_returns(*row) for row in zip(grids, minutes, closes)])

    return own.join(grid, "day").select("day", "instrument", returns("grid", "bars.minute", "bars.close").alias("returns"))


def _returns(grid: np.ndarray, minutes: np.ndarray, closes: np.ndarray) -> np.ndarray:
    latest = np.searchsorted(minutes.astype(str), grid.astype(str), side="right")
    prices = np.concatenate([[np.nan], closes.astype(float)])[latest]
    return np.log(prices / np.concatenate([[np.nan], prices[:-1]]))


class _Side:
    """One block's instruments, in the order of their first day."""

    def __init__(self) -> None:
        self.places: dict[str, int] = {}

    def of_day(self, rows: list) -> tuple[np.ndarray, np.ndarray]:
        """Places and returns of the instruments of one day."""
        at = [self.places.setdefault(r.instrument, len(self.places)) for r in rows]
        return np.array(at, int), np.array([r.returns for r in rows])


def _sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Count and sums of x, y, x*x, y*y and x*y over the minutes that each row of x shares with each of y."""
    has_x, has_y = (~np.isnan(a) for a in (x, y))
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    has_x, has_y = has_x.astype(float), has_y.astype(float)
    return np.stack([has_x @ has_y.T, x @ has_y.T, has_x @ y.T, x * x @ has_y.T, has_x @ (y * y).T, x @ y.T])


def _correlations(sums: np.ndarray, least: int) -> np.ndarray:
    """Pearson's correlation of each pair, NaN where it has none or too few minutes."""
    n, x, y, xx, yy, xy = sums
    spread_x, spread_y = n * xx - x * x, n * yy - y * y
    known = (n >= least) & (spread_x > _FLAT * n * xx) & (spread_y > _FLAT * n * yy)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (n * xy - x * y) / (np.sqrt(spread_x) * np.sqrt(spread_y))
    return np.where(known, np.clip(r, -1, 1).round(_DECIMALS), np.nan)


def _best(own: _Side, others: _Side, r: np.ndarray, n: np.ndarray, peers: int) -> pd.DataFrame:
    """The ``peers`` most correlated others of each instrument within one pair of blocks."""
    codes = np.array(list(others.places), object)
    by_code = np.argsort(codes)
    order = by_code[np.argsort(-r[:, by_code], axis=1, kind="stable")[:, :peers]]
    row = np.repeat(np.arange(len(r)), order.shape[1])
    at = order.ravel()
    found = pd.DataFrame({
        "instrument": np.array(list(own.places), object)[row], "peer": codes[at],
        "minutes": n[row, at].astype("int64"), "correlation": r[row, at],
    })
    return found[found["correlation"].notna()]


def _compared(frames: Iterator[pd.DataFrame], peers: int, least: int) -> Iterator[pd.DataFrame]:
    """Best peers within each pair of blocks; rows arrive ordered by pair and day, and one day is held at a time."""
    rows = (row for frame in frames for row in frame.itertuples(index=False))
    for (low, high), pair in groupby(rows, attrgetter("low", "high")):
        left, right = _Side(), _Side()
        if low == high:
            right = left
        sums = np.zeros((6, 0, 0))
        for _, day in groupby(pair, attrgetter("day")):
            day = list(day)
            a, x = left.of_day([r for r in day if r.block == low])
            b, y = right.of_day([r for r in day if r.block == high])
            room = [(0, len(s.places) - held) for s, held in zip((left, right), sums.shape[1:])]
            sums = np.pad(sums, [(0, 0), *room])
            if len(a) and len(b):
                sums[:, a[:, None], b] += _sums(x, y)
        r, n = _correlations(sums, least), sums[0]
        if low == high:
            r = np.where(np.tri(len(r), k=-1, dtype=bool), r, r.T)  # the same value both ways
            np.fill_diagonal(r, np.nan)
        else:
            yield _best(right, left, r.T, n.T, peers)
        yield _best(left, right, r, n, peers)


def price_peers(bars: DataFrame, peers: int = 10, least_minutes: int = 30) -> DataFrame:
    """The ``peers`` instruments whose returns correlate most with each instrument's own.

    ``bars`` holds instrument, minute (yyyyMMddHHmm) and close, one row each.  Pairs
    with fewer than ``least_minutes`` common returns, or with returns that are all
    equal, are not compared.  Of equal correlations the lower code comes first.

    Instruments are dealt into blocks, and each pair of blocks is compared by matrix
    products, day by day.  A pair of blocks passes on only its best peers, so that what
    is ranked in the end grows with instruments times blocks, not with all pairs.
    """
    blocks = -(-bars.select("instrument").distinct().count() // BLOCK) or 1
    own, other = F.col("block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = (
        minute_returns(bars).withColumn("block", F.pmod(F.xxhash64("instrument"), F.lit(blocks)).cast("int"))
        .select("*", other)
        .select("day", "instrument", "returns", "block", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"))
    )
    ordered = dealt.repartition("low", "high").sortWithinPartitions("low", "high", "day")
    found = ordered.mapInPandas(
        partial(_compared, peers=peers, least=least_minutes), "instrument string, peer string, minutes bigint, correlation double"
    )
    best = Window.partitionBy("instrument").orderBy(F.desc("correlation"), "peer")
    return found.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= peers).drop("_rank")
