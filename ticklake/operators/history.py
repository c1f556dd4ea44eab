"""What the feed says about times between and across snapshots: books, their changes, session status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.keys import key_code, key_day
from ticklake.operators.market import FULL_KEY
from ticklake.operators.sequences import in_sequence
from ticklake.schema import ARRAY_COLUMNS, KEY


def _dated(records: DataFrame) -> DataFrame:
    """Rows with a full key, with its instrument, day and time."""
    parts = {"instrument": key_code(KEY), "day": key_day(KEY), "time": F.substring(KEY, 15, 6)}
    return records.where(F.col(KEY).rlike(FULL_KEY)).withColumns(parts)


def book_at_times(records: DataFrame, days: DataFrame, times: Sequence[str]) -> DataFrame:
    """Every instrument's book as it stood at each of ``times`` (HHmmss) on each of ``days`` (column day).

    The latest snapshot of the day up to that time counts; of several in that second,
    the one with the greatest volume, then the greatest books.  An instrument
    without one so far has no row.

    Each snapshot is reduced into the first of ``times`` that it can serve, which
    leaves one row for each of them; a book then holds until the next such row.
    """
    asked = sorted(set(times))
    grid = F.array(*map(F.lit, asked))
    slot = F.size(F.filter(grid, lambda t: t < F.col("time")))
    rows = _dated(records).join(days.select("day").distinct(), "day", "left_semi").withColumn("slot", slot).where(F.col("slot") < len(asked))
    latest = rows.groupBy("instrument", "day", "slot").agg(F.max(F.struct("time", "uiTotalVolumeTrade", *ARRAY_COLUMNS)).alias("book"))
    until = F.lead("slot", 1, len(asked)).over(Window.partitionBy("instrument", "day").orderBy("slot")) - 1
    held = latest.withColumn("until", until).withColumn("at", F.explode(F.sequence("slot", "until")))
    return held.select("day", F.get(grid, F.col("at")).alias("time"), "instrument", F.col("book.time").alias("snapshot_time"), *(f"book.{c}" for c in ARRAY_COLUMNS))


def status_intervals(df: DataFrame) -> DataFrame:
    """From when to when each instrument was in which session status, by day.

    Status counts without outer spaces and in upper case; rows without one don't.  Of
    several in one second, the one with the greatest volume counts.  A day has at
    most 86,400 seconds, so an instrument's day fits one task after the first step.
    """
    status = F.upper(F.trim("strInstrumentStatus"))
    seconds = _dated(df).withColumn("status", status).where("status <> ''").groupBy("instrument", "day", "time").agg(
        F.max(F.struct("uiTotalVolumeTrade", "status"))["status"].alias("status")
    )
    order = Window.partitionBy("instrument", "day").orderBy("time")
    changed = (F.col("status") != F.lag("status", 1, "").over(order)).cast("int")
    runs = seconds.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order))
    return runs.groupBy("instrument", "day", "run").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.first("status").alias("status")
    ).drop("run")


_SIDES = {"bid": ("arrBidPrice", "arrBidOrderQty"), "offer": ("arrOfferPrice", "arrOfferOrderQty")}
_BOOK = [c for side in _SIDES.values() for c in side]


def _quantities(prices: Column, quantities: Column) -> Column:
    """A side's quantity by price; the first of equal prices counts, pairs with a null don't."""
    pairs = F.filter(
        F.transform(prices, lambda p, i: F.struct(p.alias("price"), F.get(quantities, i).alias("qty"))),
        lambda x: x["price"].isNotNull() & x["qty"].isNotNull(),
    )
    first = F.filter(pairs, lambda x, i: F.array_position(F.transform(pairs, lambda y: y["price"]), x["price"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<bigint, bigint>"))


def book_changes(records: DataFrame, path: str) -> DataFrame:
    """Books as changes of quantity per price: one row per snapshot, side and price that differs from before.

    Snapshots are numbered by ``seq`` within instrument and day, in the order of time,
    volume and books; equal ones are one.  Before the first, books are empty.  A
    quantity is null where the price is absent.  The ordered snapshots are kept in
    the new table ``path``.
    """
    order = ["time", "uiTotalVolumeTrade", *_BOOK]
    snapshots = _dated(records).select("instrument", "day", *order).distinct()
    rows = in_sequence(snapshots, ["instrument", "day"], order, path)
    sides = [
        F.struct(
            F.lit(side).alias("side"),
            _quantities(F.col(f"before.{price}"), F.col(f"before.{qty}")).alias("old"),
            _quantities(F.col(price), F.col(qty)).alias("new"),
        )
        for side, (price, qty) in _SIDES.items()
    ]
    books = rows.select("instrument", "day", "seq", "time", F.explode(F.array(*sides)).alias("book")).select("instrument", "day", "seq", "time", "book.*")
    prices = books.withColumn("price", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new"))))
    quantity = lambda book: F.try_element_at(book, F.col("price"))
    changes = prices.select("instrument", "day", "seq", "time", "side", "price", quantity("old").alias("old_qty"), quantity("new").alias("new_qty"))
    return changes.where("not (old_qty <=> new_qty)")


def books_from_changes(changes: DataFrame, seq: int | Column) -> DataFrame:
    """The books after snapshot ``seq`` of each instrument and day, one row per side and price."""
    last = F.max(F.struct("seq", "new_qty"))["new_qty"]
    upto = changes.where(F.col("seq") <= seq)
    return upto.groupBy("instrument", "day", "side", "price").agg(last.alias("qty")).where("qty is not null")
