"""Market statistics over delivered snapshots: book depth, spreads, bars and feed outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.books import parse_book_text
from ticklake.functions.keys import key_code, key_day
from ticklake.schema import DAY, KEY

# A key of a 6-digit instrument code and a time to the second.
FULL_KEY = r"^[0-9]{20}\z"


def book_depth_by_day(df: DataFrame) -> DataFrame:
    """Bid and offer quantity within the top N levels, per instrument, day and N.

    Quantities are summed per level first, which combines before the shuffle; the
    running sum then covers one row per level.  Rows without a full-length key form
    the null instrument.
    """
    bid, offer = (F.coalesce(parse_book_text(c), F.array().cast("array<bigint>")) for c in ("arrBidOrderQty", "arrOfferOrderQty"))
    level = df.select(
        F.when(F.length(KEY) >= 20, key_code(KEY)).alias("instrument"), DAY,
        F.posexplode_outer(F.arrays_zip(bid.alias("bid"), offer.alias("offer"))).alias("level", "q"),
    )
    total = lambda side: F.sum(F.coalesce(F.col(f"q.{side}"), F.lit(0)).cast("decimal(20,0)"))
    levels = level.groupBy("instrument", DAY, (F.coalesce("level", F.lit(0)) + 1).alias("levels")).agg(
        F.count(F.lit(1)).alias("_rows"), total("bid").alias("_bid"), total("offer").alias("_offer")
    )
    group = Window.partitionBy("instrument", DAY)
    upto = group.orderBy("levels").rowsBetween(Window.unboundedPreceding, 0)
    return levels.select(
        "instrument", DAY, F.col("levels").cast("int"),
        F.max("_rows").over(group).alias("snapshots"),  # every snapshot has a first level
        F.sum("_bid").over(upto).cast("decimal(38,0)").alias("bid_qty"),
        F.sum("_offer").over(upto).cast("decimal(38,0)").alias("offer_qty"),
    )


def spread_by_status(df: DataFrame) -> DataFrame:
    """Rows per day, session status and spread (best offer minus best bid), with the share at or below it."""
    best = lambda c: F.get(parse_book_text(c), F.lit(0)).cast("decimal(20,0)")
    spread = (best("arrOfferPrice") - best("arrBidPrice")).cast("decimal(20,0)")
    rows = df.select(DAY, "strInstrumentStatus", spread.alias("spread")).groupBy(DAY, "strInstrumentStatus", "spread")
    known = Window.partitionBy(DAY, "strInstrumentStatus", F.col("spread").isNull())
    upto = known.orderBy("spread").rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("snapshots").over(upto) / F.sum("snapshots").over(known)
    return rows.agg(F.count(F.lit(1)).alias("snapshots")).withColumn("share_up_to", F.when(F.col("spread").isNotNull(), share))


def frozen_clock_keys(df: DataFrame, least_rows: int = 30) -> DataFrame:
    """Keys held by at least ``least_rows`` rows, with the first and last day that delivered them.

    A key holds its snapshot's time to the second, so many rows under one key mean
    that the clock stood still.
    """
    rows = df.where(F.col(KEY).isNotNull()).groupBy(KEY)
    counted = rows.agg(F.count(F.lit(1)).alias("rows"), F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day"))
    return counted.where(F.col("rows") >= least_rows)


def minute_bars(df: DataFrame) -> DataFrame:
    """Open, high, low, close, traded volume and rows per instrument and minute.

    Only rows with a full key and a last price count.  The feed's volume is a daily
    running total, so a bar's volume is how much its greatest value so far rose.
    """
    px, volume = F.col("uiLastPx"), F.col("uiTotalVolumeTrade")
    traded = df.where(F.col(KEY).rlike(FULL_KEY) & (px > 0))
    order = F.struct(F.col(KEY), volume, px)
    bars = traded.groupBy(key_code(KEY).alias("instrument"), F.substring(KEY, 7, 12).alias("minute")).agg(
        F.min(order)["uiLastPx"].alias("open"), F.max(px).alias("high"), F.min(px).alias("low"),
        F.max(order)["uiLastPx"].alias("close"), F.max(volume).alias("_total"), F.count(F.lit(1)).alias("snapshots"),
    )
    day = Window.partitionBy("instrument", F.substring("minute", 1, 8)).orderBy("minute")
    so_far = lambda last: F.greatest(F.lit(0), F.max("_total").over(day.rowsBetween(Window.unboundedPreceding, last)))
    return bars.withColumn("volume", so_far(0) - so_far(-1)).select(
        "instrument", "minute", "open", "high", "low", "close", "volume", "snapshots"
    )


def with_seconds(df: DataFrame) -> DataFrame:
    """Rows whose key holds a code and a real time, with instrument, day and second of the day."""
    part = lambda at: F.substring(KEY, at, 2).cast("int")
    valid = F.col(KEY).rlike(FULL_KEY) & F.try_to_timestamp(F.substring(KEY, 7, 14), F.lit("yyyyMMddHHmmss")).isNotNull()
    second = part(15) * 3600 + part(17) * 60 + part(19)
    return df.where(valid).withColumns({"instrument": key_code(KEY), "day": key_day(KEY), "second": second})


def _steps(times: DataFrame, *keys: str) -> DataFrame:
    """Successive distinct times of each group, as (keys, start, end) in seconds of the day."""
    before = F.lag("second").over(Window.partitionBy(*keys).orderBy("second"))
    steps = times.select(*keys, "second").distinct().withColumn("start", before)
    return steps.where(F.col("start").isNotNull()).select(*keys, "start", F.col("second").alias("end"))


def clock_text(second: str) -> Column:
    """Seconds of the day as HHmmss."""
    s = F.col(second)
    return F.format_string("%02d%02d%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60)


def feed_gaps(df: DataFrame, longest: int = 300) -> DataFrame:
    """Where an instrument was silent for over ``longest`` seconds, and the feed's own longest silence then.

    A day has at most 86,400 distinct times, so the feed's steps fit one row per day.
    """
    times = with_seconds(df).select("instrument", "day", "second")
    gaps = _steps(times, "instrument", "day").where(F.col("end") - F.col("start") > longest)
    feed = _steps(times, "day").groupBy("day").agg(F.collect_list(F.struct("start", "end")).alias("steps"))
    within = F.filter("steps", lambda s: (s["start"] >= F.col("start")) & (s["end"] <= F.col("end")))
    return gaps.join(feed, "day").select(
        "instrument", "day", clock_text("start").alias("gap_start"), clock_text("end").alias("gap_end"),
        (F.col("end") - F.col("start")).alias("seconds"),
        F.array_max(F.transform(within, lambda s: s["end"] - s["start"])).alias("feed_seconds"),
    )


def price_after_imbalance(df: DataFrame, seconds: int = 60) -> DataFrame:
    """How often the price rises, falls or stays within ``seconds``, by how lopsided the best level is.

    The bucket is the bid's share of the quantity at the best prices, in tenths rounded
    down.  The later price is that of the instrument's first row on that day at
    least ``seconds`` later; of several in that second, the one with the least volume.
    Rows without a last price play no part.

    Rows are counted per second, bucket and price first, so a stopped clock leaves few.
    Each count then looks up its later price in one pass over the day, backwards.
    """
    best = lambda c: F.get(parse_book_text(c), F.lit(0)).cast("decimal(20,0)")
    priced = with_seconds(df.where("uiLastPx > 0")).select(
        "instrument", "day", "second", F.col("uiLastPx").alias("px"), F.col("uiTotalVolumeTrade").alias("volume"),
        best("arrBidOrderQty").alias("bid"), best("arrOfferOrderQty").alias("offer"),
    )
    prices = priced.groupBy("instrument", "day", "second").agg(F.min(F.struct("volume", "px"))["px"].alias("later"))
    judged = priced.where("bid >= 0 and offer >= 0 and bid + offer > 0").withColumn("bucket", F.expr("int(10 * bid div (bid + offer))"))
    asked = judged.groupBy("instrument", "day", "second", "bucket", "px").agg(F.count(F.lit(1)).alias("rows"))
    both = asked.withColumn("second", F.col("second") + seconds).unionByName(prices, allowMissingColumns=True)
    backwards = Window.partitionBy("instrument", "day").orderBy(F.desc("second"), F.col("later").isNull())
    later = F.last("later", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    known = both.withColumn("later", later).where("bucket is not null")
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))
    px, then = F.col("px"), F.col("later")
    return known.groupBy("bucket").agg(
        F.sum("rows").alias("snapshots"), rows(then > px).alias("rose"), rows(then < px).alias("fell"),
        rows(then == px).alias("same"), rows(then.isNull()).alias("unknown"),
    )
