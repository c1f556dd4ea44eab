"""Jobs over a folder of stored tables that follow instruments through the day.

As in :mod:`ticklake.plans.tables`, a ``*_SQL`` constant states a job's result in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import approx, history, market, peers
from ticklake.plans.tables import CALENDAR, run_folder, snapshots, table, typed_snapshots
from ticklake.schema import DAY
from ticklake.sinks.parquet import write_new_parquet

HALF_HOURS = [f"{minute // 60:02d}{minute % 60:02d}00" for minute in range(9 * 60 + 30, 15 * 60 + 1, 30)]


def book_at_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every instrument's order book at each half hour of the session, to compare markets at one time."""
    days = table(spark, tables_dir, CALENDAR).select(F.col(DAY).alias("day"))
    return history.book_at_times(typed_snapshots(spark, tables_dir), days, HALF_HOURS)


STATUS_INTERVALS_SQL = """
WITH rows AS (
  SELECT substring(CodeStruiDateTime, 1, 6) AS instrument, substring(CodeStruiDateTime, 7, 8) AS day,
         substring(CodeStruiDateTime, 15, 6) AS time, upper(trim(strInstrumentStatus, ' ')) AS status, uiTotalVolumeTrade AS volume
  FROM quote_snapshots WHERE regexp_full_match(CodeStruiDateTime, '[0-9]{20}')),
seconds AS (
  SELECT instrument, day, time, status FROM (
    SELECT *, row_number() OVER (PARTITION BY instrument, day, time ORDER BY volume DESC NULLS LAST, status DESC) AS n
    FROM rows WHERE status <> '') WHERE n = 1),
steps AS (
  SELECT *, CASE WHEN status = lag(status) OVER (PARTITION BY instrument, day ORDER BY time) THEN 0 ELSE 1 END AS changed FROM seconds),
runs AS (SELECT *, sum(changed) OVER (PARTITION BY instrument, day ORDER BY time) AS run FROM steps)
SELECT instrument, day, min(time) AS start_time, max(time) AS end_time, min(status) AS status
FROM runs GROUP BY instrument, day, run
"""


def status_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each instrument was in which session status, such as a trading halt."""
    return history.status_intervals(snapshots(spark, tables_dir))


def book_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order books stored as changes from one snapshot to the next, from which any book can be rebuilt."""
    folder = run_folder(spark, "book-changes")
    write_new_parquet(history.book_changes(typed_snapshots(spark, tables_dir), f"{folder}/snapshots"), f"{folder}/changes")
    return spark.read.parquet(f"{folder}/changes")


def approx_keys_between_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many distinct keys each range of days delivered, answered from one small summary a day."""
    folder = run_folder(spark, "key-summaries")
    approx.add_key_summaries(snapshots(spark, tables_dir), folder)
    return approx.distinct_keys_between_days(spark.read.parquet(folder))


def price_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each instrument the ten others whose price moves most like its own, to find substitutes and hedges."""
    return peers.price_peers(market.minute_bars(snapshots(spark, tables_dir)))
