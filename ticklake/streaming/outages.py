"""Alarms for instruments that fall silent, raised while the feed runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake.operators.market import clock_text, with_seconds
from ticklake.schema import KEY
from ticklake.sinks.stores import PartTable
from ticklake.streaming.sinks import batch_name

_SILENCE = ["instrument", "day", "last_seen"]


class OutageAlarms:
    """Which instruments sent nothing for over ``longest`` seconds while others still did.

    Time is the feed's own, taken from the keys.  Each batch adds what it saw: the first
    and last second of every instrument within each slot of ``longest`` seconds, which
    no silence fits into, and the distinct seconds of the feed.  From these the alarms of the
    batch's days are worked out anew, and what differs from the alarms so far is logged:
    new ones, changed ones, and those that late rows disproved as withdrawn.  The result
    does not depend on the order of rows.  A batch's steps are written once, so
    a restart neither loses nor repeats an alarm.  One stream feeds a folder.
    """

    def __init__(self, spark: SparkSession, root: str, longest: int = 300):
        if longest < 1:
            raise ValueError("longest must be at least one second")
        self.longest = longest
        table = lambda name, columns: PartTable(spark, f"{root.rstrip('/')}/{name}", T.StructType.fromDDL(columns))
        self.seen = table("seen", "instrument string, day string, slot int, first int, last int")
        self.clock = table("clock", "day string, second int")
        self.log = table("log", "instrument string, day string, last_seen int, alarm_at int, feed_seconds int, withdrawn boolean, batch long")

    def sink(self, checkpoint: str) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function for snapshot rows."""

        def write(batch: DataFrame, batch_id: int) -> None:
            part = self.seen.part(batch_name(batch.sparkSession, checkpoint, batch_id))
            times = with_seconds(batch.select(KEY)).withColumn("slot", F.floor(F.col("second") / self.longest).cast("int"))
            slots = times.groupBy("instrument", "day", "slot")
            self.seen.add(part, lambda: slots.agg(F.min("second").alias("first"), F.max("second").alias("last")))
            self.clock.add(part, lambda: times.select("day", "second").distinct())
            self.log.add(part, lambda: self._changes(part))

        return write

    def _changes(self, part: str) -> DataFrame:
        """Log rows for what the days of ``part`` changed."""
        days = [r[0] for r in self.clock.read_part(part).select("day").distinct().collect()]
        value = F.struct("alarm_at", "feed_seconds")
        now = self._alarms(days).select(*_SILENCE, value.alias("now"))
        old = self._logged(before=part).where(F.col("day").isin(days)).select(*_SILENCE, value.alias("old"))
        changed = now.join(old, _SILENCE, "full_outer").where("not (now <=> old)")
        return changed.select(*_SILENCE, F.coalesce("now", "old").alias("_v"), F.col("now").isNull().alias("withdrawn")).select(
            *_SILENCE, "_v.*", "withdrawn", F.lit(int(part[:8])).cast("long").alias("batch")
        )

    def _alarms(self, days: Sequence[str]) -> DataFrame:
        """The alarms of ``days`` by all that was seen.

        Every second between two times of the feed knows both, at most 86,400 rows a day;
        a silence looks itself up at the last second that it may go on.
        """
        of_days = F.col("day").isin(list(days))
        slots = self.seen.read().where(of_days).groupBy("instrument", "day", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last_seen"))
        back = F.lead("first").over(Window.partitionBy("instrument", "day").orderBy("slot"))
        until = F.col("last_seen") + self.longest
        silences = slots.withColumn("back", back).where(F.col("back").isNull() | (F.col("back") > until)).select(*_SILENCE, until.alias("second"))

        feed = self.clock.read().where(of_days).distinct()
        steps = feed.withColumn("alarm_at", F.lead("second").over(Window.partitionBy("day").orderBy("second"))).where("alarm_at is not null")
        seconds = steps.select("day", "alarm_at", (F.col("alarm_at") - F.col("second")).alias("feed_seconds"), F.explode(F.expr("sequence(second, alarm_at - 1)")).alias("second"))
        return silences.join(seconds, ["day", "second"]).select(*_SILENCE, "alarm_at", "feed_seconds")

    def _logged(self, before: str | None = None) -> DataFrame:
        last = F.max(F.struct("batch", "alarm_at", "feed_seconds", "withdrawn")).alias("_v")
        return self.log.read(before).groupBy(*_SILENCE).agg(last).where("not _v.withdrawn").select(*_SILENCE, "_v.alarm_at", "_v.feed_seconds")

    def read(self) -> DataFrame:
        """The alarms that stand, with times as HHmmss."""
        return self._logged().select("instrument", "day", clock_text("last_seen").alias("last_seen"), clock_text("alarm_at").alias("alarm_at"), "feed_seconds")


def outage_alarm_stream(stream: DataFrame, alarms: OutageAlarms, checkpoint: str) -> StreamingQuery:
    """Keep ``alarms`` up to date with the snapshots of ``stream`` (available data, then stop)."""
    return (
        stream.writeStream.foreachBatch(alarms.sink(checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
