import random

from ticklake.schema import KEY
from ticklake.streaming.counts import running_key_counts, snapshot_stream
from ticklake.streaming.outages import OutageAlarms, outage_alarm_stream
from ticklake.streaming.sinks import LatestTotals


def _text(second):
    return f"{second // 3600:02d}{second // 60 % 60:02d}{second % 60:02d}"


def _expected(seen, longest):
    alarms = set()
    for day in {d for _, d, _ in seen}:
        feed = sorted({s for _, d, s in seen if d == day})
        for code in {c for c, d, _ in seen if d == day}:
            times = {s for c, d, s in seen if (c, d) == (code, day)}
            for last in times:
                later = [s for s in feed if s > last + longest]
                if later and not any(last < s <= last + longest for s in times):
                    alarms.add((code, day, _text(last), _text(later[0]), later[0] - max(s for s in feed if s < later[0])))
    return alarms


def test_alarms_stand_as_all_rows_so_far_say_whatever_their_order(spark, scratch):
    rng = random.Random(5)
    rows = [(f"{c:06d}", day, rng.randrange(34000, 38000)) for c in range(4) for day in ("20250303", "20250304") for _ in range(18)]
    rng.shuffle(rows)
    alarms = OutageAlarms(spark, f"{scratch}/alarms")
    seen = []
    for n in range(0, len(rows), 36):
        batch = rows[n:n + 36]
        keys = [(c + d + _text(s),) for c, d, s in batch] + [(None,), ("00000120250399093000",), ("123",), (batch[0][0] + batch[0][1] + _text(batch[0][2]),)]
        spark.createDataFrame(keys, f"{KEY} string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        # each run starts the stream anew from its checkpoint
        stream = snapshot_stream(spark, f"{scratch}/in", spark.read.parquet(f"{scratch}/in").schema)
        outage_alarm_stream(stream, alarms, f"{scratch}/checkpoint").awaitTermination()
        seen += batch
        got = [tuple(r) for r in alarms.read().collect()]
        assert len(got) == len(set(got)) and set(got) == _expected(seen, 300)
    log = alarms.log.read()
    assert log.where("withdrawn").count() > 0
    # a batch that is replayed after a stop changes nothing
    before = log.count()
    alarms.sink(f"{scratch}/checkpoint")(spark.read.parquet(f"{scratch}/in"), 0)
    assert alarms.log.read().count() == before


def test_totals_of_two_streams_add_up(spark, scratch):
    schema = spark.createDataFrame([], f"{KEY} string, rows long").schema
    totals = LatestTotals(spark, f"{scratch}/totals", schema, [KEY])
    for name, batches in (("a", [["x", "x", None], ["x"]]), ("b", [["x", "y", None]])):
        for keys in batches:
            spark.createDataFrame([(k,) for k in keys], f"{KEY} string").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
            stream = snapshot_stream(spark, f"{scratch}/{name}", spark.read.parquet(f"{scratch}/{name}").schema)
            running_key_counts(stream, totals, f"{scratch}/{name}-checkpoint").awaitTermination()
    assert {tuple(r) for r in totals.read().collect()} == {("x", 4), ("y", 1), (None, 2)}
