import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticklake.operators.cells import kv_cells
from ticklake.schema import RECORD_COLUMNS, RECORD_SCHEMA
from ticklake.sinks.stores import CellTable, PartTable
from ticklake.sources.tables import names_rows
from ticklake.streaming.counts import drop_repeats_stream, running_key_counts, snapshot_stream
from ticklake.streaming.feeds import StreamCellUpsert, StreamKeyNumbering, number_keys_stream, run_over_files, upsert_cells_stream
from ticklake.streaming.sinks import LatestTotals

KEY = "CodeStruiDateTime"
DAY_SCHEMA = f"{KEY} string, trade_day string"


def _schema(spark, text):
    return spark.createDataFrame([], text).schema


def _records(spark, keys, price=1):
    row = dict.fromkeys(RECORD_COLUMNS)
    rows = [tuple({**row, KEY: k, "uiOpenPx": price}[c] for c in RECORD_COLUMNS) for k in keys]
    return spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1)


def test_running_key_counts_survive_restart(spark, scratch):
    spark.createDataFrame([("a", "d1"), ("a", "d1"), (None, "d1")], DAY_SCHEMA).write.parquet(f"{scratch}/in/1")
    out = LatestTotals(spark, f"{scratch}/counts", _schema(spark, f"{KEY} string, rows bigint"), [KEY])

    def run():
        running_key_counts(snapshot_stream(spark, f"{scratch}/in/*", _schema(spark, DAY_SCHEMA)), out, f"{scratch}/ckpt").awaitTermination()

    run()
    spark.createDataFrame([("a", "d2"), ("b", "d2"), (None, "d2")], DAY_SCHEMA).write.parquet(f"{scratch}/in/2")
    run()
    run()
    assert sorted((r[0] or "", r[1]) for r in out.read().collect()) == [("", 2), ("a", 3), ("b", 1)]


def test_a_file_with_an_old_date_is_read(spark, scratch):
    out = PartTable(spark, f"{scratch}/out", _schema(spark, DAY_SCHEMA))
    for name, age in (("1", 0), ("2", 10 * 86_400)):
        spark.createDataFrame([(name, "d")], DAY_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{name}")
        for file in os.listdir(f"{scratch}/in/{name}"):
            path = f"{scratch}/in/{name}/{file}"
            os.utime(path, (os.path.getmtime(path) - age,) * 2)
        stream = snapshot_stream(spark, f"{scratch}/in/*", _schema(spark, DAY_SCHEMA))
        drop_repeats_stream(stream, out, f"{scratch}/ckpt").awaitTermination()
    assert sorted(r[0] for r in out.read().collect()) == ["1", "2"]


def test_repeats_are_dropped_across_batches_and_nothing_else(spark, scratch, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/quote_snapshots.parquet")
    days = sorted(r[0] for r in rows.select("trade_day").distinct().collect())
    for day in days:
        rows.where(F.col("trade_day") == day).coalesce(1).write.parquet(f"{scratch}/in/{day}")
    rows.where(F.col("trade_day") == days[0]).coalesce(1).write.parquet(f"{scratch}/in/z-resent")
    out = PartTable(spark, f"{scratch}/out", rows.schema)
    drop_repeats_stream(snapshot_stream(spark, f"{scratch}/in/*", rows.schema, files_per_batch=1), out, f"{scratch}/ckpt").awaitTermination()
    assert Counter(map(tuple, out.read().collect())) == Counter(set(map(tuple, rows.collect())))


def test_two_streams_into_one_table_both_arrive(spark, scratch):
    out = PartTable(spark, f"{scratch}/out", _schema(spark, DAY_SCHEMA))
    for name in ("a", "b"):
        spark.createDataFrame([(name, "d")], DAY_SCHEMA).write.parquet(f"{scratch}/{name}/1")
        stream = snapshot_stream(spark, f"{scratch}/{name}/*", _schema(spark, DAY_SCHEMA))
        drop_repeats_stream(stream, out, f"{scratch}/ckpt-{name}").awaitTermination()
    assert sorted(r[0] for r in out.read().collect()) == ["a", "b"]


class Stopped(Exception):
    """Stands for a job that is stopped between two steps."""


@pytest.mark.parametrize("step", ["_count", "_number", None])
def test_numbering_goes_on_after_a_stop_at_any_step(spark, scratch, monkeypatch, step):
    for i, keys in enumerate([["K", "K", "L"], ["K", None, "L", "M"], ["K"]]):
        _records(spark, keys).write.parquet(f"{scratch}/in/{i}")
    numbering = StreamKeyNumbering(spark, f"{scratch}/numbered", f"{scratch}/ckpt")

    def run():
        stream = snapshot_stream(spark, f"{scratch}/in/*", RECORD_SCHEMA, files_per_batch=1)
        number_keys_stream(stream, numbering).awaitTermination()

    if step:
        whole, calls = getattr(StreamKeyNumbering, step), []

        def stops_once(self, *args):
            calls.append(1)
            if len(calls) == 3:
                raise Stopped
            return whole(self, *args)

        monkeypatch.setattr(StreamKeyNumbering, step, stops_once)
        with pytest.raises(Exception, match="Stopped"):
            run()
    run()
    run()
    got = sorted(r[0] or "" for r in numbering.rows().select(KEY).collect())
    assert got == ["", "K00001", "K00002", "K00003", "K00004", "L00001", "L00002", "M00001"]


def test_rows_of_stored_files_are_numbered_where_they_lie(spark, scratch):
    placed = []

    class Watched(StreamKeyNumbering):
        def __call__(self, batch, batch_id):
            placed.append(names_rows(batch))
            super().__call__(batch, batch_id)

    numbering = Watched(spark, f"{scratch}/numbered", f"{scratch}/ckpt")
    for i, keys in enumerate([["K", "K", None], ["L", "K"]]):
        _records(spark, keys).write.parquet(f"{scratch}/in/{i}")
        number_keys_stream(snapshot_stream(spark, f"{scratch}/in/*", RECORD_SCHEMA), numbering).awaitTermination()
    assert placed == [True, True]
    assert numbering.rows().columns == RECORD_COLUMNS
    assert sorted(r[0] or "" for r in numbering.rows().select(KEY).collect()) == ["", "K00001", "K00002", "K00003", "L00001"]


def test_cells_of_later_batches_replace_those_before(spark, scratch):
    table = CellTable(spark, f"{scratch}/kv")
    table.replace(kv_cells(_records(spark, ["old", "a"], price=0)))
    upsert = StreamCellUpsert(table, f"{scratch}/null-keys", f"{scratch}/ckpt")
    for price, keys in enumerate([["a", "b", None], ["b", "c"]], 1):
        _records(spark, keys, price).write.parquet(f"{scratch}/in/{price}")
        stream = snapshot_stream(spark, f"{scratch}/in/*", RECORD_SCHEMA, files_per_batch=1)
        upsert_cells_stream(stream, upsert).awaitTermination()
    want = {r["row_key"]: bytes(r["value"]) for k, p in (("old", 0), ("a", 1), ("b", 2), ("c", 2)) for r in kv_cells(_records(spark, [k], p)).collect()}
    assert {r["row_key"]: bytes(r["value"]) for r in table.read().collect()} == want
    assert upsert.quarantine.read().count() == 1


def test_a_pass_over_stored_files_reads_only_its_columns(spark, scratch):
    got, plans = [], []

    def sink(batch, batch_id):
        got.append(sorted(r[0] or "" for r in batch.select(KEY).collect()))
        plans.append(batch.where(F.col(KEY).isNull()).select(KEY)._jdf.queryExecution().toString())

    for folder, keys in (("a b", ["K", None]), ("c[1]%20", ["L", "M"]), ("empty", []), ("d", ["K"])):
        _records(spark, keys).write.parquet(f"{scratch}/in/{folder}")
        run_over_files(spark, f"{scratch}/in/*", sink, f"{scratch}/ckpt").awaitTermination()
    assert [keys for keys in got if keys] == [["", "K"], ["L", "M"], ["K"]]
    assert f"ReadSchema: struct<{KEY}:string>" in plans[0] and f"IsNull({KEY})" in plans[0]
