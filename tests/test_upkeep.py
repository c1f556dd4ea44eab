import json

import pytest

from ticklake.operators.cells import RepeatedRowKey, kv_cells
from ticklake.plans.upkeep import migrate_wide_cells, repair_cells
from ticklake.schema import KEY, RECORD_COLUMNS, RECORD_SCHEMA
from ticklake.sinks.stores import CELL_SCHEMA, CellTable


def _records(spark, path, *keys):
    rows = [tuple(k if c == KEY else 7 if c == "uiLastPx" else None for c in RECORD_COLUMNS) for k in keys]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def _table(spark, path, cells):
    table = CellTable(spark, path)
    table.replace(spark.createDataFrame([(k, "data", q, bytearray(v)) for (k, q), v in cells.items()], CELL_SCHEMA))
    return table


def _content(table):
    return {(r.row_key, r.qualifier): bytes(r.value) for r in table.read().collect()}


def test_damaged_cells_get_their_record_again(spark, scratch):
    final = _records(spark, f"{scratch}/final", "a1", "b1", "c1", "d1", None)
    good = {r.row_key: bytes(r.value) for r in kv_cells(final).collect()}
    # b1 was cut short and x1 is damaged without a record; made up for the test
    cells = {("a1", "raw"): b'{"uiLastPx":1}', ("b1", "raw"): b'{"uiLast', ("x1", "raw"): b"\xff", ("c1", "uiLastPx"): b"not json"}
    table = _table(spark, f"{scratch}/kv", cells)
    report = {(r.row_key, r.outcome, bytes(r.value)) for r in repair_cells(table, final, f"{scratch}/report").collect()}
    assert report == {("b1", "repaired", good["b1"]), ("x1", "no_record", b"\xff")}
    assert _content(table) == {**cells, ("b1", "raw"): good["b1"]}
    assert [r.outcome for r in repair_cells(table, final, f"{scratch}/again").collect()] == ["no_record"]


def test_repair_refuses_two_records_for_one_cell(spark, scratch):
    table = _table(spark, f"{scratch}/kv", {("b1", "raw"): b"{"})
    with pytest.raises(RepeatedRowKey):
        repair_cells(table, _records(spark, f"{scratch}/final", "b1", "b1"), f"{scratch}/report")
    assert _content(table) == {("b1", "raw"): b"{"}


def _wide_store(spark, path):
    time = b"20250221111237"
    return _table(spark, path, {
        ("000001", "uiDateTime"): time, ("000001", "uiLastPx"): b"+12", ("000001", "uiOpenPx"): b"1.5", ("000001", "strInstrumentStatus"): b" halt",
        ("000001", "arrBidPrice"): b"3 x 5", ("000001", "note"): b"kept",
        ("000002", "uiDateTime"): b"2025-02-21", ("000002", "uiLastPx"): b"9",
        **{(f"00000120250221111237{n}", "raw"): b"{}" for n in ("00001", "00002", "00004")},
    })


def _moved(content):
    return {k: json.loads(v) for (k, q), v in content.items() if k == "0000012025022111123700003"}


def test_wide_cells_become_one_record_with_a_free_key(spark, scratch):
    table = _wide_store(spark, f"{scratch}/kv")
    before = _content(table)
    new = migrate_wide_cells(table, f"{scratch}/unmoved").collect()
    after = _content(table)
    key = "0000012025022111123700003"
    assert [(r.row_key, r.qualifier) for r in new] == [(key, "raw")]
    assert _moved(after) == {key: {KEY: key, "uiLastPx": 12, "strInstrumentStatus": " halt", "arrBidPrice": [3, None, 5]}}
    left = {k: v for k, v in before.items() if k[0] != "000001" or k[1] == "note"}
    assert {k: v for k, v in after.items() if k[0] != key} == left
    assert [r.row_key for r in spark.read.parquet(f"{scratch}/unmoved").where("uiLastPx is not null").collect()] == ["000002"]
    assert migrate_wide_cells(table, f"{scratch}/unmoved-again").count() == 0 and _content(table) == after


@pytest.mark.parametrize("step", [0, 1])
def test_migration_goes_on_after_a_stop(spark, scratch, monkeypatch, step):
    table = _wide_store(spark, f"{scratch}/kv")
    append, calls = CellTable.append, []

    def stops(self, *args, **kwargs):
        if len(calls) == step:
            raise RuntimeError("stopped")
        calls.append(1)
        append(self, *args, **kwargs)

    monkeypatch.setattr(CellTable, "append", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        migrate_wide_cells(table, f"{scratch}/unmoved")
    assert ("000001", "uiLastPx") in _content(table)
    monkeypatch.setattr(CellTable, "append", append)
    migrate_wide_cells(CellTable(spark, f"{scratch}/kv"), f"{scratch}/unmoved")
    content = _content(table)
    assert len(_moved(content)) == 1 and ("000001", "uiLastPx") not in content and len(content) == 7
