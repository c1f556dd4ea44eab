"""Jobs over the stored tables, each against rows worked out from its inputs in plain Python."""

import glob
import json
import os
from collections import Counter

import pytest

from ticklake.functions.payload import record_json
from ticklake.operators import approx
from ticklake.plans import load, tables
from ticklake.schema import RECORD_COLUMNS
from ticklake.sinks.stores import VersionedTable

KEY = "CodeStruiDateTime"


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def staged_keys(spark, sf):
    return [r[0] for r in tables.staged_records(spark, sf).select(KEY).collect()]


@pytest.fixture(scope="module")
def final_keys(staged_keys):
    return {f"{k}{i:05d}" for k, n in Counter(staged_keys).items() if k is not None for i in range(1, n + 1)}


@pytest.fixture(scope="module")
def stored(spark, sf):
    """The latest stored value of each cell."""
    latest = {}
    for r in tables.table(spark, sf, "store_cells").collect():
        cell = (r["row_key"], r["family"], r["qualifier"])
        latest[cell] = max(latest.get(cell, (r["written_at"], b"")), (r["written_at"], bytes(r["value"])))
    return {cell: value for cell, (_, value) in latest.items()}


def _cells(df):
    return {(r["row_key"], r["family"], r["qualifier"]): bytes(r["value"]) for r in df.collect()}


def _loaded(cells, final_keys):
    """The loaded record cells: one for each final key, holding that key."""
    new = {c: v for c, v in cells.items() if c[0] in final_keys and c[2] == "raw"}
    assert {c[0] for c in new} == final_keys
    assert all(json.loads(v)[KEY] == c[0] for c, v in new.items())
    return new


def test_kv_replace_holds_only_the_new_cells(spark, sf, final_keys):
    cells = _cells(tables.kv_replace(spark, sf))
    assert cells == _loaded(cells, final_keys)


def test_kv_upsert_keeps_the_other_cells(spark, sf, final_keys, stored):
    cells = _cells(tables.kv_upsert(spark, sf))
    new = _loaded(cells, final_keys)
    assert cells == stored | new


def test_store_diff_tells_new_old_and_changed_keys(spark, sf, final_keys, stored):
    got = {r["row_key"]: r["status"] for r in tables.store_diff(spark, sf).collect()}
    old = {c[0] for c in stored if c[2] == "raw"}
    assert {k for k, s in got.items() if s == "added"} == final_keys - old
    assert {k for k, s in got.items() if s == "removed"} == old - final_keys
    assert {k for k, s in got.items() if s in ("same", "changed")} == old & final_keys


def test_offset_audit_finds_keys_that_are_not_25_characters(spark, sf, staged_keys, final_keys):
    got = Counter(r[KEY] for r in tables.row_key_offset_audit(spark, sf).collect())
    assert got == Counter([k for k in final_keys if len(k) != 25] + [k for k in staged_keys if k is None])


def test_document_upsert_merges_by_key_and_sets_null_keys_aside(spark, sf, scratch):
    days = ["20250303", "20250304", "20250305"]
    keys = [[r[0] for r in tables.typed_snapshots(spark, sf, d).select(KEY).collect()] for d in days]

    def numbered(*parts):
        return {f"{k}{i:05d}" for k, n in Counter(sum(parts, [])).items() if k is not None for i in range(1, n + 1)}

    merged = [r[0] for r in tables.document_upsert(spark, sf, f"{scratch}/docs").select(KEY).collect()]
    assert sorted(k for k in merged if k) == sorted(numbered(keys[0], keys[1]) | numbered(keys[1], keys[2]))
    assert merged.count(None) == (keys[0] + keys[1]).count(None)
    assert spark.read.parquet(f"{scratch}/docs-null-keys").count() == (keys[1] + keys[2]).count(None)


def test_connector_load_fills_both_stores(spark, sf, staged_keys, final_keys):
    rows = tables.connector_load(spark, sf).collect()
    by = {s: Counter((r["row_key"], r["value"]) for r in rows if r["store"] == s) for s in ("cells", "documents")}
    assert {k for k, _ in by["cells"]} == final_keys
    assert sum((by["documents"] - by["cells"]).values()) == staged_keys.count(None) and not by["cells"] - by["documents"]


def test_connector_load_writes_small_documents(spark, sf, scratch, monkeypatch):
    monkeypatch.setattr(tables, "run_folder", lambda spark, name: f"{scratch}/{name}")
    tables.connector_load(spark, sf)
    text = sum(len(r["value"]) + 1 for r in spark.read.text(f"{scratch}/connectors/documents").collect())
    stored = sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/connectors/documents/part-*"))
    assert 0 < 2 * stored < text


def test_sorted_rows_come_in_key_order(spark, sf, staged_keys):
    got = [r[0] for r in tables.sort_by_key(spark, sf).select(KEY).collect()]
    assert got == sorted(staged_keys, key=lambda k: (k is not None, (k or "").encode()))


def test_sample_does_not_depend_on_how_files_are_split(spark, sf):
    samples = []
    for size in ("128m", "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, approx.sample_rows(tables.snapshots(spark, sf), 0.2).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    total = tables.snapshots(spark, sf).count()
    assert samples[0] == samples[1] and abs(len(samples[0]) - 0.2 * total) < 5 * (0.16 * total) ** 0.5


def test_reports_of_the_load_can_be_read(spark, sf, scratch, final_keys, capsys):
    final = tables.write_final(spark, sf, scratch)
    frequent = spark.read.parquet(f"{final}-frequent-keys").collect()
    assert len(frequent) == 20 and all(r[KEY] is None or r[KEY] in final_keys for r in frequent)
    report, preview = load.inspect_table(spark, final)
    printed = capsys.readouterr().out
    assert f"{KEY}: string" in printed and "only showing top" in printed
    assert tuple(report.first())[1:] == (41, True) and preview.count() == 20


def test_kv_export_moves_no_row_to_sort_cells(spark, sf, scratch, monkeypatch):
    plans, commit = [], VersionedTable.commit

    def seen(self, df, sort_by=(), in_ranges=False):
        plans.append((df.sortWithinPartitions(*sort_by) if in_ranges else df.orderBy(*sort_by))._jdf.queryExecution().executedPlan().toString())
        return commit(self, df, sort_by, in_ranges)

    final = tables.write_final(spark, sf, scratch)
    monkeypatch.setattr(VersionedTable, "commit", seen)
    result = load.kv_export(spark, final, f"{scratch}/kv", f"{scratch}/null-keys")
    assert len(plans) == 1 and "Exchange" not in plans[0]
    json_of = {r[0]: r[1] for r in spark.read.parquet(final).select(KEY, record_json(RECORD_COLUMNS)).collect() if r[0]}
    assert {r["row_key"]: bytes(r["value"]).decode() for r in result.cells.collect()} == json_of
