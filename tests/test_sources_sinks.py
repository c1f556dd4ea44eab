import os

import pytest
from pyspark.errors import AnalysisException

from ticklake.operators.cells import CELL_COLUMNS
from ticklake.sinks.parquet import PathInUse, overwrite_parquet, write_new_parquet
from ticklake.sinks.stores import CellTable, DocumentCollection


def test_parquet_sinks(spark, scratch):
    a = spark.createDataFrame([(1,)], "x int")
    write_new_parquet(a, f"{scratch}/t")
    with pytest.raises(AnalysisException):
        write_new_parquet(spark.createDataFrame([(2,)], "x int"), f"{scratch}/t")
    assert [r[0] for r in spark.read.parquet(f"{scratch}/t").collect()] == [1]
    with pytest.raises(PathInUse):
        overwrite_parquet(spark.read.parquet(f"{scratch}/t"), f"{scratch}/t")
    overwrite_parquet(spark.createDataFrame([(3,)], "x int"), f"{scratch}/t")
    assert [r[0] for r in spark.read.parquet(f"{scratch}/t").collect()] == [3]


def _cells(spark, items):
    return spark.createDataFrame([(k, "data", "raw", v.encode()) for k, v in items], ", ".join(
        f"{c} {'binary' if c == 'value' else 'string'}" for c in CELL_COLUMNS))


def test_cell_table_upsert_and_replace(spark, scratch):
    upsert = CellTable(spark, f"{scratch}/kv1")
    upsert.replace(_cells(spark, [("a", "1"), ("b", "2")]))
    upsert.upsert(_cells(spark, [("b", "3"), ("c", "4")]))
    assert {r["row_key"]: bytes(r["value"]).decode() for r in upsert.read().collect()} == {"a": "1", "b": "3", "c": "4"}
    reload = CellTable(spark, f"{scratch}/kv2")
    reload.replace(_cells(spark, [("a", "1"), ("b", "2")]))
    reload.replace(_cells(spark, [("b", "3"), ("c", "4")]))
    assert {r["row_key"]: bytes(r["value"]).decode() for r in reload.read().collect()} == {"b": "3", "c": "4"}


def test_documents_take_less_than_half_of_their_text(spark, scratch, data_root):
    from ticklake.plans.tables import typed_snapshots

    path = DocumentCollection(spark, f"{scratch}/docs").replace(typed_snapshots(spark, f"{data_root}/sf0.001"))
    text = sum(len(r["value"]) + 1 for r in spark.read.text(path).collect())
    assert 0 < 2 * sum(os.path.getsize(f"{path}/{f}") for f in os.listdir(path) if f.startswith("part-")) < text


def test_document_upsert_by_key(spark, scratch):
    schema = "CodeStruiDateTime string, uiOpenPx bigint"
    docs = DocumentCollection(spark, f"{scratch}/docs", spark.createDataFrame([], schema).schema)
    docs.replace(spark.createDataFrame([("a", 1), ("b", 2), (None, 9)], schema))
    docs.upsert(spark.createDataFrame([("b", 3), ("c", None), (None, 8)], schema), f"{scratch}/null-keys")
    got = sorted(map(tuple, docs.read().collect()), key=repr)
    assert got == sorted([("a", 1), ("b", 3), ("c", None), (None, 9)], key=repr)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/null-keys").collect()] == [(None, 8)]
