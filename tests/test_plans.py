"""Plan shapes: filters reach the scan, counts read only the key, numbering shuffles the rows once."""

import contextlib
import io

from pyspark.sql import functions as F

from ticklake.operators.lookup import key_range
from ticklake.operators.ordinals import add_key_ordinals
from ticklake.plans import tables


def _plan(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_listed_days_filter_is_pushed_to_the_scan(spark, data_root):
    plan = _plan(tables.staged_records(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [In(trade_day" in plan


def test_key_range_is_pushed_to_the_scan(spark, data_root):
    snapshots = spark.read.parquet(f"{data_root}/sf0.001/quote_snapshots.parquet")
    plan = _plan(key_range(snapshots, "00", "01"), "formatted")
    assert "GreaterThanOrEqual(CodeStruiDateTime,00)" in plan and "LessThan(CodeStruiDateTime,01)" in plan


def test_key_counts_read_only_the_key(spark, data_root):
    plan = _plan(tables.key_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<CodeStruiDateTime:string>" in plan


def test_numbering_a_key_that_spans_files_exchanges_rows_once(spark, scratch):
    rows = spark.range(5000).select(F.when(F.col("id") % 2 == 0, "HOT").otherwise(F.col("id").cast("string")).alias("k"), "id")
    rows.repartitionByRange(6, "k", "id").sortWithinPartitions("k").write.parquet(f"{scratch}/t")
    numbered = add_key_ordinals(spark.read.parquet(f"{scratch}/t"), key="k", range_partition=True)
    plan = _plan(numbered)
    assert plan.count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("BroadcastHashJoin") == 1
