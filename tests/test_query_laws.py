"""Queries without reference SQL, checked by their laws, brute force or measured accuracy."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticklake.operators.lookup import instrument_history, key_range
from ticklake.plans import tables

KEY = "CodeStruiDateTime"


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _exact_keys(spark, folder):
    return tables.snapshots(spark, folder).where(F.col(KEY).isNotNull())


def test_approx_distinct_keys_within_five_percent(spark, folder):
    exact = {r[0]: r[1] for r in _exact_keys(spark, folder).groupBy("trade_day").agg(F.count_distinct(KEY)).collect()}
    est = {r[0]: r[1] for r in tables.approx_distinct_keys(spark, folder).collect()}
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_approx_heavy_keys_bounds(spark, folder):
    total = tables.snapshots(spark, folder).count()
    sizes = {r[0]: r[1] for r in _exact_keys(spark, folder).groupBy(KEY).count().collect()}
    got = {r[0]: r[1] for r in tables.approx_heavy_keys(spark, folder).collect()}
    for k, n in sizes.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, est in got.items():
        assert abs(est - sizes[k]) <= 0.05 * sizes[k]


def test_approx_group_size_quantiles_rank_error(spark, folder):
    sizes = sorted(r[0] for r in _exact_keys(spark, folder).groupBy(KEY).count().select("count").collect())
    n = len(sizes)
    got = {r[0]: r[1] for r in tables.approx_group_size_quantiles(spark, folder).collect()}
    assert got[1.0] == sizes[-1]
    for q, size in got.items():
        ranks = [i for i, s in enumerate(sizes) if s == size]
        target = q * (n - 1)
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.001 * n) + 1


def test_sample_rows_size_and_repeatability(spark, folder):
    total = tables.snapshots(spark, folder).count()
    first = tables.sample_rows(spark, folder)
    count = first.count()
    sd = math.sqrt(total * 0.01 * 0.99)
    assert abs(count - 0.01 * total) <= 5 * sd
    again = tables.sample_rows(spark, folder)
    assert sorted(map(repr, first.collect())) == sorted(map(repr, again.collect()))


def test_stream_drop_repeats_keeps_every_distinct_row(spark, folder):
    out = tables.stream_drop_repeats(spark, folder)
    distinct = tables.snapshots(spark, folder).distinct()
    assert out.exceptAll(distinct).isEmpty()
    assert distinct.exceptAll(out.distinct()).isEmpty()


def test_lookups_match_brute_force(spark, folder, scratch):
    final = spark.read.parquet(tables.write_final(spark, folder, scratch))
    rows = final.collect()
    in_range = sorted(r[KEY] for r in rows if r[KEY] is not None and "00" <= r[KEY] < "01")
    assert [r[KEY] for r in key_range(final, "00", "01").collect()] == in_range
    code = Counter(r[KEY][:6] for r in rows if r[KEY]).most_common(1)[0][0]
    history = [r[KEY] for r in instrument_history(final, code).collect()]
    assert history == sorted(r[KEY] for r in rows if r[KEY] and r[KEY].startswith(code))


def test_document_export_returns_the_final_rows(spark, folder, scratch):
    from ticklake.plans.load import document_export

    final_path = tables.write_final(spark, folder, scratch)
    docs = document_export(spark, final_path, f"{scratch}/docs")
    final = spark.read.parquet(final_path)
    assert docs.exceptAll(final).isEmpty() and final.exceptAll(docs).isEmpty()


def test_wide_cells_round_trip_to_records(spark, folder):
    cells_df = tables.wide_cells(spark, folder).withColumn("written_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    from ticklake.operators.cells import wide_cells_to_records

    records = wide_cells_to_records(cells_df)
    assert records.count() == cells_df.select("row_key").distinct().count()
    assert cells_df.groupBy("row_key").count().where(F.col("count") != 41).isEmpty()
