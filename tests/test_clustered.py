from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ticklake.plans.clustered import files_by_value, read_clustered, write_clustered
from ticklake.schema import KEY


def test_every_record_once_in_equal_files_that_reads_can_skip(spark, scratch):
    # 40 instruments with a row every few minutes, one key that holds a third of all rows, and keys that are null
    keys = [f"{i:06d}2025030{d}{h:02d}{m:02d}00{1:05d}" for i in range(40) for d in (3, 4) for h in range(9, 15) for m in range(0, 60, 12)]
    keys += [f"00001720250303093000{n:05d}" for n in range(1, 1201)] + [None] * 30
    final = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], f"{KEY} string, n long")
    final.repartitionByRange(5, F.col(KEY).asc_nulls_first()).sortWithinPartitions(F.col(KEY).asc_nulls_first()).write.parquet(f"{scratch}/final")
    write_clustered(spark.read.parquet(f"{scratch}/final"), f"{scratch}/out", files=64)

    rows = spark.read.parquet(f"{scratch}/out/records").collect()
    assert Counter((r[KEY], r.n) for r in rows) == Counter((k, n) for n, k in enumerate(keys))
    sizes = Counter(r.file for r in rows)
    assert set(sizes) == set(range(64)) and max(sizes.values()) <= 1 + len(keys) / 64
    assert len(spark.read.parquet(f"{scratch}/out/records").inputFiles()) == 64

    held = defaultdict(list)
    for r in rows:
        if r[KEY]:
            held["instrument", r[KEY][:6]].append(r.file)
            held["hour", r[KEY][6:16]].append(r.file)
    got = {(r.kind, r.value): (r.records, r.files) for r in files_by_value(spark, f"{scratch}/out").collect()}
    assert got == {k: (len(f), len(set(f))) for k, f in held.items()}
    assert all(files <= 32 + 64 * records / len(keys) for records, files in got.values())

    one = read_clustered(spark, f"{scratch}/out", "hour", "2025030410")
    assert sorted(r[KEY] for r in one.collect()) == sorted(k for k in keys if k and k[6:16] == "2025030410")
    assert "PartitionFilters: [file" in one._jdf.queryExecution().toString()


def test_empty_table(spark, scratch):
    spark.createDataFrame([], f"{KEY} string").write.parquet(f"{scratch}/final")
    write_clustered(spark.read.parquet(f"{scratch}/final"), f"{scratch}/out")
    assert files_by_value(spark, f"{scratch}/out").count() == 0
