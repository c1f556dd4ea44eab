"""A final table that grows part by part, each continuing the numbering of its keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.functions.keys import suffix_key
from ticklake.operators.ordinals import MAX_BROADCAST_OFFSETS, ORDINAL, add_key_ordinals
from ticklake.schema import KEY, RECORD_SCHEMA
from ticklake.sinks.paths import scratch_root
from ticklake.sinks.stores import PartTable, VersionedTable

COUNTS_SCHEMA = T.StructType([T.StructField(KEY, T.StringType()), T.StructField("rows", T.LongType())])
HELD_SCHEMA = T.StructType([T.StructField(KEY, T.StringType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])


def _free(place: str) -> str:
    """SQL for the ordinal that is number ``place`` among those outside the sorted ranges ``taken``."""
    return f"aggregate(taken, {place}, (o, r) -> if(r.first <= o, o + r.last - r.first + 1, o))"


# Places from which on free ordinals lie beyond one more of the ranges, and the runs of ordinals between them.
_BREAKS = """array_sort(array_distinct(concat(array(1L), filter(
    transform(taken, (r, i) -> r.first - aggregate(slice(taken, 1, i), 0L, (s, x) -> s + x.last - x.first + 1)),
    x -> x > 0 and x <= rows))))"""
_RUNS = f"transform(breaks, (b, i) -> struct({_free('b')} as first, {_free('coalesce(get(breaks, i + 1), rows + 1) - 1')} as last))"


class NumberedTable:
    """Records with key + ordinal keys, in parts, and beside each part its rows per original key.

    A part's ordinals start after the sum of the counts of the parts before it, so
    adding one reads no loaded record.  Counts and records are written once and depend
    only on the part and on earlier ones: a part that was stopped after any step and
    added again gets the same keys.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.counts = PartTable(spark, f"{self.root}/counts", COUNTS_SCHEMA)
        self.numbered = PartTable(spark, f"{self.root}/rows", RECORD_SCHEMA)

    def add(self, records: DataFrame, name: str) -> DataFrame:
        """Number ``records`` and add them as part ``name``, unless it is complete; returns its rows."""
        part = self.counts.part(name)
        self.counts.add(part, lambda: self._count(records))
        self.numbered.add(part, lambda: self._number(records, part))
        return self.numbered.read_part(part)

    def _count(self, records: DataFrame) -> DataFrame:
        return records.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))

    def _number(self, records: DataFrame, part: str) -> DataFrame:
        keys = self.counts.read_part(part).select(KEY)
        start = self.counts.read(before=part).join(keys, KEY, "left_semi").groupBy(KEY).agg(F.sum("rows").alias("start"))
        numbered = add_key_ordinals(records, nulls_group=False, range_partition=True, start=start)
        suffixed = numbered.withColumn(KEY, suffix_key(F.col(KEY), F.col(ORDINAL)))
        return suffixed.sortWithinPartitions(F.col(KEY).asc_nulls_first())

    def rows(self) -> DataFrame:
        return self.numbered.read()

    def _held(self, keys: DataFrame, but: str) -> DataFrame:
        """Runs of ordinals that the records of all parts except ``but`` hold for ``keys``: (key, first, last).

        A part's run follows from the counts up to it, unless the part was replaced.
        """
        parts = [self.counts.read_part(p).withColumn("part", F.lit(p)) for p in self.counts.parts()]
        counts = reduce(DataFrame.unionByName, parts).join(keys, KEY, "left_semi")
        last = F.sum("rows").over(Window.partitionBy(KEY).orderBy("part"))
        runs = counts.withColumn("last", last).withColumn("first", F.col("last") - F.col("rows") + 1)
        others = [p for p in self.numbered.parts() if p != but]
        replaced = {p: self._runs_of(p, self.numbered.versions(p).current_path()) for p in others}
        replaced = {p: table for p, table in replaced.items() if table.exists()}
        plain = runs.where(F.col("part").isin([p for p in others if p not in replaced])).select(KEY, "first", "last")
        return reduce(DataFrame.unionByName, [t.read().join(keys, KEY, "left_semi") for t in replaced.values()], plain)

    def _runs_of(self, part: str, version: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/held/{part}/of-{version.rsplit('/', 1)[-1]}", schema=HELD_SCHEMA)

    def replace(self, records: DataFrame, name: str) -> None:
        """Put ``records`` in the place of part ``name``; all other parts keep their keys.

        The n records of a key get the n lowest ordinals that no other part holds.
        What they hold is written first, and where that lies beyond the counts so far, the
        difference is counted as well, so that later parts start after it.
        """
        part = self.counts.part(name)
        versions = self.numbered.versions(part)
        scratch_root(self.spark)
        rows = self._count(records).checkpoint()
        taken = self._held(rows.select(KEY), but=part).groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("taken")).checkpoint()
        empty = F.array().cast("array<struct<first: bigint, last: bigint>>")
        runs = rows.join(taken, KEY, "left").withColumn("taken", F.coalesce("taken", empty)).withColumn("breaks", F.expr(_BREAKS)).withColumn("runs", F.expr(_RUNS))
        held = self._runs_of(part, versions.next_path())
        held.commit(runs.select(KEY, F.explode("runs").alias("run")).select(KEY, "run.*"))

        counted = self.counts.read().join(rows.select(KEY), KEY, "left_semi").groupBy(KEY).agg(F.sum("rows").alias("counted"))
        beyond = F.greatest(F.array_max("runs")["last"], F.coalesce(F.array_max("taken")["last"], F.lit(0))) - F.coalesce("counted", F.lit(0))
        more = runs.join(counted, KEY, "left").select(KEY, beyond.alias("rows")).where("rows > 0").checkpoint()
        if not more.isEmpty():
            self.counts.add(self.counts.part(f"beyond-{part}-{versions.next_path().rsplit('/', 1)[-1]}"), lambda: more)

        if taken.count() <= MAX_BROADCAST_OFFSETS:
            taken = F.broadcast(taken)
        numbered = add_key_ordinals(records, nulls_group=False, range_partition=True).join(taken, KEY, "left")
        ordinal: Column = F.when(F.col("taken").isNull(), F.col(ORDINAL)).otherwise(F.expr(_free(ORDINAL)))
        suffixed = numbered.withColumn(KEY, suffix_key(F.col(KEY), ordinal))
        versions.commit(suffixed.sortWithinPartitions(F.col(KEY).asc_nulls_first()).select(*RECORD_SCHEMA.fieldNames()))
