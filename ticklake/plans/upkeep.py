"""Mending a key-value table in place: damaged cells, and records still held in the older layout."""

from __future__ import annotations

from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.functions.keys import suffix_key
from ticklake.operators.cells import CELL_COLUMNS, CELL_ID, RAW, WIDE_QUALIFIERS, WIDE_TIME, kv_cells, payload_problem, wide_cells_to_records
from ticklake.operators.records import parse_arrays
from ticklake.schema import ARRAY_COLUMNS, KEY, RECORD_COLUMNS, RECORD_SCHEMA, TEXT_COLUMNS, conform
from ticklake.sinks.parquet import write_new_parquet
from ticklake.sinks.stores import CELL_SCHEMA, CellTable, VersionedTable

# Most ranges of keys that a lookup pushes to the scan.
MAX_RANGES = 64


def _within_ranges(keys: DataFrame, column: str, of: str) -> Column:
    """A condition on column ``of`` that holds for all ``keys`` and, being a few ranges, prunes a sorted table."""
    parts = keys.repartitionByRange(MAX_RANGES, column).withColumn("_part", F.spark_partition_id())
    ranges = parts.groupBy("_part").agg(F.min(column).alias("lo"), F.max(column).alias("hi")).collect()
    return reduce(or_, [F.col(of).between(r.lo, r.hi) for r in ranges], F.lit(False))


def repair_cells(table: CellTable, final: DataFrame, report_path: str) -> DataFrame:
    """Give damaged record cells the value of the record in ``final`` that has their row key.

    ``final`` is a key-sorted Parquet table, of which only the ranges that hold damaged keys
    are read.  Cells without a record stay as they are, and so do all others.  Two records
    with the key of one damaged cell stop the job before it changes anything.  Returns
    the damaged cells with their outcome and value, as written to ``report_path``.
    Repairing again after a stop goes on with what is still damaged.
    """
    spark = table.spark
    damaged_path = f"{report_path.rstrip('/')}-damaged"
    write_new_parquet(table.read().where((F.col("qualifier") == RAW) & payload_problem("value").isNotNull()), damaged_path)
    damaged = spark.read.parquet(damaged_path)
    records = final.where(_within_ranges(damaged, "row_key", KEY))
    found = kv_cells(records).select("row_key", F.col("value").alias("_value"))
    both = damaged.join(found, "row_key", "left")
    repaired = both.where("_value is not null").select(*CELL_ID, F.col("_value").alias("value"))
    table.check(repaired)
    outcome = F.when(F.col("_value").isNotNull(), "repaired").otherwise("no_record")
    write_new_parquet(both.select(*CELL_ID, outcome.alias("outcome"), F.coalesce("_value", "value").alias("value")), report_path)
    report = spark.read.parquet(report_path)
    table.append(report.where("outcome = 'repaired'").select(*CELL_COLUMNS), f"repair-{uuid4().hex}")
    return report.select("row_key", "family", "outcome", "value")


def _free_ordinals(stems: DataFrame, row_keys: DataFrame) -> DataFrame:
    """The lowest ordinal from 1 that makes each ``stem`` a row key not among ``row_keys``.

    It follows on 0 or on a taken one, so each of these offers the next, if that is free.
    """
    ends = "transform(sequence(5, 18), n -> struct(left(row_key, length(row_key) - n) as stem, right(row_key, n) as digits))"
    split = row_keys.select(F.explode(F.expr(ends)).alias("_s")).select("_s.*").where(r"digits rlike '^([0-9]{5}|[1-9][0-9]{5,})\\z'")
    taken = split.join(stems.select("stem"), "stem", "left_semi").select("stem", F.col("digits").cast("long").alias("ordinal")).distinct()
    after = taken.unionByName(stems.select("stem", F.lit(0).cast("long").alias("ordinal"))).withColumn("ordinal", F.col("ordinal") + 1)
    return after.join(taken, ["stem", "ordinal"], "left_anti").groupBy("stem").agg(F.min("ordinal").alias("ordinal"))


def _typed(text: DataFrame) -> DataFrame:
    """Records from text fields: whole numbers of 64 bits, else null; books parsed; status as it is."""
    numbers = [c for c in RECORD_COLUMNS if c not in TEXT_COLUMNS and c not in ARRAY_COLUMNS]
    whole = lambda c: F.when(F.col(c).rlike(r"^[+-]?[0-9]+\z"), F.col(c).try_cast("bigint"))
    return conform(parse_arrays(text.withColumns({c: whole(c) for c in numbers})), RECORD_SCHEMA)


_MOVES = T.StructType([*CELL_SCHEMA.fields, T.StructField("gone", T.BooleanType())])


def migrate_wide_cells(table: CellTable, unmoved_path: str) -> DataFrame:
    """Turn records held as one text cell per field into one JSON cell each; returns the new cells.

    A record's key becomes its row key, its time and the lowest ordinal that gives a new row
    key.  Records without a time of 14 digits stay, and are written to ``unmoved_path``.

    What moves where is written down beside the table first.  Then the new cells are
    added, and only then the old ones deleted.  Called again after a stop, the job finishes
    that plan before anything else, so no record is lost or doubled.
    """
    plans = VersionedTable(table.spark, f"{table.current_path()}-moves", schema=_MOVES)
    name = lambda: f"moved-{plans.current_path().rsplit('-', 1)[-1]}"
    if not plans.exists() or table.has_batch(f"{name()}-gone"):
        plans.commit(_moves(table.read()))
    moves = plans.read()
    new = moves.where("not gone").select(*CELL_COLUMNS)
    table.append(new, name())
    table.append(new.limit(0), f"{name()}-gone", gone=moves.where("gone"))
    write_new_parquet(_wide_records(table.read()), unmoved_path)
    return new


def _wide_records(cells: DataFrame) -> DataFrame:
    return wide_cells_to_records(cells.withColumn("written_at", F.lit(0)))


def _moves(cells: DataFrame) -> DataFrame:
    """New cells of the records that can move, and the coordinates of their old ones (``gone``)."""
    records = _wide_records(cells).where(F.col(WIDE_TIME).rlike(r"^[0-9]{14}\z")).withColumn("stem", F.concat("row_key", WIDE_TIME))
    free = _free_ordinals(records.select("stem").distinct(), cells.select("row_key").distinct())
    keyed = records.join(free, "stem").withColumn(KEY, suffix_key("stem", "ordinal"))
    old = cells.where(F.col("qualifier").isin(WIDE_QUALIFIERS)).join(records.select("row_key"), "row_key", "left_semi")
    gone = old.select(*CELL_ID, F.lit(None).cast("binary").alias("value"), F.lit(True).alias("gone"))
    return kv_cells(_typed(keyed)).withColumn("gone", F.lit(False)).unionByName(gone)
