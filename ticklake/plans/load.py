"""The load jobs: feed files -> staging -> final table -> key-value table and documents.

Each job takes its paths as arguments, resolves its input before it touches
any target, and returns DataFrames over what it wrote, so a caller can check
or display them.  Driver-side work is limited to a few scalar counts and
small, bounded reports.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators.cells import (
    CELL_COLUMNS,
    CELL_ID,
    kv_cells,
    latest_wide_rows,
    require_unique_cells,
    wide_cells,
    wide_text_rows,
)
from ticklake.operators.ordinals import unique_keys
from ticklake.operators.quality import split_null_keys
from ticklake.operators.records import parse_arrays
from ticklake.plans.numbered import NumberedTable
from ticklake.schema import ALL_TEXT_SCHEMA, KEY, RECORD_SCHEMA, conform, conforms_exactly
from ticklake.sinks.connectors import write_cells, write_documents
from ticklake.sinks.parquet import overwrite_parquet, write_new_parquet
from ticklake.sinks.paths import exists
from ticklake.sinks.stores import CellTable, DocumentCollection, VersionedTable
from ticklake.sources.feeds import read_feed_days
from ticklake.sources.tables import ROW_IDENTITY, read_table, with_row_identity

log = logging.getLogger(__name__)


class LoadStopped(RuntimeError):
    """A check failed; no later target was touched."""


def typed_feed_days(spark: SparkSession, feed_root: str, days: Sequence[str]) -> DataFrame:
    """The listed days' feed rows as typed records (41 columns), one scan over all files."""
    return conform(parse_arrays(read_feed_days(spark, feed_root, days)), RECORD_SCHEMA)


def key_sorted(records: DataFrame, key: str = KEY) -> DataFrame:
    """Records ordered by key, nulls first, ties split by storage position.

    The tie-break lets the range exchange spread one very frequent key over
    several partitions instead of one.
    """
    with_id = with_row_identity(records)
    return with_id.orderBy(F.col(key).asc_nulls_first(), *ROW_IDENTITY).drop(*ROW_IDENTITY)


@dataclass
class IngestResult:
    table: DataFrame
    rows: int
    preview: DataFrame


def ingest_daily_feeds(
    spark: SparkSession, feed_root: str, days: Sequence[str], staging_path: str, preview_rows: int = 10
) -> IngestResult:
    """Read the listed days' feed files, parse the books, sort by key and write staging Parquet.

    A listed day without a file fails before anything is written; an existing
    staging path fails the write and is left intact.  The count, the preview and
    the returned rows, in key order, are read from the written table, so the
    files are scanned once.
    """
    records = typed_feed_days(spark, feed_root, days)
    write_new_parquet(key_sorted(records), staging_path)
    table = read_table(spark, staging_path)
    rows = table.count()
    preview = table.orderBy(F.col(KEY).asc_nulls_first()).limit(preview_rows)
    log.info("ingested %d rows from %d days into %s", rows, len(days), staging_path)
    return IngestResult(key_sorted(table), rows, preview)


@dataclass
class SuffixResult:
    table: DataFrame
    duplicates: DataFrame


def suffix_keys(spark: SparkSession, staging_path: str, final_path: str, report_rows: int = 20) -> SuffixResult:
    """Give every staged row its own key (key + ordinal) and write the final table.

    The final table is written in key ranges, sorted within files; the path
    being read is never overwritten.  The most frequent output keys are reported
    from the written table, in ``<final_path>-frequent-keys``.
    """
    staged = read_table(spark, staging_path, with_identity=True)
    final = unique_keys(staged).sortWithinPartitions(F.col(KEY).asc_nulls_first())
    overwrite_parquet(final.select(*RECORD_SCHEMA.fieldNames()), final_path)
    table = read_table(spark, final_path)
    counts = table.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    duplicates = counts.orderBy(F.desc("rows"), F.asc_nulls_first(KEY)).limit(report_rows)
    overwrite_parquet(duplicates, f"{final_path.rstrip('/')}-frequent-keys")
    return SuffixResult(table, read_table(spark, f"{final_path.rstrip('/')}-frequent-keys"))


def inspect_table(spark: SparkSession, path: str, preview_rows: int = 20) -> tuple[DataFrame, DataFrame]:
    """(one row: rows, columns, conforms; any ``preview_rows`` rows) of a stored table.

    Prints the stored schema and the preview.
    """
    table = read_table(spark, path)
    table.printSchema()
    table.show(preview_rows, truncate=12)
    rows = table.count()
    report = spark.createDataFrame(
        [(rows, len(table.columns), conforms_exactly(table.schema, RECORD_SCHEMA))],
        "rows bigint, columns int, conforms boolean",
    )
    return report, table.limit(preview_rows)


@dataclass
class ExportResult:
    cells: DataFrame
    quarantined: DataFrame


def kv_export(
    spark: SparkSession, final_path: str, kv_root: str, quarantine_path: str
) -> ExportResult:
    """Replace the key-value table with one JSON cell per final record.

    The input is resolved and checked first: null-key records are written to
    ``quarantine_path`` and a repeated row key fails the job, both before the
    table is touched.  A missing table is created with family ``data``.
    """
    records = conform(read_table(spark, final_path), RECORD_SCHEMA)
    null_keys, keyed = split_null_keys(records)
    cells = kv_cells(keyed)
    table = CellTable(spark, kv_root)
    table.check(cells)
    write_new_parquet(null_keys, quarantine_path)
    table.replace(cells, checked=True, in_ranges=True)
    return ExportResult(table.read(), read_table(spark, quarantine_path))


def document_export(spark: SparkSession, final_path: str, doc_root: str) -> DataFrame:
    """Replace the document collection with one document per final record; returns it read back."""
    records = conform(read_table(spark, final_path), RECORD_SCHEMA)
    collection = DocumentCollection(spark, doc_root)
    collection.replace(records)
    return collection.read()


def wide_export(spark: SparkSession, feed_root: str, days: Sequence[str], kv_root: str) -> DataFrame:
    """Load feed files straight into the older wide layout and upsert the cells.

    All fields are read as text.  Rows sharing an instrument code overwrite
    each other; the surviving row per code is reduced with one aggregate.
    Returns the cells of this load.
    """
    raw = read_feed_days(spark, feed_root, days, schema=ALL_TEXT_SCHEMA)
    cells = wide_cells(latest_wide_rows(wide_text_rows(raw)))
    table = CellTable(spark, kv_root)
    path = table.upsert(cells)
    stored = spark.read.parquet(path)
    return stored.join(cells.select("row_key", "qualifier"), ["row_key", "qualifier"], "left_semi").select(*CELL_COLUMNS)


def _step_done(spark: SparkSession, marker: str) -> bool:
    return exists(spark, f"{marker}/_SUCCESS")


def _mark_done(spark: SparkSession, marker: str, note: str) -> None:
    spark.createDataFrame([(note,)], "note string").coalesce(1).write.mode("errorifexists").json(marker)


def _same_days(spark: SparkSession, path: str, days: Sequence[str]) -> None:
    """Record the days of a run; refuse a rerun with others, whose finished steps would miss them."""
    if not _step_done(spark, path):
        spark.createDataFrame([(",".join(sorted(days)),)], "days string").coalesce(1).write.mode("overwrite").json(path)
    before = spark.read.schema("days string").json(path).first()["days"]
    if before != ",".join(sorted(days)):
        raise LoadStopped(f"{path} belongs to a load of {before}; use another work folder for other days")


@dataclass
class FullLoadResult:
    cells: DataFrame
    documents: DataFrame
    final: DataFrame
    quarantined: DataFrame


def full_load(
    spark: SparkSession,
    feed_root: str,
    days: Sequence[str],
    work_root: str,
    kv_root: str,
    doc_root: str,
) -> FullLoadResult:
    """Ingest, suffix, check, then replace the key-value table and the documents.

    Every step writes a versioned result under ``work_root`` and records its
    completion; a rerun skips finished steps and redoes an unfinished one from
    its inputs, so a run stopped at any point and started again ends with the
    same contents, and rerunning a finished load writes nothing.  A rerun with
    other days is refused, as its finished steps would miss them.  The first
    failure stops the run before any later target is touched.
    """
    root = work_root.rstrip("/")
    _same_days(spark, f"{root}/days", days)
    staging = VersionedTable(spark, f"{root}/staging")
    final = VersionedTable(spark, f"{root}/final")
    quarantine = VersionedTable(spark, f"{root}/quarantine")
    cells_table = CellTable(spark, kv_root)
    documents = DocumentCollection(spark, doc_root)

    if staging.current_path() is None:
        staging.commit(key_sorted(typed_feed_days(spark, feed_root, days)))
    if final.current_path() is None:
        staged = read_table(spark, staging.current_path(), with_identity=True)
        final.commit(
            unique_keys(staged).sortWithinPartitions(F.col(KEY).asc_nulls_first()).select(*RECORD_SCHEMA.fieldNames())
        )
    records = final.read()
    if not conforms_exactly(records.schema, RECORD_SCHEMA):
        raise LoadStopped("final table does not conform to the record schema")
    null_keys, keyed = split_null_keys(records)
    if quarantine.current_path() is None:
        quarantine.commit(null_keys)
    repeated = keyed.groupBy(KEY).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        raise LoadStopped(f"repeated keys in the final table, such as {[r[KEY] for r in repeated]}")

    if not _step_done(spark, f"{root}/done-cells"):
        cells_table.replace(kv_cells(keyed), checked=True, in_ranges=True)
        _mark_done(spark, f"{root}/done-cells", cells_table.current_path())
    if not _step_done(spark, f"{root}/done-documents"):
        documents.replace(records)
        _mark_done(spark, f"{root}/done-documents", documents.current_path())
    return FullLoadResult(cells_table.read(), documents.read(), records, quarantine.read())


class DayTable(NumberedTable):
    """A final table that grows by one part per loaded day.

    A day counts as loaded once its cells are in the key-value table too, recorded
    under ``<root>/loaded``.
    """

    def loaded(self, day: str) -> bool:
        return _step_done(self.spark, f"{self.root}/loaded/{day}")

    def mark_loaded(self, day: str) -> None:
        _mark_done(self.spark, f"{self.root}/loaded/{day}", day)


class DayAlreadyLoaded(ValueError):
    """The day's feed file was loaded before."""


def incremental_day_load(
    spark: SparkSession, feed_root: str, day: str, final: DayTable, kv_root: str
) -> DataFrame:
    """Append one day's feed rows to the final table without renumbering loaded keys.

    A key with m loaded rows gives the day's rows ordinals m+1 onward.  The
    day's rows are appended, its cells are put into the key-value table, and then
    the day is recorded as loaded; a day already loaded is refused.  Nothing loaded
    before is rewritten.  A rerun after a stop goes on with the first unfinished
    step.  Returns the day's rows.
    """
    if final.loaded(day):
        raise DayAlreadyLoaded(f"day {day} is already loaded")
    rows = final.add(typed_feed_days(spark, feed_root, [day]), f"day={day}")
    CellTable(spark, kv_root).append(kv_cells(rows), f"day={day}")
    final.mark_loaded(day)
    return rows


def backfill_days(
    spark: SparkSession, feed_root: str, days: Sequence[str], final: DayTable, kv_root: str
) -> DataFrame:
    """Load days one at a time in date order, each continuing the key numbering.

    Finished days are skipped, so a rerun after a stop resumes at the first
    unfinished day.  Returns the final table after the last day.
    """
    for day in sorted(days):
        if not final.loaded(day):
            incremental_day_load(spark, feed_root, day, final, kv_root)
    return final.rows()


def _put_replaced_cells(final: DayTable, day: str, kv_root: str) -> None:
    """Bring the key-value table up to the day's latest version, unless that is done."""
    versions = final.numbered.versions(final.numbered.part(f"day={day}")).complete_paths()
    version = versions[-1].rsplit("/", 1)[-1]
    if len(versions) < 2 or final.loaded(f"{day}-{version}"):
        return
    before, now = (final.spark.read.schema(RECORD_SCHEMA).parquet(p) for p in versions[-2:])
    cells = kv_cells(now.where(F.col(KEY).isNotNull()))
    gone = kv_cells(before.where(F.col(KEY).isNotNull())).join(cells.select(*CELL_ID), CELL_ID, "left_anti")
    CellTable(final.spark, kv_root).append(cells, f"day={day}-{version}", gone)
    final.mark_loaded(f"{day}-{version}")


def corrected_day_reload(
    spark: SparkSession, feed_root: str, day: str, final: DayTable, kv_root: str
) -> DataFrame:
    """Replace a loaded day's records and cells with those of its corrected feed file.

    Records of other days keep their keys and values.  Each key's corrected records
    get the lowest ordinals that no other day's record holds.  Cells of records that
    are gone are deleted, corrected ones are put, and no others are touched.
    The day's records change in one step; a reload that was stopped before or after
    it and is started again ends the same, as does a repeated one.  Returns the
    whole final table.
    """
    if not final.loaded(day):
        raise LoadStopped(f"day {day} is not loaded yet")
    _put_replaced_cells(final, day, kv_root)
    final.replace(typed_feed_days(spark, feed_root, [day]), f"day={day}")
    _put_replaced_cells(final, day, kv_root)
    return final.rows()


def connector_load(
    spark: SparkSession,
    final_path: str,
    cells_to: tuple[str, dict[str, str]],
    documents_to: tuple[str, dict[str, str]],
    quarantine_path: str,
) -> None:
    """Load the final records into a key-value and a document store by Spark's own connectors.

    ``cells_to`` and ``documents_to`` are a storage format and its options.  Null-key
    records become documents only and are also written to ``quarantine_path``.  A
    repeated key fails the job before either store is touched.
    """
    records = conform(read_table(spark, final_path), RECORD_SCHEMA)
    null_keys, keyed = split_null_keys(records)
    cells = kv_cells(keyed)
    require_unique_cells(cells)
    write_new_parquet(null_keys, quarantine_path)
    write_cells(cells, *cells_to)
    write_documents(records, *documents_to)
