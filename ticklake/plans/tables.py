"""Jobs over a folder of stored tables: ``quote_snapshots``, ``store_cells``, ``feed_calendar``.

Each function takes the session and the folder and returns a DataFrame; the
``*_SQL`` constants state the same result in SQL over views of those tables
(DuckDB dialect), for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.payload import payload_text, record_json
from ticklake.operators import approx, book, cells, counts, market, quality, records
from ticklake.schema import DAY, KEY, RECORD_COLUMNS, RECORD_SCHEMA, conform
from ticklake.sinks.parquet import overwrite_parquet, write_new_parquet
from ticklake.sinks.paths import scratch_root
from ticklake.sinks.stores import SMALL_JSON, CellTable, DocumentCollection

from pyspark.sql import types as _types

SNAPSHOTS = "quote_snapshots"
CELLS = "store_cells"
CALENDAR = "feed_calendar"

T_KEY_ROWS = _types.StructType(
    [_types.StructField(KEY, _types.StringType()), _types.StructField("rows", _types.LongType())]
)
T_DAY_ROWS = _types.StructType(
    [
        _types.StructField(DAY, _types.StringType()),
        _types.StructField("rows", _types.LongType()),
        _types.StructField("null_keys", _types.LongType()),
    ]
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, SNAPSHOTS)


def typed_snapshots(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Snapshot rows as typed records (books parsed), optionally of one delivered day."""
    df = snapshots(spark, tables_dir)
    if day is not None:
        df = df.where(F.col(DAY) == day)
    return conform(records.parse_arrays(df), RECORD_SCHEMA)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the session's shared scratch folder."""
    import uuid

    return f"{scratch_root(spark)}/ticklake-{name}-{uuid.uuid4().hex[:12]}"


# --- counts and reports -------------------------------------------------------

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM quote_snapshots"


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of snapshot rows, repeats and null keys included."""
    return counts.row_count(snapshots(spark, tables_dir))


KEY_COUNTS_SQL = "SELECT CodeStruiDateTime, count(*) AS rows FROM quote_snapshots GROUP BY CodeStruiDateTime"


def key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per snapshot key, null keys as one row."""
    return counts.key_counts(snapshots(spark, tables_dir))


DUPLICATE_REPORT_SQL = """
SELECT CodeStruiDateTime, rows, CAST(row_number() OVER (ORDER BY rows DESC, CodeStruiDateTime) AS INTEGER) AS rank
FROM (SELECT CodeStruiDateTime, count(*) AS rows FROM quote_snapshots
      WHERE CodeStruiDateTime IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
ORDER BY rows DESC, CodeStruiDateTime LIMIT 20
"""


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most repeated keys before suffixing, ranked."""
    return counts.duplicate_report(snapshots(spark, tables_dir))


KEY_GROUP_SIZES_SQL = """
SELECT rows AS group_size, count(*) AS keys
FROM (SELECT count(*) AS rows FROM quote_snapshots WHERE CodeStruiDateTime IS NOT NULL GROUP BY CodeStruiDateTime)
GROUP BY rows
"""


def key_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many keys occur once, twice and so on."""
    return counts.key_group_sizes(snapshots(spark, tables_dir))


STATUS_COUNTS_SQL = """
SELECT trade_day, strInstrumentStatus, count(*) AS rows FROM quote_snapshots GROUP BY trade_day, strInstrumentStatus
"""


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day and session status text."""
    return counts.status_counts(snapshots(spark, tables_dir))


DAILY_ROW_COUNTS_SQL = """
WITH s AS (SELECT * FROM quote_snapshots),
d AS (
  SELECT trade_day, count(*) AS rows,
         count(DISTINCT CodeStruiDateTime) AS distinct_keys,
         count(*) FILTER (WHERE CodeStruiDateTime IS NULL) AS null_keys
  FROM s GROUP BY trade_day),
r AS (SELECT trade_day, sum(n - 1) AS repeated_rows
      FROM (SELECT trade_day, count(*) AS n FROM s GROUP BY {all_columns}) GROUP BY trade_day)
SELECT c.trade_day, c.listed,
       coalesce(d.rows, 0)::BIGINT AS rows, coalesce(d.distinct_keys, 0)::BIGINT AS distinct_keys,
       coalesce(d.null_keys, 0)::BIGINT AS null_keys, coalesce(r.repeated_rows, 0)::BIGINT AS repeated_rows
FROM feed_calendar c LEFT JOIN d USING (trade_day) LEFT JOIN r USING (trade_day)
""".format(all_columns=", ".join(RECORD_COLUMNS + [DAY]))


def daily_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: rows, distinct keys, null keys, repeated rows."""
    return counts.daily_row_counts(snapshots(spark, tables_dir), table(spark, tables_dir, CALENDAR))


# --- quality ------------------------------------------------------------------

NULL_KEY_QUARANTINE_SQL = "SELECT * FROM quote_snapshots WHERE CodeStruiDateTime IS NULL"


def null_key_quarantine(spark: SparkSession, tables_dir: str, clean_path: str | None = None) -> DataFrame:
    """Rows whose key is missing; the other rows are written to ``clean_path``."""
    null_keys, clean = quality.split_null_keys(snapshots(spark, tables_dir))
    write_new_parquet(clean, clean_path or run_folder(spark, "clean"))
    return null_keys


LATE_ROWS_SQL = """
SELECT CodeStruiDateTime, substr(CodeStruiDateTime, 7, 8) AS key_day, trade_day FROM quote_snapshots
WHERE length(CodeStruiDateTime) >= 14 AND substr(CodeStruiDateTime, 7, 8) <> trade_day
"""


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered in a later day's file than the day in their key."""
    return quality.late_rows(snapshots(spark, tables_dir))


EXACT_REPEATS_SQL = """
SELECT CodeStruiDateTime, trade_day, count(*) AS copies FROM quote_snapshots GROUP BY {all_columns} HAVING count(*) > 1
""".format(all_columns=", ".join(RECORD_COLUMNS + [DAY]))


def exact_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows occurring more than once, with their number of copies."""
    return quality.exact_repeats(snapshots(spark, tables_dir))


DISTINCT_SNAPSHOTS_SQL = "SELECT DISTINCT * FROM quote_snapshots"


def distinct_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct whole row once."""
    return quality.distinct_rows(snapshots(spark, tables_dir))


_PARSE = (
    "list_transform(string_split(trim({c}, ' '), ' '), "
    "lambda x: try_cast(regexp_extract(x, '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1) AS BIGINT))"
)


def parsed_sql(c: str) -> str:
    """SQL of the book-text parse of column ``c``."""
    return _PARSE.format(c=c)


BOOK_LENGTH_MISMATCH_SQL = """
WITH p AS (SELECT CodeStruiDateTime, trade_day,
  len({bp}) AS bid_px, len({bq}) AS bid_qty, len({bn}) AS bid_n,
  len({ap}) AS ask_px, len({aq}) AS ask_qty, len({an}) AS ask_n FROM quote_snapshots)
SELECT CodeStruiDateTime, trade_day, bid_px::INTEGER AS bid_px, bid_qty::INTEGER AS bid_qty, bid_n::INTEGER AS bid_n,
       ask_px::INTEGER AS ask_px, ask_qty::INTEGER AS ask_qty, ask_n::INTEGER AS ask_n FROM p
WHERE ((bid_px IS NOT NULL OR bid_qty IS NOT NULL OR bid_n IS NOT NULL)
       AND NOT coalesce(bid_px = bid_qty AND bid_qty = bid_n, false))
   OR ((ask_px IS NOT NULL OR ask_qty IS NOT NULL OR ask_n IS NOT NULL)
       AND NOT coalesce(ask_px = ask_qty AND ask_qty = ask_n, false))
""".format(
    bp=parsed_sql("arrBidPrice"), bq=parsed_sql("arrBidOrderQty"), bn=parsed_sql("arrBidNumOrders"),
    ap=parsed_sql("arrOfferPrice"), aq=parsed_sql("arrOfferOrderQty"), an=parsed_sql("arrOfferNumOrders"),
)


def book_length_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose parallel book lists differ in length."""
    return quality.book_length_mismatch(snapshots(spark, tables_dir))


def array_token_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and book column: texts and texts that parse with loss."""
    return quality.array_token_issues(snapshots(spark, tables_dir))


def invalid_row_quarantine(spark: SparkSession, tables_dir: str, clean_path: str | None = None) -> DataFrame:
    """Rejected feed rows with their reasons; accepted rows are kept below ``clean_path`` too."""
    rejected, _ = quality.split_invalid_rows(snapshots(spark, tables_dir), clean_path or run_folder(spark, "accepted"))
    return rejected


SUFFIX_COLLISIONS_SQL = """
WITH k AS (SELECT CodeStruiDateTime AS k, count(*) AS n FROM quote_snapshots
           WHERE CodeStruiDateTime IS NOT NULL GROUP BY 1),
s AS (SELECT k, k || printf('%05d', i) AS suffixed_key FROM k, range(1, n + 1) t(i))
SELECT suffixed_key, count(DISTINCT k) AS sources FROM s GROUP BY 1 HAVING count(DISTINCT k) > 1
"""


def suffix_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suffixed keys that several original keys would produce."""
    return quality.suffix_collisions(snapshots(spark, tables_dir))


# --- typed records, payloads, sinks -------------------------------------------

PARQUET_SCAN_SQL = "SELECT * FROM quote_snapshots"


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored snapshot table as it is."""
    return snapshots(spark, tables_dir)


def parse_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All snapshot rows with the eight book texts parsed in place."""
    return records.parse_arrays(snapshots(spark, tables_dir))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed snapshot rows in record form; fails on a missing column or lossy type."""
    return conform(records.parse_arrays(snapshots(spark, tables_dir)), RECORD_SCHEMA)


def pack_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed record as one JSON payload."""
    return cells.pack_records(typed_snapshots(spark, tables_dir))


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered day as its own typed table, plus the first day again, combined."""
    days = sorted(r[0] for r in snapshots(spark, tables_dir).select(DAY).distinct().collect())
    tables = [typed_snapshots(spark, tables_dir, d) for d in days]
    return records.union_all(tables + tables[:1])


def parquet_write(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the typed records to a new path; a second write there is refused."""
    target = path or run_folder(spark, "records")
    write_new_parquet(typed_snapshots(spark, tables_dir), target)
    return spark.read.parquet(target)


def parquet_overwrite(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the first day's typed rows, then replace them with the second day's."""
    target = path or run_folder(spark, "overwrite")
    first, second = _first_days(spark, tables_dir, 2)
    overwrite_parquet(typed_snapshots(spark, tables_dir, first), target)
    overwrite_parquet(typed_snapshots(spark, tables_dir, second), target)
    return spark.read.parquet(target)


def _first_days(spark: SparkSession, tables_dir: str, n: int) -> list[str]:
    cal = table(spark, tables_dir, CALENDAR).where(F.col("kind") == "trading").orderBy(DAY)
    return [r[0] for r in cal.select(DAY).limit(n).collect()]


def document_write(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the first day's records as documents, then replace them with the second day's."""
    target = root or run_folder(spark, "documents")
    first, second = _first_days(spark, tables_dir, 2)
    collection = DocumentCollection(spark, target)
    collection.replace(typed_snapshots(spark, tables_dir, first))
    collection.replace(typed_snapshots(spark, tables_dir, second))
    return collection.read()


def document_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Collection of days 1-2 (keys suffixed), merged with a batch of days 2-3 by key.

    The batch's null-key documents are set aside in ``<root>-null-keys``.
    """
    from ticklake.operators.ordinals import unique_keys

    target = root or run_folder(spark, "documents")
    d1, d2, d3 = _first_days(spark, tables_dir, 3)
    base = snapshots(spark, tables_dir)

    def batch(days: list[str]) -> DataFrame:
        rows = base.where(F.col(DAY).isin(days))
        typed = conform(records.parse_arrays(rows), RECORD_SCHEMA)
        return unique_keys(typed, range_partition=False)

    collection = DocumentCollection(spark, target)
    collection.replace(batch([d1, d2]))
    collection.upsert(batch([d2, d3]), f"{target}-null-keys")
    return collection.read()


# --- stored key-value cells ---------------------------------------------------

STORE_LATEST_CELLS_SQL = """
SELECT row_key, family, qualifier, written_at, value FROM store_cells
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY written_at DESC) = 1
"""


def store_latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each stored cell."""
    return cells.latest_cells(table(spark, tables_dir, CELLS))


STORE_CELL_SUMMARY_SQL = """
SELECT family, qualifier, count(*) AS cells, count(DISTINCT row_key) AS row_keys,
       (count(*) - count(DISTINCT (row_key, family, qualifier)))::BIGINT AS versions,
       sum(octet_length(value))::BIGINT AS bytes, min(written_at) AS first_written, max(written_at) AS last_written
FROM store_cells GROUP BY family, qualifier
"""


def store_cell_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family and qualifier: cells, row keys, extra versions, bytes, first and last write."""
    return cells.cell_summary(table(spark, tables_dir, CELLS))


def store_raw_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damaged JSON cells with the reason."""
    return cells.raw_cell_problems(table(spark, tables_dir, CELLS))


def unpack_records(spark: SparkSession, tables_dir: str, damaged_path: str | None = None) -> DataFrame:
    """Typed records from the stored JSON cells that are well formed, every version.

    Row key, version and fault of every other cell are written to ``damaged_path``.
    """
    raw = table(spark, tables_dir, CELLS).where(F.col("qualifier") == cells.RAW)
    write_new_parquet(cells.raw_cell_problems(raw), damaged_path or run_folder(spark, "damaged-cells"))
    return cells.unpack_records(raw)


def wide_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows as wide-layout cells, one per field, the last write per code surviving."""
    text = snapshots(spark, tables_dir).select(*[F.col(c).cast("string").alias(c) for c in RECORD_COLUMNS])
    return cells.wide_cells(cells.latest_wide_rows(cells.wide_text_rows(text)))


def wide_cells_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text records rebuilt from the stored wide-layout cells."""
    return cells.wide_cells_to_records(table(spark, tables_dir, CELLS))


def kv_table_from_store(spark: SparkSession, tables_dir: str, kv_root: str) -> CellTable:
    """A cell table at ``kv_root`` holding the latest stored cells (the earlier load's state)."""
    kv = CellTable(spark, kv_root)
    if not kv.exists():
        current = cells.latest_cells(table(spark, tables_dir, CELLS))
        kv.commit(current.select(*cells.CELL_COLUMNS), sort_by=cells.CELL_ID)
    return kv


# --- approximate --------------------------------------------------------------


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per day."""
    return approx.approx_distinct_keys(snapshots(spark, tables_dir))


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least 1% of all rows."""
    return approx.approx_heavy_keys(snapshots(spark, tables_dir))


def approx_group_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of rows per key."""
    return approx.approx_group_size_quantiles(snapshots(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded 1% Bernoulli sample of the snapshot rows."""
    return approx.sample_rows(snapshots(spark, tables_dir))


def book_levels_of_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book levels of every stored snapshot (keys as delivered)."""
    return book.book_levels(typed_snapshots(spark, tables_dir))


# --- the load over the listed days --------------------------------------------


def listed_days(spark: SparkSession, tables_dir: str) -> list[str]:
    """The days the standard load reads, in date order (a handful of calendar rows)."""
    cal = table(spark, tables_dir, CALENDAR).where(F.col("listed"))
    return sorted(r[0] for r in cal.select(DAY).collect())


def staged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the listed days, as the ingest reads them from the day files.

    The day filter is a list of literals, so it is pushed to the Parquet scan.
    """
    rows = snapshots(spark, tables_dir).where(F.col(DAY).isin(listed_days(spark, tables_dir)))
    return conform(records.parse_arrays(rows), RECORD_SCHEMA)


STAGED_RECORDS_SQL = "SELECT {columns} FROM quote_snapshots WHERE trade_day IN (SELECT trade_day FROM feed_calendar WHERE listed)".format(
    columns=", ".join(parsed_sql(c) + f" AS {c}" if c.startswith("arr") else c for c in RECORD_COLUMNS)
)


def write_staging(spark: SparkSession, tables_dir: str, folder: str) -> str:
    """Write the listed days' records sorted by key to ``<folder>/staging``."""
    from ticklake.plans.load import key_sorted

    path = f"{folder}/staging"
    write_new_parquet(key_sorted(staged_records(spark, tables_dir)), path)
    return path


def write_final(spark: SparkSession, tables_dir: str, folder: str) -> str:
    """Stage the listed days and suffix their keys into ``<folder>/final``."""
    from ticklake.plans.load import suffix_keys as suffix_job

    path = f"{folder}/final"
    suffix_job(spark, write_staging(spark, tables_dir, folder), path)
    return path


SORT_BY_KEY_SQL = STAGED_RECORDS_SQL


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed days' records in key order."""
    from ticklake.plans.load import key_sorted

    return key_sorted(staged_records(spark, tables_dir))


PREVIEW_SQL = STAGED_RECORDS_SQL + " ORDER BY CodeStruiDateTime NULLS FIRST LIMIT 10"


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10 staged records in key order."""
    return records.preview(staged_records(spark, tables_dir), 10)


def unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final table: the listed days' records with key + ordinal keys."""
    return spark.read.parquet(write_final(spark, tables_dir, run_folder(spark, "final")))


KEY_ORDINALS_SQL = """
SELECT CodeStruiDateTime, row_number() OVER (PARTITION BY CodeStruiDateTime)::BIGINT AS ordinal
FROM quote_snapshots WHERE trade_day IN (SELECT trade_day FROM feed_calendar WHERE listed)
"""


def key_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged row's key with its ordinal within the key (null keys one group)."""
    from ticklake.operators.ordinals import key_ordinals as number

    path = write_staging(spark, tables_dir, run_folder(spark, "ordinals"))
    return number(spark.read.parquet(path))


INSPECT_TABLE_SQL = """
SELECT count(*) AS rows, 41 AS columns, true AS conforms FROM quote_snapshots
WHERE trade_day IN (SELECT trade_day FROM feed_calendar WHERE listed)
"""


def inspect_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, width and conformance of the stored final table."""
    from ticklake.plans.load import inspect_table as inspect

    report, _ = inspect(spark, write_final(spark, tables_dir, run_folder(spark, "inspect")))
    return report


def kv_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final records as JSON cells; a repeated row key fails."""
    cells_df = cells.kv_cells(unique_keys(spark, tables_dir))
    cells.require_unique_cells(cells_df)
    return cells_df


def kv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the key-value table (starting as the stored cells) with the final records' cells."""
    from ticklake.plans.load import kv_export as export

    folder = run_folder(spark, "kv-export")
    kv_root = f"{folder}/kv"
    kv_table_from_store(spark, tables_dir, kv_root)
    result = export(spark, write_final(spark, tables_dir, folder), kv_root, f"{folder}/null-keys")
    return result.cells


def kv_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell table after reloading it with only the final records' cells."""
    folder = run_folder(spark, "kv-replace")
    kv = kv_table_from_store(spark, tables_dir, f"{folder}/kv")
    batch = cells.kv_cells(spark.read.parquet(write_final(spark, tables_dir, folder)))
    kv.replace(batch, in_ranges=True)
    return kv.read()


def kv_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell table after putting the final records' cells into the stored cells."""
    folder = run_folder(spark, "kv-upsert")
    kv = kv_table_from_store(spark, tables_dir, f"{folder}/kv")
    batch = cells.kv_cells(spark.read.parquet(write_final(spark, tables_dir, folder)))
    kv.upsert(batch)
    return kv.read()


def document_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document collection after replacing it with the final records."""
    from ticklake.plans.load import document_export as export

    folder = run_folder(spark, "documents")
    return export(spark, write_final(spark, tables_dir, folder), f"{folder}/docs")


def row_key_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final records whose fixed-offset cut of the JSON text is not their key."""
    return quality.row_key_offset_audit(unique_keys(spark, tables_dir))


def store_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys added, removed, same or changed between the stored cells and the new batch."""
    stored = cells.current_raw_values(table(spark, tables_dir, CELLS))
    batch = cells.kv_cells(unique_keys(spark, tables_dir))
    return cells.cells_diff(stored, batch.select("row_key", "value"))


SUFFIX_ROUNDTRIP_CHECK_SQL = """
WITH s AS (SELECT CodeStruiDateTime AS k FROM quote_snapshots
           WHERE trade_day IN (SELECT trade_day FROM feed_calendar WHERE listed)),
n AS (SELECT k, count(*) AS n FROM s WHERE k IS NOT NULL GROUP BY k),
o AS (SELECT k || printf('%05d', i) AS key FROM n, range(1, n + 1) t(i))
SELECT (SELECT count(*) FROM s) AS rows_in, (SELECT count(*) FROM s) AS rows_out,
       (SELECT count(*) FROM s WHERE k IS NULL) AS null_keys_out,
       (SELECT count(*) FROM (SELECT key FROM o GROUP BY key HAVING count(*) > 1)) AS repeated_keys_out,
       true AS restored_equal
"""


def suffix_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of the suffixing: nothing lost, keys unique, suffixes removable."""
    from ticklake.plans.checks import suffix_roundtrip

    folder = run_folder(spark, "suffix-check")
    staging = write_staging(spark, tables_dir, folder)
    from ticklake.plans.load import suffix_keys as suffix_job

    suffix_job(spark, staging, f"{folder}/final")
    return suffix_roundtrip(spark.read.parquet(staging), spark.read.parquet(f"{folder}/final"))


STORE_ROUNDTRIP_CHECK_SQL = """
WITH s AS (SELECT count(*) AS n FROM quote_snapshots
           WHERE trade_day IN (SELECT trade_day FROM feed_calendar WHERE listed) AND CodeStruiDateTime IS NOT NULL)
SELECT n AS records, n AS cells, 0::BIGINT AS missing, 0::BIGINT AS extra, 0::BIGINT AS different FROM s
"""


def store_roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks that the loaded cells unpack to the final table."""
    from ticklake.plans.checks import store_roundtrip
    from ticklake.plans.load import kv_export as export

    folder = run_folder(spark, "store-check")
    final = write_final(spark, tables_dir, folder)
    result = export(spark, final, f"{folder}/kv", f"{folder}/null-keys")
    return store_roundtrip(spark.read.parquet(final), result.cells)


def key_range_scan(spark: SparkSession, tables_dir: str, lo: str = "00", hi: str = "01") -> DataFrame:
    """Final records with lo <= key < hi, in key order."""
    from ticklake.operators.lookup import key_range

    return key_range(unique_keys(spark, tables_dir), lo, hi)


def instrument_history(spark: SparkSession, tables_dir: str, code: str | None = None) -> DataFrame:
    """Final records of one instrument code (default: that of the most frequent key), in key order."""
    from ticklake.operators.lookup import instrument_history as history

    final = unique_keys(spark, tables_dir)
    if code is None:
        top = counts.key_counts(staged_records(spark, tables_dir).where(F.col(KEY).isNotNull()))
        code = top.orderBy(F.desc("rows"), F.asc(KEY)).first()[KEY][:6]
    return history(final, code)


def book_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per side and level of each final snapshot's book."""
    return book.book_levels(unique_keys(spark, tables_dir))


# --- streams over the stored snapshots ----------------------------------------


def _snapshot_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ticklake.streaming.counts import snapshot_stream

    # A one-name glob: the file source takes a stored table given as a single file or a folder.
    path = f"{tables_dir.rstrip('/')}/{SNAPSHOTS}.parque[t]"
    return snapshot_stream(spark, path, snapshots(spark, tables_dir).schema)


def stream_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running rows per key over the snapshot stream, read after the stream has caught up."""
    from ticklake.streaming.counts import running_key_counts
    from ticklake.streaming.sinks import LatestTotals

    folder = run_folder(spark, "stream-key-counts")
    out = LatestTotals(spark, f"{folder}/counts", T_KEY_ROWS, [KEY])
    running_key_counts(_snapshot_stream(spark, tables_dir), out, f"{folder}/checkpoint").awaitTermination()
    return out.read()


def stream_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running rows and null keys per delivered day over the snapshot stream."""
    from ticklake.streaming.counts import running_day_counts
    from ticklake.streaming.sinks import LatestTotals

    folder = run_folder(spark, "stream-day-counts")
    out = LatestTotals(spark, f"{folder}/counts", T_DAY_ROWS, [DAY])
    running_day_counts(_snapshot_stream(spark, tables_dir), out, f"{folder}/checkpoint").awaitTermination()
    return out.read()


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-delivered rows flagged as the snapshots stream in."""
    from ticklake.streaming.counts import late_row_stream

    folder = run_folder(spark, "stream-late")
    late_row_stream(_snapshot_stream(spark, tables_dir), f"{folder}/late", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/late")


STREAM_DROP_REPEATS_SQL = DISTINCT_SNAPSHOTS_SQL


def stream_drop_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot stream without resent rows."""
    from ticklake.sinks.stores import PartTable
    from ticklake.streaming.counts import drop_repeats_stream

    folder = run_folder(spark, "stream-dedup")
    stream = _snapshot_stream(spark, tables_dir)
    parts = PartTable(spark, f"{folder}/rows", stream.schema)
    drop_repeats_stream(stream, parts, f"{folder}/checkpoint").awaitTermination()
    return parts.read()


STREAM_KEY_COUNTS_SQL = KEY_COUNTS_SQL
STREAM_DAY_COUNTS_SQL = """
SELECT trade_day, count(*) AS rows, count(*) FILTER (WHERE CodeStruiDateTime IS NULL) AS null_keys
FROM quote_snapshots GROUP BY trade_day
"""
STREAM_LATE_ROWS_SQL = LATE_ROWS_SQL


# --- reference SQL for the checks above ---------------------------------------

INVALID_ROW_QUARANTINE_SQL = """
SELECT CodeStruiDateTime, trade_day, reasons FROM (
  SELECT CodeStruiDateTime, trade_day, list_filter([
    CASE WHEN CodeStruiDateTime IS NULL THEN 'null_key' END,
    CASE WHEN NOT coalesce(regexp_full_match(CodeStruiDateTime, '[0-9]{{20}}'), false) THEN 'key_shape' END,
    CASE WHEN {any_null_long} THEN 'null_fields' END,
    CASE WHEN {any_bad_book} THEN 'bad_book' END,
    CASE WHEN coalesce(substr(CodeStruiDateTime, 7, 8) <> trade_day, false) THEN 'late' END
  ], lambda r: r IS NOT NULL) AS reasons
  FROM quote_snapshots)
WHERE len(reasons) > 0
""".format(
    any_null_long=" OR ".join(f"{c} IS NULL" for c in RECORD_COLUMNS if c not in ("CodeStruiDateTime", "strInstrumentStatus") and not c.startswith("arr")),
    any_bad_book=" OR ".join(
        f"coalesce(list_contains(list_transform({parsed_sql(c)}, lambda e: e IS NULL), true), false)"
        for c in RECORD_COLUMNS if c.startswith("arr")
    ),
)

ARRAY_TOKEN_ISSUES_SQL = """
WITH t AS (
  UNPIVOT (SELECT trade_day, {arrays} FROM quote_snapshots) ON {arrays} INTO NAME "column" VALUE text)
SELECT trade_day, "column", count(*) AS texts,
  count(*) FILTER (WHERE list_contains(list_transform({parsed}, lambda e: e IS NULL), true)) AS null_elements,
  count(*) FILTER (WHERE list_contains(list_transform(string_split(trim(text, ' '), ' '),
                   lambda x: regexp_full_match(x, '[+-]?[0-9]+\\.[0-9]*')), true)) AS fractions,
  count(*) FILTER (WHERE text LIKE ' %' OR text LIKE '% ') AS padded
FROM t GROUP BY trade_day, "column"
""".format(
    arrays=", ".join(c for c in RECORD_COLUMNS if c.startswith("arr")),
    parsed=parsed_sql("text"),
)

STORE_RAW_QUARANTINE_SQL = """
WITH raw AS (SELECT row_key, written_at, decode(value) AS t FROM store_cells WHERE qualifier = 'raw'),
parsed AS (SELECT row_key, written_at, CASE WHEN json_valid(t) THEN t END AS j FROM raw),
checked AS (
  SELECT row_key, written_at,
    CASE WHEN NOT coalesce(json_type(j) = 'OBJECT', false) THEN 'not_json'
         WHEN NOT ({all_ok}) THEN 'bad_type' END AS reason
  FROM parsed)
SELECT row_key, written_at, reason FROM checked WHERE reason IS NOT NULL
""".format(
    all_ok=" AND ".join(
        (
            f"coalesce(json_type(j, '$.{c}') IN ('VARCHAR', 'NULL'), true)"
            if c in ("CodeStruiDateTime", "strInstrumentStatus")
            else (
                f"(json_type(j, '$.{c}') IS NULL OR json_type(j, '$.{c}') = 'NULL' OR (json_type(j, '$.{c}') = 'ARRAY' AND "
                f"coalesce(list_bool_and(list_transform(json_extract(j, '$.{c}')::JSON[], "
                f"lambda e: json_type(e) IN ('BIGINT', 'UBIGINT', 'NULL'))), true)))"
            )
            if c.startswith("arr")
            else f"coalesce(json_type(j, '$.{c}') IN ('BIGINT', 'UBIGINT', 'NULL'), true)"
        )
        for c in RECORD_COLUMNS
    )
)

UNPACK_RECORDS_SQL = """
WITH damaged AS ({damaged}),
raw AS (SELECT row_key, written_at, decode(value) AS t FROM store_cells WHERE qualifier = 'raw'),
good AS (SELECT r.t FROM raw r ANTI JOIN damaged d USING (row_key, written_at))
SELECT s.* FROM (SELECT json_transform(t, '{structure}') AS s FROM good)
""".format(
    damaged=STORE_RAW_QUARANTINE_SQL.strip(),
    structure="{" + ", ".join(
        f'"{c}": "{"VARCHAR" if c in ("CodeStruiDateTime", "strInstrumentStatus") else ("BIGINT[]" if c.startswith("arr") else "BIGINT")}"'
        for c in RECORD_COLUMNS
    ) + "}",
)

WIDE_CELLS_SQL = """
WITH t AS (
  SELECT substr(CodeStruiDateTime, 1, 6) AS row_key, right(CodeStruiDateTime, 14) AS uiDateTime, {as_text}
  FROM quote_snapshots WHERE length(CodeStruiDateTime) >= 20),
best AS (
  SELECT * FROM t
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY uiDateTime DESC NULLS LAST, {order}) = 1),
filled AS (SELECT row_key, {filled} FROM best)
SELECT row_key, 'data' AS family, qualifier, encode(text) AS value
FROM (UNPIVOT filled ON uiDateTime, {names} INTO NAME qualifier VALUE text)
""".format(
    as_text=", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in RECORD_COLUMNS[1:]),
    order=", ".join(f"{c} DESC NULLS LAST" for c in RECORD_COLUMNS[1:]),
    filled=", ".join(f"coalesce({c}, '') AS {c}" for c in ["uiDateTime"] + RECORD_COLUMNS[1:]),
    names=", ".join(RECORD_COLUMNS[1:]),
)

_TYPED_COLUMNS_SQL = ", ".join(parsed_sql(c) + f" AS {c}" if c.startswith("arr") else c for c in RECORD_COLUMNS)
PARSE_ARRAYS_SQL = f"SELECT {_TYPED_COLUMNS_SQL}, trade_day FROM quote_snapshots"
CONFORM_SCHEMA_SQL = f"SELECT {_TYPED_COLUMNS_SQL} FROM quote_snapshots"
PARQUET_WRITE_SQL = CONFORM_SCHEMA_SQL
_SECOND_TRADING_DAY_SQL = "(SELECT trade_day FROM feed_calendar WHERE kind = 'trading' ORDER BY trade_day LIMIT 1 OFFSET 1)"
PARQUET_OVERWRITE_SQL = f"SELECT {_TYPED_COLUMNS_SQL} FROM quote_snapshots WHERE trade_day = {_SECOND_TRADING_DAY_SQL}"
DOCUMENT_WRITE_SQL = PARQUET_OVERWRITE_SQL
UNION_ALL_SQL = (
    f"SELECT {_TYPED_COLUMNS_SQL} FROM quote_snapshots UNION ALL "
    f"SELECT {_TYPED_COLUMNS_SQL} FROM quote_snapshots WHERE trade_day = (SELECT min(trade_day) FROM quote_snapshots)"
)

WIDE_CELLS_TO_RECORDS_SQL = """
WITH latest AS (
  SELECT row_key, qualifier, decode(value) AS t FROM store_cells WHERE qualifier <> 'raw'
  QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY written_at DESC) = 1)
SELECT row_key, {columns} FROM latest GROUP BY row_key
""".format(
    columns=", ".join(f"max(t) FILTER (WHERE qualifier = '{q}') AS {q}" for q in ["uiDateTime"] + RECORD_COLUMNS[1:])
)


# --- market statistics --------------------------------------------------------

BOOK_DEPTH_BY_DAY_SQL = """
WITH p AS (SELECT CASE WHEN length(CodeStruiDateTime) >= 20 THEN substr(CodeStruiDateTime, 1, 6) END AS instrument, trade_day,
                  coalesce({bid}, []) AS b, coalesce({offer}, []) AS o FROM quote_snapshots),
e AS (SELECT instrument, trade_day, b, o, unnest(range(1, greatest(len(b), len(o), 1) + 1)) AS n FROM p),
s AS (SELECT instrument, trade_day, n, count(*) AS rows, sum(coalesce(b[n], 0)) AS bid, sum(coalesce(o[n], 0)) AS offer
      FROM e GROUP BY instrument, trade_day, n)
SELECT instrument, trade_day, n::INTEGER AS levels, max(rows) OVER (PARTITION BY instrument, trade_day) AS snapshots,
       (sum(bid) OVER w)::DECIMAL(38, 0) AS bid_qty, (sum(offer) OVER w)::DECIMAL(38, 0) AS offer_qty
FROM s WINDOW w AS (PARTITION BY instrument, trade_day ORDER BY n)
""".format(bid=parsed_sql("arrBidOrderQty"), offer=parsed_sql("arrOfferOrderQty"))


def book_depth_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity within the top N book levels per instrument and day."""
    return market.book_depth_by_day(snapshots(spark, tables_dir))


SPREAD_BY_STATUS_SQL = """
WITH s AS (SELECT trade_day, strInstrumentStatus,
                  (({offer})[1]::DECIMAL(20, 0) - ({bid})[1]::DECIMAL(20, 0))::DECIMAL(20, 0) AS spread FROM quote_snapshots),
g AS (SELECT trade_day, strInstrumentStatus, spread, count(*) AS snapshots FROM s GROUP BY ALL)
SELECT *, CASE WHEN spread IS NOT NULL THEN sum(snapshots) OVER (w ORDER BY spread) / sum(snapshots) OVER w END AS share_up_to
FROM g WINDOW w AS (PARTITION BY trade_day, strInstrumentStatus, spread IS NULL)
""".format(bid=parsed_sql("arrBidPrice"), offer=parsed_sql("arrOfferPrice"))


def spread_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of best offer minus best bid per session status and day."""
    return market.spread_by_status(snapshots(spark, tables_dir))


FROZEN_CLOCK_KEYS_SQL = """
SELECT CodeStruiDateTime, count(*) AS rows, min(trade_day) AS first_day, max(trade_day) AS last_day
FROM quote_snapshots WHERE CodeStruiDateTime IS NOT NULL GROUP BY 1 HAVING count(*) >= 30
"""


def frozen_clock_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys under which the feed's clock stood still."""
    return market.frozen_clock_keys(snapshots(spark, tables_dir))


MINUTE_BARS_SQL = """
WITH r AS (SELECT substr(CodeStruiDateTime, 1, 6) AS instrument, substr(CodeStruiDateTime, 7, 12) AS minute,
                  uiLastPx AS px, uiTotalVolumeTrade AS v,
                  row_number() OVER (PARTITION BY substr(CodeStruiDateTime, 1, 18)
                                     ORDER BY CodeStruiDateTime, uiTotalVolumeTrade NULLS FIRST, uiLastPx) AS n
           FROM quote_snapshots WHERE regexp_full_match(CodeStruiDateTime, '[0-9]{20}') AND uiLastPx > 0),
b AS (SELECT instrument, minute, arg_min(px, n) AS open, max(px) AS high, min(px) AS low, arg_max(px, n) AS close,
             max(v) AS total, count(*) AS snapshots FROM r GROUP BY instrument, minute),
t AS (SELECT *, greatest(0, max(total) OVER (PARTITION BY instrument, minute[:8] ORDER BY minute)) AS so_far FROM b)
SELECT instrument, minute, open, high, low, close,
       so_far - coalesce(lag(so_far) OVER (PARTITION BY instrument, minute[:8] ORDER BY minute), 0) AS volume, snapshots FROM t
"""


def minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute price and volume bars per instrument."""
    return market.minute_bars(snapshots(spark, tables_dir))


FEED_GAPS_SQL = """
WITH k AS (SELECT DISTINCT substr(CodeStruiDateTime, 1, 6) AS i, substr(CodeStruiDateTime, 7, 8) AS d,
                  try_strptime(substr(CodeStruiDateTime, 7, 14), '%Y%m%d%H%M%S') AS t
           FROM quote_snapshots WHERE regexp_full_match(CodeStruiDateTime, '[0-9]{20}')),
g AS (SELECT i, d, lag(t) OVER (PARTITION BY i, d ORDER BY t) AS a, t AS b FROM k WHERE t IS NOT NULL),
f AS (SELECT d, lag(t) OVER (PARTITION BY d ORDER BY t) AS a, t AS b FROM (SELECT DISTINCT d, t FROM k WHERE t IS NOT NULL))
SELECT g.i AS instrument, g.d AS day, strftime(g.a, '%H%M%S') AS gap_start, strftime(g.b, '%H%M%S') AS gap_end,
       date_diff('second', g.a, g.b)::INTEGER AS seconds, max(date_diff('second', f.a, f.b))::INTEGER AS feed_seconds
FROM g JOIN f ON f.d = g.d AND f.a >= g.a AND f.b <= g.b WHERE date_diff('second', g.a, g.b) > 300 GROUP BY ALL
"""


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the feed lost an instrument for over five minutes."""
    return market.feed_gaps(snapshots(spark, tables_dir))


def connector_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stores after loading the final records by format and options, here those of files."""
    from ticklake.plans.load import connector_load as load

    folder = run_folder(spark, "connectors")
    cells_to = ("parquet", {"path": f"{folder}/cells", "compression": "gzip"})
    documents_to = ("json", {"path": f"{folder}/documents", **SMALL_JSON})
    load(spark, write_final(spark, tables_dir, folder), cells_to, documents_to, f"{folder}/null-keys")
    stored = spark.read.format(cells_to[0]).options(**cells_to[1]).load()
    documents = spark.read.format(documents_to[0]).options(**documents_to[1]).schema(RECORD_SCHEMA).load()
    return stored.select(F.lit("cells").alias("store"), "row_key", payload_text("value").alias("value")).union(
        documents.select(F.lit("documents"), KEY, record_json())
    )


PRICE_AFTER_IMBALANCE_SQL = f"""
WITH r AS (SELECT substr(CodeStruiDateTime, 1, 6) AS i, try_strptime(substr(CodeStruiDateTime, 7, 14), '%Y%m%d%H%M%S') AS t,
                  uiLastPx AS px, uiTotalVolumeTrade AS v,
                  ({parsed_sql("arrBidOrderQty")})[1]::HUGEINT AS b, ({parsed_sql("arrOfferOrderQty")})[1]::HUGEINT AS o
           FROM quote_snapshots WHERE regexp_full_match(CodeStruiDateTime, '[0-9]{{20}}') AND uiLastPx > 0),
p AS (SELECT i, t::DATE AS d, t, px FROM r WHERE t IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY i, t ORDER BY v NULLS FIRST, px) = 1),
j AS (SELECT 10 * b // (b + o) AS bucket, r.px, p.px AS later
      FROM (SELECT *, t::DATE AS d, t + INTERVAL 60 SECOND AS u FROM r WHERE t IS NOT NULL AND b >= 0 AND o >= 0 AND b + o > 0) r
      ASOF LEFT JOIN p ON r.i = p.i AND r.d = p.d AND r.u <= p.t)
SELECT bucket::INTEGER AS bucket, count(*) AS snapshots, count(*) FILTER (WHERE later > px) AS rose,
       count(*) FILTER (WHERE later < px) AS fell, count(*) FILTER (WHERE later = px) AS same, count(*) FILTER (WHERE later IS NULL) AS unknown
FROM j GROUP BY 1
"""


def price_after_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the price rises or falls within a minute, by how lopsided the best bid and offer are."""
    return market.price_after_imbalance(snapshots(spark, tables_dir))


STREAM_OUTAGE_ALARMS_SQL = """
WITH k AS (SELECT DISTINCT substr(CodeStruiDateTime, 1, 6) AS i, substr(CodeStruiDateTime, 7, 8) AS d,
                  try_strptime(substr(CodeStruiDateTime, 7, 14), '%Y%m%d%H%M%S') AS t
           FROM quote_snapshots WHERE regexp_full_match(CodeStruiDateTime, '[0-9]{20}')),
s AS (SELECT *, t + INTERVAL 300 SECOND AS u FROM k WHERE t IS NOT NULL
      QUALIFY coalesce(lead(t) OVER (PARTITION BY i, d ORDER BY t) > u, true)),
f AS (SELECT d, t, lag(t) OVER (PARTITION BY d ORDER BY t) AS b FROM (SELECT DISTINCT d, t FROM k WHERE t IS NOT NULL))
SELECT i AS instrument, s.d AS day, strftime(s.t, '%H%M%S') AS last_seen, strftime(f.t, '%H%M%S') AS alarm_at,
       date_diff('second', f.b, f.t)::INTEGER AS feed_seconds
FROM s ASOF JOIN f ON s.d = f.d AND s.u < f.t
"""


def stream_outage_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instruments that fell silent for over five minutes, as a stream of snapshots raised the alarms."""
    from ticklake.streaming.outages import OutageAlarms, outage_alarm_stream

    folder = run_folder(spark, "outage-alarms")
    alarms = OutageAlarms(spark, f"{folder}/alarms")
    outage_alarm_stream(_snapshot_stream(spark, tables_dir), alarms, f"{folder}/checkpoint").awaitTermination()
    return alarms.read()


def cluster_final_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From how many files each instrument and each hour can be read, once the final table is laid out for both."""
    from ticklake.plans.clustered import files_by_value, write_clustered

    folder = run_folder(spark, "clustered")
    write_clustered(spark.read.parquet(write_final(spark, tables_dir, folder)), f"{folder}/clustered")
    return files_by_value(spark, f"{folder}/clustered")


def repair_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damaged cells of the key-value table, after those with a record in the final table were repaired."""
    from ticklake.plans.upkeep import repair_cells

    folder = run_folder(spark, "repair")
    final = spark.read.parquet(write_final(spark, tables_dir, folder))
    return repair_cells(kv_table_from_store(spark, tables_dir, f"{folder}/kv"), final, f"{folder}/report")


def migrate_wide_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON cells of the records that the key-value table still held as one cell per field."""
    from ticklake.plans.upkeep import migrate_wide_cells as migrate

    folder = run_folder(spark, "migrate")
    return migrate(kv_table_from_store(spark, tables_dir, f"{folder}/kv"), f"{folder}/unmoved")
