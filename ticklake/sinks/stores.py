"""Key-value cell tables and document collections kept as versioned folders.

A store is a folder of versions, ``<root>/version-00000001``, ... .  A
version is complete when Spark's job commit has written its ``_SUCCESS``
marker; the current content is the newest complete version.  Every change
writes a new version from the current one, so a plan never overwrites what it
reads, a failed or stopped write leaves the current content as it was, and a
rerun simply writes the next version.

A live key-value or document store is reached through its Spark connector
instead, see :mod:`ticklake.sinks.connectors`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.operators.cells import CELL_COLUMNS, CELL_ID, FAMILY, require_unique_cells
from ticklake.schema import KEY, RECORD_SCHEMA
from ticklake.sinks.parquet import write_new_parquet
from ticklake.sinks.paths import child_dirs, exists

_PREFIX = "version-"

#: JSON text repeats its field names in every row; even the fastest compression leaves a quarter of it.
SMALL_JSON = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_COMPRESSION = {"json": SMALL_JSON, "parquet": {"compression": "zstd"}}

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType(), True),
        T.StructField("family", T.StringType(), True),
        T.StructField("qualifier", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)


class VersionedTable:
    """A folder of Parquet (or JSON) versions; the newest complete one is current."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.schema = schema

    def _versions(self) -> list[int]:
        names = child_dirs(self.spark, self.root)
        return sorted(int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit())

    def _path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:08d}"

    def complete_paths(self) -> list[str]:
        """The folders of all complete versions, oldest first."""
        return [p for p in map(self._path, self._versions()) if exists(self.spark, f"{p}/_SUCCESS")]

    def current_path(self) -> str | None:
        for v in reversed(self._versions()):
            if exists(self.spark, f"{self._path(v)}/_SUCCESS"):
                return self._path(v)
        return None

    def next_path(self) -> str:
        """The folder that the next version will have."""
        return self._path(max(self._versions(), default=0) + 1)

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame:
        """The current content; an empty table of ``schema`` when nothing is committed."""
        path = self.current_path()
        if path is None:
            if self.schema is None:
                raise FileNotFoundError(f"no complete version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.format(self.fmt).load(path)

    def commit(self, df: DataFrame, sort_by: Sequence[str] = (), in_ranges: bool = False) -> str:
        """Write ``df`` as the next version and return its path.

        With ``sort_by`` the version is range-partitioned and sorted by those
        columns, so lookups by them prune files.  ``in_ranges`` says that the
        partitions of ``df`` hold ranges of them already, so rows stay where they are.
        """
        path = self.next_path()
        if sort_by:
            df = df.sortWithinPartitions(*sort_by) if in_ranges else df.orderBy(*sort_by)
        df.write.mode("errorifexists").format(self.fmt).options(**_COMPRESSION.get(self.fmt, {})).save(path)
        return path


class PartTable:
    """A table that grows by named parts, numbered in the order in which they first came.

    A part is written once: adding it again changes nothing.  Parts are added by one job
    at a time: a part may build on all earlier ones, so two at once could not both be right.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def parts(self) -> list[str]:
        return [n for n in child_dirs(self.spark, self.root) if n[:8].isdigit()]

    def part(self, name: str) -> str:
        """The folder name of part ``name``: the one it has, else the next free one."""
        known = self.parts()
        return next((n for n in known if n[9:] == name), f"{len(known):08d}-{name}")

    def add(self, part: str, rows: Callable[[], DataFrame]) -> None:
        """Write a part, unless it is complete already."""
        table = VersionedTable(self.spark, f"{self.root}/{part}")
        if not table.exists():
            table.commit(rows().select(*self.schema.fieldNames()))

    def versions(self, part: str) -> VersionedTable:
        """The versions of a part; the newest complete one counts."""
        return VersionedTable(self.spark, f"{self.root}/{part}", schema=self.schema)

    def read(self, before: str | None = None) -> DataFrame:
        """All rows, or those of the parts before ``before``."""
        return self._read([n for n in self.parts() if before is None or n < before])

    def read_part(self, part: str) -> DataFrame:
        return self._read([part])

    def _read(self, names: Sequence[str]) -> DataFrame:
        paths = [p for p in (VersionedTable(self.spark, f"{self.root}/{n}").current_path() for n in names) if p]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class CellTable(VersionedTable):
    """A key-value table of cells ``(row_key, family, qualifier, value)``.

    Its content is the current version and the batches appended to it since, the
    latest write of a cell winning.  A batch may also say that cells are gone.
    """

    def __init__(self, spark: SparkSession, root: str, families: Sequence[str] = (FAMILY,)):
        super().__init__(spark, root, "parquet", CELL_SCHEMA)
        self.families = list(families)

    def check(self, cells: DataFrame) -> None:
        """Raise if the batch uses an unknown family or addresses a cell twice."""
        self._checked(cells)

    def _checked(self, cells: DataFrame) -> DataFrame:
        batch = cells.select(*CELL_COLUMNS)
        unknown = batch.where(~F.col("family").isin(self.families)).limit(1).collect()
        if unknown:
            raise ValueError(f"cell family {unknown[0]['family']!r} is not one of {self.families}")
        require_unique_cells(batch)
        return batch

    def _appended(self) -> PartTable:
        schema = T.StructType([*CELL_SCHEMA.fields, T.StructField("_batch", T.LongType()), T.StructField("_gone", T.BooleanType())])
        return PartTable(self.spark, f"{self.current_path() or self._path(0)}-appended", schema)

    def read(self) -> DataFrame:
        """The current cells."""
        cells, appended = super().read(), self._appended()
        if not appended.parts():
            return cells
        writes = cells.select(*CELL_COLUMNS, F.lit(-1).cast("long").alias("_batch"), F.lit(None).cast("boolean").alias("_gone")).unionByName(appended.read())
        # Nearly every cell was written once: an aggregate would sort all values before it moves them, for nothing.
        latest = writes.withColumn("_last", F.max("_batch").over(Window.partitionBy(*CELL_ID)))
        return latest.where("_batch = _last and _gone is not true").select(*CELL_COLUMNS)

    def has_batch(self, name: str) -> bool:
        """Whether batch ``name`` was appended completely."""
        appended = self._appended()
        return appended.versions(appended.part(name)).exists()

    def append(self, cells: DataFrame, name: str, gone: DataFrame | None = None) -> None:
        """Put ``cells`` as batch ``name`` without rewriting the others; a batch put before is left alone.

        ``gone`` names cells (row_key, family, qualifier) to delete, none of them among ``cells``.
        """
        appended = self._appended()
        part = appended.part(name)

        def batch() -> DataFrame:
            puts = self._checked(cells).withColumn("_gone", F.lit(False))
            if gone is not None:
                puts = puts.unionByName(gone.select(*CELL_ID, F.lit(None).cast("binary").alias("value"), F.lit(True).alias("_gone")))
            return puts.withColumn("_batch", F.lit(int(part[:8])).cast("long"))

        appended.add(part, batch)

    def replace(self, cells: DataFrame, checked: bool = False, in_ranges: bool = False) -> str:
        """Make the table hold exactly ``cells`` (a drop and recreate with the same families).

        The batch is checked first (unless ``checked`` says the caller did);
        the previous content stays current until the new version commits.
        """
        batch = cells.select(*CELL_COLUMNS) if checked else self._checked(cells)
        return self.commit(batch, sort_by=CELL_ID, in_ranges=in_ranges)

    def upsert(self, cells: DataFrame, current: DataFrame | None = None) -> str:
        """Put ``cells``: addressed cells are replaced, all others kept.

        The merge is an anti-join of the current cells with the batch on the
        cell coordinates, plus the batch; the result is written as a new
        version, never over the one being read.
        """
        batch = self._checked(cells)
        existing = (current if current is not None else self.read()).select(*CELL_COLUMNS)
        kept = existing.join(batch.select(*CELL_ID), CELL_ID, "left_anti")
        return self.commit(kept.unionByName(batch), sort_by=CELL_ID)


class DocumentCollection(VersionedTable):
    """A collection of record documents stored as compressed JSON lines; null fields are absent."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = RECORD_SCHEMA):
        super().__init__(spark, root, "json", schema)

    def replace(self, records: DataFrame) -> str:
        """Make the collection hold exactly one document per row of ``records``."""
        return self.commit(records.select(*self.schema.fieldNames()))

    def upsert(self, records: DataFrame, quarantine_path: str, key: str = KEY) -> str:
        """Merge ``records`` by ``key``: same-key documents replaced, the rest kept.

        The batch's null-key records are not merged but written to the new table
        ``quarantine_path`` first.  A key held twice in the batch is refused.
        Returns the new version's path.
        """
        batch = records.where(F.col(key).isNotNull()).select(*self.schema.fieldNames())
        repeated = batch.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
        if repeated:
            raise ValueError(f"batch holds a key more than once: {[r[key] for r in repeated]}")
        write_new_parquet(records.where(F.col(key).isNull()), quarantine_path)
        current = self.read()
        # Null-key documents never match a key; they bypass the join so that
        # many of them do not gather in one shuffle partition.
        kept = current.where(F.col(key).isNotNull()).join(batch.select(key), key, "left_anti")
        kept = kept.unionByName(current.where(F.col(key).isNull()))
        return self.commit(kept.unionByName(batch))
