"""Small file-system queries through Hadoop's FileSystem, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs, hpath = _fs_path(spark, path)
    return str(fs.makeQualified(hpath))


def under(spark: SparkSession, path: str, folder: str) -> bool:
    """True when ``path`` is ``folder`` or lies inside it."""
    p, f = qualified(spark, path).rstrip("/"), qualified(spark, folder).rstrip("/")
    return p == f or p.startswith(f + "/")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and Spark runs in local mode, a temporary folder is set as
    the checkpoint folder; on a cluster an unset folder is an error, since a
    machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    import tempfile

    root = tempfile.mkdtemp(prefix="ticklake-")
    spark.sparkContext.setCheckpointDir(root)
    return root
