"""Versioned, atomically published tables on shared storage.

A job writes each output into a staging folder it creates for that run and
then renames the folder to ``<table>/version=<run id>``.  The rename is the
commit: readers pick the newest ``version=`` folder, so they never see a
half-written table, and a rerun publishes a newer complete version instead of
overwriting files in place.  Earlier versions are left for the operator's
retention policy; the library never deletes what an earlier run wrote.

File-system calls go through the Hadoop ``FileSystem`` of the session, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="
STAGING_PREFIX = "_staging-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``, sorted."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not publish {src} as {dst}")


def remove(spark: SparkSession, path: str, keep_name: bool = False) -> None:
    """Delete a folder that the caller wrote in this run; ``keep_name`` leaves it
    empty, as a record of its name."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
    if keep_name:
        fs.mkdirs(p)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short id of input files from their paths, sizes and modification
    times (metadata only; a folder counts by all files in it), to key outputs derived from them."""
    h = hashlib.sha1()
    for path in paths:
        fs, p = _fs(spark, path)
        h.update(path.encode())
        if fs.exists(p):
            files = fs.listFiles(p, True)
            found = []
            while files.hasNext():
                s = files.next()
                found.append(f"{s.getPath()}:{s.getLen()}:{s.getModificationTime()}")
            h.update("\n".join(sorted(found)).encode())
    return h.hexdigest()[:16]


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def most_files(spark: SparkSession, pattern: str) -> int:
    """The largest number of data files in one of the folders that match ``pattern``;
    1 if there is none."""
    fs, p = _fs(spark, pattern)
    counts = [sum(s.isFile() and s.getPath().getName()[0] not in "_." for s in fs.listStatus(found.getPath()))
              for found in fs.globStatus(p) or [] if found.isDirectory()]
    return max([1, *counts])


def date_files(spark: SparkSession, folders: list[str]) -> None:
    """Date the files of ``folders`` a second apart, in the order of the folders and
    then of names, so that a stream reads them in that order."""
    files = []
    for folder in folders:
        fs, p = _fs(spark, folder)
        files += sorted((s.getPath() for s in fs.listStatus(p) if s.isFile()), key=lambda path: path.getName())
    now = int(time.time())
    for i, path in enumerate(files):
        fs.setTimes(path, 1000 * (now - len(files) + i), -1)


def publish(spark: SparkSession, table_root: str, run_id: str,
            write: Callable[[str], None], prefix: str = VERSION_PREFIX) -> str:
    """Run ``write(staging_path)`` and commit the result as version
    ``run_id`` of ``table_root``; returns the published path.  A version that
    is already published is kept as it is (publishing is idempotent), and
    every attempt stages into a folder of its own."""
    final = f"{table_root}/{prefix}{run_id}"
    if exists(spark, final):
        return final
    staging = f"{table_root}/{STAGING_PREFIX}{run_id}-{uuid.uuid4().hex[:8]}"
    write(staging)
    rename(spark, staging, final)
    return final


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    versions = list_dirs(spark, table_root, VERSION_PREFIX)
    return f"{table_root}/{versions[-1]}" if versions else None


def write_parquet(df: DataFrame) -> Callable[[str], None]:
    return lambda path: df.write.mode("errorifexists").parquet(path)


def publish_table(df: DataFrame, table_root: str, run_id: str) -> DataFrame:
    """Publish ``df`` as a version of ``table_root`` and return it read back."""
    path = publish(df.sparkSession, table_root, run_id, write_parquet(df))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_latest(spark: SparkSession, table_root: str, schema=None) -> DataFrame:
    path = latest_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
