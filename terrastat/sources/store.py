"""Versioned table folders: atomic replacement without deleting anything.

A derived table lives under a root folder as ``version=<id>`` sub-folders.
Each write goes to a new version; Spark's output committer writes the
``_SUCCESS`` marker only when the whole job has committed, and readers take the
latest version that has the marker. A reader therefore sees the previous
table or the new one, never half a write, and no earlier version is removed
(retention of old versions is left to the operator).

Folders are listed through the Hadoop file-system API of the session, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from terrastat.session import checkpoint_dir

VERSION_PREFIX = "version="
OUTPUT_SETTING = "spark.terrastat.output.dir"


def output_root(spark: SparkSession, name: str) -> str:
    """Root folder of a derived table.

    Taken from ``spark.terrastat.output.dir`` when set, else a folder inside
    the shared checkpoint folder of the cluster.
    """
    base = spark.conf.get(OUTPUT_SETTING, None) or os.path.join(checkpoint_dir(spark), "tables")
    return os.path.join(base, name)


def new_version_id() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its file system: one text for each folder, on disks and object stores."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files under ``paths`` (relative name, size, modification time).

    It changes when a file is added, removed or rewritten, so outputs derived
    from these inputs (saved models) are not reused after the input changed.
    The listing is the one Spark makes anyway to read the files.
    """
    digest = hashlib.sha1()
    for path in paths:
        fs, p = _fs(spark, path)
        digest.update(path.encode())
        if not fs.exists(p):
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        for name, size, mtime in sorted(entries):
            digest.update(f"{name}\t{size}\t{mtime}\n".encode())
    return digest.hexdigest()[:16]


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders under ``root`` whose write has committed, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(name)
    return sorted(out)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return os.path.join(root, versions[-1]) if versions else None


def write_version(
    df: DataFrame,
    root: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    version_id: str | None = None,
) -> str:
    """Write ``df`` as a new committed version under ``root``; return its path.

    Passing the same ``version_id`` again after a committed write is a no-op,
    which makes a retried job idempotent. Each attempt writes its own folder,
    named by the time and then the id, so versions sort by time whatever their
    ids are, an attempt that died half-way is never reused and nothing has to be
    deleted.
    """
    spark = df.sparkSession
    name = new_version_id()
    if version_id is not None:
        for written in committed_versions(spark, root):
            if written.partition("~")[2] == version_id:
                return os.path.join(root, written)
        name = f"{name}~{version_id}"
    path = os.path.join(root, f"{VERSION_PREFIX}{name}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return path


def read_latest(spark: SparkSession, root: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read the latest committed version of a table."""
    path = latest_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
