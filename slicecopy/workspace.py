"""Shared working storage for jobs that write tables.

Jobs write their targets, staging tables and checkpoints under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage visible to every
executor).  Each run takes a fresh sub-folder, so runs never overwrite each
other.  Only a local-mode session without that setting gets a private temporary
folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage visible to all executors"
            )
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    # setCheckpointDir adds a unique sub-folder; report the folder actually used.
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All paths that match a pattern, in one request to the file system."""
    fs, hpath = _fs_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hpath) or []]


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder that this run wrote to a place where nothing is yet."""
    fs, hsource = _fs_path(spark, source)
    htarget = _fs_path(spark, target)[1]
    fs.mkdirs(htarget.getParent())
    if fs.exists(htarget) or not fs.rename(hsource, htarget):
        raise OSError(f"cannot move {source} to {target}")
