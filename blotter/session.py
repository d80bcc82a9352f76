"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Read and print times as UTC wall clock.

    Occurrence times are local wall-clock text without a zone; parsing them in
    a zone with daylight saving would skip or repeat hours, so every job runs
    with a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's checkpoint directory or ``spark.checkpoint.dir``.
    Only a local session without either gets a fresh folder of its own; a
    cluster must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="blotter-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The folder for outputs that later applications read again.

    This is ``spark.checkpoint.dir`` itself. Spark gives each application a
    folder of its own below it, which serves where the setting is missing.
    """
    own = checkpoint_root(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or own).rstrip("/")


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of ``path``, and the path as that system takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a folder beside ``path`` and move it there when done,
    so that other applications see all of it or nothing. If another one was
    faster, its folder stays and this one is dropped."""
    staged = f"{path}-{uuid.uuid4().hex[:12]}"
    write(staged)
    fs, source = file_system(spark, staged)
    _, target = file_system(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        fs.delete(source, True)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run's output."""
    root = checkpoint_root(spark)
    return f"{root}/blotter-{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local helpers can open the path."""
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def input_fingerprint(spark: SparkSession, path: str, *extra: str) -> str:
    """A short key for the current version of the data at ``path``: its
    location, total size, file count and modification time."""
    fs, p = file_system(spark, path)
    parts = [str(fs.makeQualified(p).toString()), *extra]
    if fs.exists(p):
        summary = fs.getContentSummary(p)
        parts += [str(summary.getLength()), str(summary.getFileCount()), str(fs.getFileStatus(p).getModificationTime())]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
