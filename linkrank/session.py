"""Where jobs keep their intermediate and output tables.

Jobs cut lineage and keep restartable state in the shared folder the cluster
names in ``spark.checkpoint.dir``.  That setting is read from the running
session; only a local session without it gets a fresh private folder, so that
tests and one-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a local master without a configured folder, a new private folder is
    made and registered so that ``DataFrame.checkpoint()`` works.  On a
    cluster the setting must come from the cluster configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="linkrank-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job, inside the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/linkrank/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind a ``file:`` URI or bare path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):] if not path.startswith("file://") else path[len("file://"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_versions(spark: SparkSession, files: list[str]) -> list[str]:
    """Name, size and time of change of each file, given by URI."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def version(uri: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        status = path.getFileSystem(conf).getFileStatus(path)
        return f"{uri} {status.getLen()} {status.getModificationTime()}"

    # A large dump has very many files, and each answer takes a moment.
    with ThreadPoolExecutor(32) as pool:
        return list(pool.map(version, files))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` finished (its _SUCCESS marker exists)."""
    marker, fs = _fs_path(spark, f"{folder.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(marker))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, on whatever file system it names."""
    place, fs = _fs_path(spark, path)
    return bool(fs.exists(place) and fs.getFileStatus(place).isDirectory())


def remove_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder this run wrote itself and no longer needs."""
    path, fs = _fs_path(spark, folder)
    fs.delete(path, True)
