"""Session-level helpers: the shared work folder and Hadoop file-system access."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Folder for staged tables and checkpoints, from ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor can
    reach, so it is read from the session. Only a local-mode session without
    the setting gets a private folder of its own (and the checkpoint dir is
    pointed there too).
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if id(sc) in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[id(sc)]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="marquee-")
    sc.setCheckpointDir(folder + "/checkpoints")
    _LOCAL_FALLBACK[id(sc)] = folder
    return folder


def hadoop_fs(spark: SparkSession, path: str):
    """Return (FileSystem, Path) for ``path`` through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def files_of(spark: SparkSession, path: str) -> list[tuple[int, str, int]]:
    """(modification time, path, size) of a file, or of all files in a folder, the oldest first."""
    fs, jpath = hadoop_fs(spark, path)
    found, folders = [], [jpath]
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                found.append((status.getModificationTime(), status.getPath().toString(), status.getLen()))
    return sorted(found)


def path_signature(spark: SparkSession, path: str) -> str:
    """Text that changes when any file under ``path`` is added, removed or rewritten."""
    return f"{path}:{hashlib.sha1(repr(files_of(spark, path)).encode()).hexdigest()}"
