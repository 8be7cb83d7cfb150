"""Stage a table once and reuse the complete copy.

A table is written under ``<root>/<name>/<attempt>/``. Spark's file committer
writes ``_SUCCESS`` only after every task of the write has committed, so a
folder with that marker is a complete copy and a folder without it (a run that
stopped half way) is never read. A later run writes a fresh attempt next to it
instead of deleting anything, and a rerun reads the complete copy without
rebuilding.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marquee.session import hadoop_fs, path_signature, shared_folder

# Subpackages whose code decides what staged tables hold.
STAGED_BY = ("functions", "operators", "plans", "sources", "streaming")


@lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of the package's source, so that copies staged by other code are not taken for current ones."""
    root = Path(__file__).resolve().parents[1]
    files = sorted(p for p in root.rglob("*.py") if p.relative_to(root).parts[0] in STAGED_BY)
    return hashlib.sha1(b"".join(p.read_bytes() for p in files)).hexdigest()



def fingerprint(spark: SparkSession, paths: Iterable[str], *params: object) -> str:
    """Short digest of the input files, the parameters and the code that uses them."""
    parts = [path_signature(spark, p) for p in paths]
    parts += [repr(p) for p in params]
    parts.append(code_digest())
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]


class TableStore:
    """Parquet tables staged under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or shared_folder(spark) + "/marquee-tables").rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def complete_copy(self, name: str) -> str | None:
        """Folder of a complete copy of ``name``, or None."""
        location = self.location(name)
        fs, _ = hadoop_fs(self.spark, location)
        jvm = self.spark.sparkContext._jvm
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(location + "/*/_SUCCESS"))
        if not found:
            return None
        folders = sorted(s.getPath().getParent().toString() for s in found)
        return folders[0]

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Iterable[str] = (),
    ) -> DataFrame:
        """Return the staged table ``name``, building and writing it first if needed."""
        done = self.complete_copy(name)
        if done is None:
            done = f"{self.location(name)}/{uuid.uuid4().hex}"
            writer = build().write.mode("errorifexists")
            cols = list(partition_by)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(done)
        return self.spark.read.parquet(done)

    def write(self, name: str, df: DataFrame, partition_by: Iterable[str] = ()) -> str:
        """Write ``df`` as a new complete copy of ``name`` and return its folder."""
        target = f"{self.location(name)}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        cols = list(partition_by)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(target)
        return target
