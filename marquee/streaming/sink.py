"""Exactly-once batch output for ``foreachBatch`` streams.

Each micro-batch is written to ``<root>/batch=<id>/<attempt>/``. Spark's
committer writes ``_SUCCESS`` only when the whole write has committed, so a
batch counts as written exactly when one of its attempt folders holds that
marker. A batch replayed after a restart (its offsets were logged but the
commit was not) finds its complete attempt and writes nothing again; a
half-written attempt is never read. Rows carry their ``batch_id`` so the
latest value per key can be picked when batches are read back.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import hadoop_fs

_BATCH = re.compile(r"batch=(\d+)/([^/]+)/_SUCCESS$")


class BatchLedger:
    """Per-batch Parquet output under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def complete(self) -> dict[int, str]:
        """batch id -> folder of its complete attempt."""
        fs, _ = hadoop_fs(self.spark, self.root)
        jvm = self.spark.sparkContext._jvm
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(self.root + "/batch=*/*/_SUCCESS"))
        out: dict[int, str] = {}
        for status in found or []:
            path = status.getPath().toString()
            m = _BATCH.search(path)
            if m:
                b = int(m.group(1))
                folder = path[: -len("/_SUCCESS")]
                if b not in out or folder < out[b]:
                    out[b] = folder
        return out

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch once; a replay of a written batch does nothing."""
        if batch_id in self.complete():
            return
        target = f"{self.root}/batch={batch_id}/{uuid.uuid4().hex}"
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(target)

    def read(self, schema: str) -> DataFrame:
        """All complete batches (with ``batch_id``); empty with ``schema`` when none."""
        folders = sorted(self.complete().values())
        if not folders:
            return self.spark.createDataFrame([], schema + ", batch_id bigint")
        return self.spark.read.parquet(*folders)


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The values of each key from its latest batch."""
    last = F.max_by(F.struct(*values), F.col("batch_id"))
    return rows.groupBy(*keys).agg(last.alias("__v")).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])
